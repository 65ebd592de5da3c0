WITH moves AS (
    SELECT
        *, lag(mid) OVER w AS previous, row_number() OVER w AS n, (t + 1) / 1000 AS e,
        CASE WHEN mid > 0 AND previous > 0 THEN mid / previous WHEN n > 1 THEN 1 END AS growth
    FROM step_traces WINDOW w AS (PARTITION BY run_id, episode ORDER BY t)
), states AS (
    SELECT
        *, coalesce(growth - 1, 0) AS r, coalesce(stddev_pop(mid - previous) OVER w, 0) AS d,
        CASE WHEN n >= 10 THEN sqrt(252) * stddev_pop(ln(growth)) OVER w ELSE 0 END AS v
    FROM moves WINDOW w AS (PARTITION BY run_id, episode ORDER BY t ROWS 18 PRECEDING)
)
SELECT
    run_id, episode, t, 'market' AS feature_set, r AS f1, d AS f2, if(mid > 0, spread / mid, 0) AS f3,
    inventory / 1000 AS f4, 1 - e AS f5
FROM states
UNION ALL SELECT run_id, episode, t, 'realistic', r, v, spread, inventory / 300, 1 - e FROM states
UNION ALL
SELECT run_id, episode, t, 'replay', mid / 100, spread / 0.01, inventory / 100, cum_pnl / 1000, e FROM states
