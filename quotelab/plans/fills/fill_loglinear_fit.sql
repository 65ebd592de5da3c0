WITH points AS (
    SELECT symbol, floor(distance * 2) / 2 AS x, ln(greatest(avg(filled::INT), 1e-6)) AS y, count(*) AS orders
    FROM (SELECT DISTINCT * FROM order_events)
    WHERE filled IS NOT NULL AND distance >= 0 AND distance < 9.5
    GROUP BY ALL
)
SELECT
    symbol, sum(orders)::BIGINT AS order_count, count(*)::INT AS bins,
    CASE WHEN bins > 1 THEN exp(regr_intercept(y, x)) END AS alpha,
    CASE WHEN bins > 1 THEN regr_slope(y, x) END AS slope, -slope AS beta
FROM points GROUP BY symbol
