-- The parts of the adaptive reward that don't depend on its penalty and soft limit.
SELECT
    run_id, episode, t, inventory,
    cum_pnl - lag(cum_pnl, 1, 0) OVER (PARTITION BY run_id, episode ORDER BY t) AS pnl_change,
    CASE WHEN count(*) OVER w > 10 AND max(vol) OVER w > min(vol) OVER w
        THEN (vol - avg(vol) OVER w) / (stddev_pop(vol) OVER w + 1e-8) ELSE 0 END AS vol_z,
    if(abs(inventory) > 300, 2e2, 0) + if(cum_pnl < -300, 1000, 0) + if(cum_pnl < -1000, 2000, 0) risk_penalty
FROM step_traces
WINDOW w AS (PARTITION BY run_id ORDER BY episode, t ROWS 99 PRECEDING)
