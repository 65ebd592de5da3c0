WITH market (latencies, alpha, beta, penalty, slippage, max_inventory, max_loss, drift) AS (
    VALUES ([2], 0.7, 3, 0.75, 0.3, 300, 300, 0.0005)
)
SELECT
    * EXCLUDE (latency, vol),
    CASE WHEN count(*) OVER w > 10 AND max(vol) OVER w > min(vol) OVER w
        THEN (vol - avg(vol) OVER w) / (stddev_pop(vol) OVER w + 1e-8) ELSE 0 END AS vol_z,
    pnl - lag(pnl, 1, 0) OVER (PARTITION BY run_id, episode ORDER BY t) - 0.0025 * (
        (1 + 0.3 * vol_z) * inventory ** 2
        + 3 * greatest(0, abs(inventory) - 30) ** 2 + 0.5 * greatest(0, abs(inventory) - 30)
    ) - if(abs(inventory) > 300, 200, 0) - if(pnl < -300, 1000, 0) - if(pnl < -1000, 2000, 0) AS reward
FROM {{replayed_actions}}
WINDOW w AS (PARTITION BY run_id ORDER BY episode, t ROWS 99 PRECEDING)
