WITH market (latencies, alpha, beta, penalty, slippage, max_inventory, max_loss, drift) AS (
    VALUES ([1], 1, 2, 0, 0, 1000, 1000, 0)
)
SELECT * EXCLUDE (latency, mid, vol) FROM {{replayed_actions}}
