-- Per session and instant, the last snapshot with both sides.
SELECT *, (best_bid + best_ask) / 2 AS midprice
FROM {{book_tops}}
WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL
QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY exchange, symbol, ts_us)
