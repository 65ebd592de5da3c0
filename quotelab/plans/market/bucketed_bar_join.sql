WITH traded AS (
    SELECT
        exchange, symbol, ts_us // 100000 AS bin, count(*) AS trade_count, sum(amount) AS amount,
        sum(amount * price) AS notional, arg_max(price, (ts_us, trade_id)) AS last_price
    FROM {{distinct_trades}} GROUP BY ALL
), quoted AS (
    SELECT
        exchange, symbol, ts_us // 100000 AS bin, count(*) AS snapshots,
        arg_max(COLUMNS('^(best_bid|bid_size|best_ask|ask_size)$'), (ts_us, snapshot_id))
    FROM {{book_tops}} GROUP BY ALL
)
SELECT
    exchange, symbol, make_timestamptz(bin * 100000) AS ts, coalesce(trade_count, 0) AS trade_count,
    coalesce(amount, 0) AS amount, coalesce(notional, 0) AS notional, last_price, coalesce(snapshots, 0) AS snapshots,
    best_bid, bid_size, best_ask, ask_size
FROM traded FULL JOIN quoted USING (exchange, symbol, bin)
