-- One row per session and whole second with a trade.
SELECT
    exchange, symbol, session_date, ts_us // 1000000 * 1000000 AS start_us, count(*) AS trade_count,
    coalesce(sum(amount), 0) AS amount, coalesce(sum(amount * price), 0) AS notional,
    arg_max(price, (ts_us, trade_id)) AS last_price
FROM {{distinct_trades}} GROUP BY ALL
