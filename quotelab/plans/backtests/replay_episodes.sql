WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) - 101 AS n
    FROM {{distinct_ticks}} WHERE midprice > 0 AND spread > 0
)
SELECT
    symbol, n // 1000 AS episode, (n % 1000)::INT AS t, tick_id, ts, midprice, spread, bid_size, ask_size,
    num_trades::INT AS num_trades
FROM numbered WHERE n >= 0
