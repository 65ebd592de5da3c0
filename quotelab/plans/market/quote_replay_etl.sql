WITH carried AS (
    SELECT
        *, row_number() OVER w AS n, last_value(midprice IGNORE NULLS) OVER w AS last_mid,
        midprice - spread / 2 AS bid, midprice + spread / 2 AS ask,
        (bid_size - ask_size) / nullif(bid_size + ask_size + 1e-6, 0) AS imbalance
    FROM {{distinct_ticks}}
    WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id)
), moves AS (
    SELECT *, last_mid / nullif(lag(last_mid) OVER (PARTITION BY symbol ORDER BY n), 0) - 1 AS ret
    FROM carried
), featured AS (
    SELECT *, sqrt(252) * stddev_samp(ret) OVER (PARTITION BY symbol ORDER BY n ROWS 19 PRECEDING) AS vol
    FROM moves
), seconds AS (
    SELECT
        symbol, date_trunc('second', ts) AS ts, arg_max(midprice, n) AS mid, arg_max(bid, n) AS bid,
        arg_max(ask, n) AS ask, arg_max(bid_size, n) AS bid_size, arg_max(ask_size, n) AS ask_size,
        arg_max(ret, n) AS ret, arg_max(vol, n) AS vol_rolling, arg_max(imbalance, n) AS imbalance,
        sum(num_trades)::BIGINT AS num_trades,
        coalesce(sum(num_trades * volume / (num_trades + 1e-6)), 0) AS traded_vol
    FROM featured GROUP BY ALL HAVING count(volatility) > 0 AND count(spread) > 0
)
SELECT
    symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS step,
    1e-2 * round_even(mid / 1e-2, 0) AS midprice,
    1e-2 * round_even(ask / 1e-2, 0) - 1e-2 * round_even(bid / 1e-2, 0) AS spread,
    1e-2 * round_even(bid / 1e-2, 0) AS best_bid, 1e-2 * round_even(ask / 1e-2, 0) AS best_ask,
    bid_size, ask_size, traded_vol, mid AS vwap_step, ret, vol_rolling, imbalance,
    bid_size + ask_size AS depth_at_best, num_trades
FROM seconds WHERE COLUMNS(*) IS NOT NULL
