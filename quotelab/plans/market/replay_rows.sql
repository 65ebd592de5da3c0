-- The 100 ms replay rows of `replay_trades` and `replay_books`, whose `session` column keeps sessions apart.
WITH traded AS (
    SELECT session, ts_us // 100000 AS bin, sum(amount) AS amount, sum(amount * price) AS notional
    FROM replay_trades GROUP BY ALL
), trade_grid AS (
    SELECT session, unnest(generate_series(min(bin), max(bin))) AS bin FROM traded GROUP BY session
), book_grid AS (
    SELECT session, unnest(generate_series(min(ts_us) // 100000, max(ts_us) // 100000)) AS bin
    FROM replay_books GROUP BY session
), snapshots AS (
    SELECT * FROM replay_books QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY session, ts_us)
), book_bins AS (
    SELECT g.session, g.bin, s.best_bid, s.bid_size, s.best_ask, s.ask_size
    FROM book_grid g ASOF LEFT JOIN snapshots s ON g.session = s.session AND g.bin * 100000 >= s.ts_us
), carried AS (
    SELECT
        session, bin, coalesce(amount, 0) AS amount, coalesce(notional, 0) AS notional,
        last_value(best_bid IGNORE NULLS) OVER w AS best_bid,
        last_value(bid_size IGNORE NULLS) OVER w AS bid_size,
        last_value(best_ask IGNORE NULLS) OVER w AS best_ask,
        last_value(ask_size IGNORE NULLS) OVER w AS ask_size
    FROM (FROM book_grid UNION FROM trade_grid)
    LEFT JOIN book_bins USING (session, bin)
    LEFT JOIN traded USING (session, bin)
    WINDOW w AS (PARTITION BY session ORDER BY bin)
), priced AS (
    SELECT
        *, (best_bid + best_ask) / 2 AS midprice,
        midprice / nullif(lag(midprice) OVER (PARTITION BY session ORDER BY bin), 0) - 1 AS ret
    FROM carried WHERE best_bid IS NOT NULL AND best_ask IS NOT NULL
)
SELECT
    session, make_timestamptz(bin * 100000) AS ts, midprice, best_ask - best_bid AS spread,
    best_bid, best_ask, bid_size, ask_size, (amount > 0)::INT AS trades, amount, notional, ret,
    sqrt(252 * 86400) * stddev_samp(ret) OVER recent AS volatility,
    (bid_size - ask_size) / nullif(bid_size + ask_size + 1e-8, 0) AS imbalance
FROM priced
WINDOW recent AS (PARTITION BY session ORDER BY bin ROWS 19 PRECEDING)
