SELECT
    trade_id, exchange, symbol, make_timestamptz(t.ts_us) AS ts, snapshot_id, t.ts_us - b.ts_us AS book_age_us,
    midprice, 10000 * (best_ask - best_bid) / nullif(midprice, 0) AS spread_bps,
    10000 * (price - midprice) / nullif(midprice, 0) AS offset_bps
FROM {{distinct_trades}} t
ASOF LEFT JOIN {{two_sided_books}} b USING (exchange, symbol, session_date, ts_us)
