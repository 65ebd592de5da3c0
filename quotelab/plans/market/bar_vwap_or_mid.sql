WITH traded AS {{second_trade_bars}}, grid AS (
    SELECT
        exchange, symbol, session_date,
        unnest(generate_series(min(start_us), max(start_us), 1000000)) AS start_us
    FROM traded GROUP BY exchange, symbol, session_date
), books AS (
    SELECT exchange, symbol, session_date, ts_us AS start_us, midprice FROM {{two_sided_books}}
)
SELECT
    exchange, symbol, make_timestamptz(start_us) AS ts, coalesce(trade_count, 0) AS trade_count,
    coalesce(amount, 0) AS amount, coalesce(notional, 0) AS notional, last_price, midprice,
    CASE WHEN amount > 0 THEN notional / amount ELSE midprice END AS price
FROM grid
LEFT JOIN traded USING (exchange, symbol, session_date, start_us)
ASOF LEFT JOIN books USING (exchange, symbol, session_date, start_us)
