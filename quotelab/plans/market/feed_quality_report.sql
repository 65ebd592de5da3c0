WITH raw AS (
    SELECT feed, exchange, symbol, make_timestamp(ts_us)::DATE AS session_date, count(*) AS raw_rows
    FROM (
        SELECT 'trades' AS feed, exchange, symbol, ts_us FROM trade_prints
        UNION ALL SELECT 'book', exchange, symbol, ts_us FROM book_snapshots
    ) GROUP BY ALL
), once AS (
    SELECT 'trades' AS feed, exchange, symbol, session_date, ts_us, received_us, price > 0 AND amount > 0 AS ok
    FROM {{distinct_trades}}
    UNION ALL
    SELECT 'book', exchange, symbol, session_date, ts_us, received_us, best_bid < best_ask FROM {{book_tops}}
), gaps AS (
    SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY feed, exchange, symbol, session_date ORDER BY ts_us) AS gap
    FROM once
)
SELECT
    feed, exchange, symbol, session_date, raw_rows, raw_rows - count(*) AS repeated_rows,
    count(*) FILTER (received_us - ts_us > 60000000) AS late_rows, count(*) FILTER (ok IS NOT TRUE) AS bad_rows,
    count(*) - count(DISTINCT ts_us) AS tied_rows, nullif(max(gap), 0) AS max_gap_us
FROM gaps JOIN raw USING (feed, exchange, symbol, session_date)
GROUP BY feed, exchange, symbol, session_date, raw_rows
