WITH early AS (SELECT file_id FROM landed_files WHERE landed_at < TIMESTAMPTZ '2024-03-02 00:00:00+00'),
replay_trades AS (
    SELECT *, struct_pack(load, exchange, symbol, session_date) AS session
    FROM (SELECT *, unnest([1, 2]) AS load FROM {{distinct_trades}}) WHERE load = 2 OR file_id IN (FROM early)
), replay_books AS (
    SELECT *, struct_pack(load, exchange, symbol, session_date) AS session
    FROM (SELECT *, unnest([1, 2]) AS load FROM {{book_tops}}) WHERE load = 2 OR file_id IN (FROM early)
), seen AS (
    SELECT exchange, symbol, session_date, count_if(load = 1) AS at_first, count_if(load = 2) AS in_all
    FROM (SELECT session.* FROM replay_trades UNION ALL SELECT session.* FROM replay_books) GROUP BY ALL
), stored AS (
    SELECT
        session.exchange, session.symbol, session.session_date,
        count(*) FILTER (session.load = 1) AS rows_before, count(*) FILTER (session.load = 2) AS rows_after,
        sum(amount) FILTER (session.load = 2) AS total_amount,
        avg(midprice) FILTER (session.load = 2) AS mean_midprice
    FROM {{replay_rows}} GROUP BY ALL
)
SELECT
    exchange, symbol, session_date,
    CASE at_first WHEN in_all THEN 'kept' WHEN 0 THEN 'added' ELSE 'rebuilt' END AS outcome,
    coalesce(rows_before, 0) AS rows_before, coalesce(rows_after, 0) AS rows_after,
    total_amount, mean_midprice
FROM seen LEFT JOIN stored USING (exchange, symbol, session_date)
