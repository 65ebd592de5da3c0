WITH listed AS {{data_files}}
SELECT
    t.file_id AS trade_file_id, exchange, symbol, session_date,
    arg_min(b.file_id, (b.file_path, b.file_id)) AS book_file_id, count(b.file_id) AS book_candidates,
    CASE WHEN count(b.file_id) > 0 THEN 'paired' ELSE 'no_book' END AS status
FROM listed t
LEFT JOIN (FROM listed WHERE starts_with(dataset, 'book_snapshot_')) b USING (exchange, symbol, session_date)
WHERE t.dataset = 'trades'
GROUP BY ALL
