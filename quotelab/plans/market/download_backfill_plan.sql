WITH instruments AS (SELECT DISTINCT exchange, symbol FROM {{data_files}}),
datasets AS (SELECT *, unnest(['trades', 'book_snapshot_5']) AS dataset FROM instruments),
daily AS (SELECT *, DATE '2024-02-27' + unnest(range(5))::INT AS session_date FROM datasets),
wanted AS (
    SELECT *, format('{0}/{1}/{2}/{1}_{2}_{3}.csv.gz', exchange, symbol, dataset, session_date) AS file_path
    FROM daily
)
SELECT
    exchange, symbol, dataset, session_date, file_path,
    CASE WHEN count(file_id) = 0 THEN 'missing' WHEN max(size_bytes) > 0 THEN 'present' ELSE 'empty' END status
FROM wanted LEFT JOIN landed_files USING (file_path)
GROUP BY ALL
