-- The listed files that follow the folder layout, with the parts of their path.
WITH named AS (
    SELECT
        *, string_split(file_path, '/') AS part, part[1] AS exchange, part[2] AS symbol, part[3] AS dataset,
        try_strptime(file_path[-17:-8], '%Y-%m-%d')::DATE AS session_date
    FROM landed_files
)
SELECT * EXCLUDE (part) FROM named
WHERE len(part) = 4 AND NOT list_contains(part, '')
    AND part[4] = symbol || '_' || dataset || '_' || session_date || '.csv.gz'
