-- Each snapshot once, with its UTC day and its ladders as lists; an unreadable ladder is null.
WITH converted AS (
    SELECT DISTINCT * EXCLUDE (bids, asks), list_transform(
        [bids, asks], lambda text: try_cast(try_cast(text AS JSON) AS DOUBLE[][])
    ) AS ladders
    FROM book_snapshots
), parsed AS (
    SELECT * EXCLUDE (ladders), list_transform(ladders, lambda ladder: CASE
        WHEN list_count(ladder) = len(ladder) AND list_count(flatten(ladder)) = len(flatten(ladder)) THEN ladder
    END) AS readable, readable[1] AS bids, readable[2] AS asks
    FROM converted
)
SELECT * EXCLUDE (readable), make_timestamp(ts_us)::DATE AS session_date FROM parsed
