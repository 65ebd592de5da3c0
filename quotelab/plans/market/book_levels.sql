-- One row per snapshot, side and price level, ranked from the best.
WITH sides AS (
    SELECT snapshot_id, unnest(['bid', 'ask']) AS side, unnest([bids, asks]) AS ladder FROM {{parsed_books}}
), entries AS (
    SELECT snapshot_id, side, unnest(ladder) AS entry, generate_subscripts(ladder, 1) AS listed FROM sides
), levels AS (
    SELECT snapshot_id, side, entry[1] AS price, arg_min(entry[2], listed) AS amount
    FROM entries WHERE entry[1] > 0 AND entry[2] > 0 GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY snapshot_id, side ORDER BY if(side = 'bid', -price, price)) AS level
FROM levels
