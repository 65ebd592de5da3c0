WITH levels AS {{book_levels}}, readable AS (
    SELECT
        snapshot_id, side, exchange, symbol, make_timestamptz(ts_us) AS ts,
        lag(snapshot_id) OVER (PARTITION BY exchange, symbol, session_date, side ORDER BY ts_us, snapshot_id) AS previous
    FROM {{parsed_books}}, (VALUES ('bid'), ('ask')) sides (side)
    WHERE if(side = 'bid', bids, asks) IS NOT NULL
), earlier AS (
    SELECT r.snapshot_id, r.side, price, amount, level
    FROM readable r JOIN levels l ON l.snapshot_id = r.previous AND l.side = r.side
)
SELECT
    snapshot_id, side, price, exchange, symbol, ts, previous AS previous_snapshot_id,
    CASE WHEN e.amount IS NULL THEN 'added' WHEN l.amount IS NULL THEN 'removed' ELSE 'resized' END AS change_type,
    coalesce(e.amount, 0) AS old_amount, coalesce(l.amount, 0) AS new_amount, e.level AS old_level, l.level AS new_level
FROM earlier e FULL JOIN levels l USING (snapshot_id, side, price) JOIN readable USING (snapshot_id, side)
WHERE e.amount IS DISTINCT FROM l.amount
