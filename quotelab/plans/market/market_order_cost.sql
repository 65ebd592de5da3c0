WITH orders AS (
    SELECT DISTINCT snapshot_id, side, qty, exchange, symbol, make_timestamptz(ts_us) AS ts
    FROM book_snapshots, (VALUES ('buy'), ('sell')) sides (side), generate_series(10, 50, 10) sizes (qty)
), offers AS (
    SELECT
        snapshot_id, if(side = 'ask', 'buy', 'sell') AS taker, price, amount, level, first(price) OVER w AS best,
        coalesce(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
    FROM {{book_levels}} WINDOW w AS (PARTITION BY snapshot_id, side ORDER BY level)
), taken AS (
    SELECT o.*, price, level, best, least(amount, qty - ahead) AS given
    FROM orders o LEFT JOIN offers f ON f.snapshot_id = o.snapshot_id AND taker = side AND qty - ahead > 1e-9
)
SELECT
    snapshot_id, side, qty, exchange, symbol, ts, count(level) AS levels_used, coalesce(sum(given), 0) AS filled_qty,
    qty - filled_qty <= 1e-9 AS complete, min(best) AS best_price, arg_max(price, level) AS worst_price,
    sum(given * price) / sum(given) AS avg_price, sum(given * abs(price - best)) AS impact_cost
FROM taken GROUP BY snapshot_id, side, qty, exchange, symbol, ts
