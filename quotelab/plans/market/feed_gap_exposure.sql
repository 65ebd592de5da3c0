WITH times (feed, exchange, symbol, ts_us) AS (
    SELECT 'quotes', '', symbol, epoch_us(ts) FROM quote_ticks
    UNION SELECT 'trades', exchange, symbol, ts_us FROM trade_prints
    UNION SELECT 'book', exchange, symbol, ts_us FROM book_snapshots
), gaps AS (
    SELECT *, lead(ts_us) OVER (PARTITION BY feed, exchange, symbol ORDER BY ts_us) AS next_us
    FROM times QUALIFY next_us - ts_us > 10000000
)
SELECT
    feed, exchange, g.symbol, make_timestamptz(ts_us) AS gap_start, make_timestamptz(next_us) AS gap_end,
    next_us - ts_us AS gap_us, count(order_id) AS order_count, count(DISTINCT run_id) AS run_count,
    count(*) FILTER (filled) AS fills,
    coalesce(sum(qty) FILTER (filled AND side = 'bid'), 0) AS bought_qty,
    coalesce(sum(qty) FILTER (filled AND side = 'ask'), 0) AS sold_qty
FROM gaps g LEFT JOIN (SELECT DISTINCT * FROM order_events) o
    ON o.symbol = g.symbol AND epoch_us(o.ts) > ts_us AND epoch_us(o.ts) < next_us
GROUP BY ALL
