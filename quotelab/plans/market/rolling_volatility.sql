-- The volatility estimates of the rows of `counted_ticks`.
WITH moves AS (
    SELECT *, lag(midprice) OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS previous FROM counted_ticks
)
SELECT
    tick_id, symbol, ts, least(20, row_number() OVER w)::INT AS prices,
    coalesce(sqrt(252) * stddev_pop(ln(midprice / previous)) OVER w, 0.01) AS realized_vol,
    CASE WHEN prices >= 10 THEN realized_vol ELSE 0 END AS warm_vol,
    coalesce(stddev_pop(midprice - previous) OVER w, 0) AS diff_vol
FROM moves
WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id ROWS 18 PRECEDING)
