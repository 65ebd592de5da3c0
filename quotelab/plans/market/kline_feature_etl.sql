WITH grown AS (
    SELECT
        * EXCLUDE (bar_id),
        CASE WHEN close_px > 0 AND lag(close_px) OVER w > 0 THEN close_px / lag(close_px) OVER w END AS growth
    FROM {{kline_upsert}}
    WINDOW w AS (PARTITION BY symbol ORDER BY open_ts)
), featured AS (
    SELECT
        * EXCLUDE (growth), (high_px + low_px) / 2 AS midprice, high_px - low_px AS spread,
        spread / nullif(midprice, 0) AS spread_pct, growth - 1 AS ret, ln(growth) AS log_ret,
        CASE WHEN count(growth) OVER w = 20 THEN sqrt(1440) * stddev_samp(ln(growth)) OVER w END AS volatility
    FROM grown
    WINDOW w AS (PARTITION BY symbol ORDER BY open_ts ROWS 19 PRECEDING)
)
SELECT * FROM featured WHERE COLUMNS(*) IS NOT NULL
