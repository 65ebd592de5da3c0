SELECT
    tick_id, symbol, ts, volatility, (count(*) OVER w)::INT AS window_size,
    avg(volatility) OVER w AS window_mean,
    CASE WHEN window_size > 10 AND max(volatility) OVER w > min(volatility) OVER w
        THEN (volatility - window_mean) / (stddev_pop(volatility) OVER w + 1e-8) ELSE 0 END AS vol_z
FROM {{distinct_ticks}} WHERE volatility IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id ROWS 99 PRECEDING)
