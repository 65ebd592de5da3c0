-- Per symbol and instant, the first and the last usable midprice.
SELECT symbol, ts, arg_min(midprice, tick_id) AS first_mid, arg_max(midprice, tick_id) AS last_mid
FROM quote_ticks WHERE midprice > 0 AND NOT isnan(midprice) GROUP BY ALL
