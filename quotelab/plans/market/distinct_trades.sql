-- Each trade once, with its UTC day and NaN read as null.
SELECT DISTINCT
    * REPLACE (if(isnan(price), NULL, price) AS price, if(isnan(amount), NULL, amount) AS amount),
    make_timestamp(ts_us)::DATE AS session_date
FROM trade_prints
