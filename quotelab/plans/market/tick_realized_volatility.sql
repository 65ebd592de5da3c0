WITH counted_ticks AS (SELECT * FROM {{distinct_ticks}} WHERE midprice > 0)
SELECT * FROM {{rolling_volatility}}
