WITH windows AS (
    SELECT *, list(price) FILTER (price > 0) OVER (
        PARTITION BY exchange, symbol, session_date ORDER BY ts_us, trade_id ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING
    ) AS prices
    FROM {{distinct_trades}}
), centred AS (
    SELECT *, list_median(prices) AS median_price FROM windows
)
SELECT
    trade_id, exchange, symbol, make_timestamptz(ts_us) AS ts, price, median_price,
    list_median(list_transform(prices, lambda other: abs(other - median_price))) AS mad,
    CASE
        WHEN price IS NULL OR price <= 0 THEN 'bad_price'
        WHEN abs(price - median_price) > greatest(7.413 * mad, 0.01 * median_price) THEN 'outlier'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', price, median_price) AS clean_price
FROM centred
