SELECT
    run_id, symbol, count(*) AS total_orders, count(*) FILTER (filled) AS filled_orders,
    filled_orders / total_orders AS fill_rate,
    avg(coalesce(qty, 0)) FILTER (filled) AS mean_fill_size,
    avg(coalesce(price, 0)) FILTER (filled) AS mean_fill_price
FROM (SELECT DISTINCT * FROM order_events) GROUP BY run_id, symbol
