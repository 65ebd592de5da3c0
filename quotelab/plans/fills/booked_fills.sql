-- Each fill that can be booked, with what it adds to inventory and cash.
SELECT DISTINCT
    order_id, run_id, symbol, ts, received_at, coalesce(exec_price, price) AS fill_price,
    0.0001 * qty * fill_price AS fee, CASE side WHEN 'bid' THEN qty ELSE -qty END AS bought,
    -bought * fill_price - fee AS cash_flow
FROM order_events WHERE filled AND qty IS NOT NULL AND fill_price IS NOT NULL
