WITH booked AS (
    SELECT
        order_id, run_id, symbol, ts, fill_price, fee, sum(bought) OVER w AS inventory,
        sum(cash_flow) OVER w AS cash, coalesce(last_mid, fill_price) AS mark, cash + inventory * mark AS pnl
    FROM {{booked_fills}} ASOF LEFT JOIN {{midprices}} USING (symbol, ts)
    WINDOW w AS (PARTITION BY run_id, symbol ORDER BY ts, order_id)
)
SELECT *, pnl - lag(pnl, 1, 0) OVER (PARTITION BY run_id, symbol ORDER BY ts, order_id) AS pnl_change
FROM booked
