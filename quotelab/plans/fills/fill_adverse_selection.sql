WITH mids AS {{midprices}}, marked AS (
    SELECT
        o.symbol, side, CASE side WHEN 'bid' THEN 1 ELSE -1 END AS s,
        s * (exec_price - price) AS slippage, s * (later.first_mid - earlier.last_mid) AS drift
    FROM (SELECT DISTINCT * FROM order_events WHERE filled) o
    ASOF LEFT JOIN mids earlier ON o.symbol = earlier.symbol AND o.ts >= earlier.ts
    ASOF LEFT JOIN mids later ON o.symbol = later.symbol AND o.ts < later.ts
)
SELECT
    symbol, side, count(*) AS fills, count(drift) AS marked_fills, avg(slippage) AS mean_slippage,
    avg(drift) AS mean_drift, avg((drift < 0)::INT) AS adverse_share
FROM marked GROUP BY ALL
