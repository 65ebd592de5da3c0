WITH feeds AS (
    SELECT 'trade_book' AS feed, symbol, ts, midprice, spread, volatility FROM {{trade_book_replay_etl}}
    UNION ALL SELECT 'quotes', symbol, ts, midprice, spread, vol_rolling FROM {{quote_replay_etl}}
    UNION ALL SELECT 'klines', symbol, open_ts, midprice, spread, volatility FROM {{kline_feature_etl}}
)
SELECT
    feed, symbol, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
    min(midprice) AS min_price, max(midprice) AS max_price, avg(spread) AS mean_spread,
    avg(10000 * spread / nullif(midprice, 0)) AS mean_spread_bps, avg(volatility) AS mean_volatility
FROM feeds GROUP BY ALL
