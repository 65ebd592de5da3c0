WITH feeds AS (
    SELECT 'trade_book' AS feed, exchange, symbol, ts, midprice, spread, bid_size, ask_size, trades AS num_trades
    FROM {{trade_book_replay_etl}}
    UNION ALL
    SELECT 'quotes', '', symbol, ts, midprice, spread, bid_size, ask_size, num_trades FROM {{quote_replay_etl}}
    UNION ALL
    SELECT 'klines', '', symbol, open_ts, midprice, spread, 100, 100, trade_count FROM {{kline_feature_etl}}
)
SELECT
    feed, exchange, symbol, make_timestamp(epoch_us(ts))::DATE AS session_date,
    row_number() OVER (PARTITION BY feed, exchange, symbol, session_date ORDER BY ts) - 1 AS step,
    ts, midprice, spread, bid_size, ask_size, num_trades::BIGINT AS num_trades
FROM feeds
