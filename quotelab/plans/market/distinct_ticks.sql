-- Each quote tick once, with its number of trades and NaN read as null.
SELECT DISTINCT
    tick_id, symbol, ts, received_at, trades, coalesce(len(trades), 0) AS num_trades,
    if(isnan(midprice), NULL, midprice) AS midprice, if(isnan(spread), NULL, spread) AS spread,
    if(isnan(bid_size), NULL, bid_size) AS bid_size, if(isnan(ask_size), NULL, ask_size) AS ask_size,
    if(isnan(volume), NULL, volume) AS volume, if(isnan(volatility), NULL, volatility) AS volatility
FROM quote_ticks
