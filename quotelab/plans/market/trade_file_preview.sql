SELECT
    file_id, (row_number() OVER (PARTITION BY file_id ORDER BY trade_id))::INT AS row_no,
    trade_id, exchange, symbol, ts_us, side, price, amount
FROM (SELECT DISTINCT * FROM trade_prints)
QUALIFY row_no <= 5
