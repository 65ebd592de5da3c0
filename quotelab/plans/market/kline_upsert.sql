WITH newest AS (
    SELECT
        *, list_transform(
            [open_px, high_px, low_px, close_px, volume, quote_volume, taker_buy_base, taker_buy_quote],
            lambda text: CASE WHEN regexp_full_match(text, ' *-?[0-9]+(\.[0-9]+)? *') THEN text::DOUBLE END
        ) AS number
    FROM kline_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, open_ms ORDER BY fetched_at DESC, bar_id DESC) = 1
)
SELECT
    symbol, make_timestamptz(open_ms * 1000) AS open_ts, make_timestamptz(close_ms * 1000) AS close_ts, bar_id,
    number[1] AS open_px, number[2] AS high_px, number[3] AS low_px, number[4] AS close_px,
    number[5] AS volume, number[6] AS quote_volume,
    CASE WHEN regexp_full_match(trade_count, ' *[0-9]{1,18} *') THEN trade_count::BIGINT END AS trade_count,
    number[7] AS taker_buy_base, number[8] AS taker_buy_quote
FROM newest
