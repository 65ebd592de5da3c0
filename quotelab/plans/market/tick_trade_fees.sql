WITH ticks AS (SELECT *, make_timestamp(epoch_us(ts))::DATE AS session_date FROM {{distinct_ticks}}),
days AS (
    SELECT symbol, session_date, count(*) AS ticks, sum(num_trades)::BIGINT AS entries FROM ticks GROUP BY ALL
), priced AS (
    SELECT * FROM (SELECT symbol, session_date, unnest(trades, recursive := true) FROM ticks)
    WHERE NOT isnan(size) AND NOT isnan(price)
)
SELECT
    symbol, session_date, ticks, entries, count(size) AS priced_entries, coalesce(sum(size), 0) AS total_size,
    coalesce(sum(size * price), 0) AS notional, 0.0001 * notional AS fees,
    CASE WHEN total_size > 0 THEN notional / total_size END AS vwap
FROM days LEFT JOIN priced USING (symbol, session_date)
GROUP BY symbol, session_date, ticks, entries
