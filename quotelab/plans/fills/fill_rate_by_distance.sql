WITH beyond AS (
    SELECT
        symbol, unnest(range(19)) / 2 AS distance,
        round(greatest(0, (best_bid - midprice) / 1e-2)) AS bid,
        round(greatest(0, (midprice - best_ask) / 1e-2)) AS ask
    FROM {{quote_replay_etl}}
)
SELECT
    symbol, distance,
    count(*) FILTER (bid >= distance AND bid < distance + 0.5) AS count_bid,
    count(*) FILTER (ask >= distance AND ask < distance + 0.5) AS count_ask,
    count_bid / count(*) AS rate_bid, count_ask / count(*) AS rate_ask
FROM beyond GROUP BY symbol, distance
