WITH chances AS (
    SELECT
        symbol, filled::INT AS outcome,
        exp(-2 * distance) AS exponential,
        CASE WHEN distance = 0 THEN 0.8 ELSE exp(-2 * distance) END AS touch,
        greatest(0, 1 - distance / 10) AS linear,
        least(1, 0.7 * exp(-3 * distance - 0.75 * coalesce(volatility, 0))) AS volatility_aware,
        CASE WHEN distance = 0 THEN 0.15 WHEN distance <= 0.01 THEN 0.05 WHEN distance <= 0.02 THEN 0.02
            ELSE 0.01 END::DOUBLE AS tiered
    FROM (SELECT DISTINCT * FROM order_events) WHERE filled IS NOT NULL AND distance >= 0
)
SELECT
    symbol, model, count(*) AS order_count, avg(outcome) AS observed_rate, avg(chance) AS expected_rate,
    avg((chance - outcome) ** 2) AS mean_sq_error
FROM chances UNPIVOT (chance FOR model IN (exponential, touch, linear, volatility_aware, tiered))
GROUP BY ALL
