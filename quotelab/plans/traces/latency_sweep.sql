WITH market (latencies, alpha, beta, penalty, slippage, max_inventory, max_loss, drift) AS (
    VALUES ([1, 2, 5, 10], 1, 2, 0, 0, 1000, 1000, 0)
), episodes AS (
    SELECT
        run_id, latency, count(*) AS steps, sum(filled_bid::INT + filled_ask::INT) AS sides,
        bool_or(stopped) AS stopped, arg_max(pnl, t) AS result
    FROM {{replayed_actions}} GROUP BY run_id, episode, latency
)
SELECT
    upper(agent) AS agent, latency, count(*) AS episodes, sum(steps)::BIGINT AS total_steps,
    sum(sides)::BIGINT AS fills, count(*) FILTER (stopped) AS stopped_episodes, avg(result) AS mean_pnl,
    stddev_pop(result) AS std_pnl,
    CASE WHEN count(DISTINCT result) > 1 THEN mean_pnl / std_pnl ELSE 0 END AS sharpe
FROM episodes JOIN strategy_runs USING (run_id) GROUP BY 1, 2
