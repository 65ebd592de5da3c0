WITH by_episode AS (
    SELECT
        upper(agent) AS agent, count(*) AS episodes, sum(episode_length)::BIGINT AS total_steps,
        avg(episode_length) AS mean_length, sum(episode_pnl) AS total_pnl, avg(episode_pnl) AS mean_pnl,
        stddev_pop(episode_pnl) AS std_pnl, min(episode_pnl) AS min_pnl, max(episode_pnl) AS max_pnl,
        avg(episode_return) AS mean_return, stddev_pop(episode_return) AS std_return,
        CASE WHEN count(DISTINCT episode_return) > 1 THEN mean_return / std_return ELSE 0 END AS sharpe,
        avg(fill_rate) AS mean_fill_rate, stddev_pop(fill_rate) AS std_fill_rate,
        avg(inventory_drawdown) AS mean_drawdown, max(inventory_drawdown) AS max_drawdown
    FROM {{episode_summary}} JOIN strategy_runs USING (run_id) GROUP BY 1
), by_step AS (
    SELECT
        agent, avg(inventory) AS mean_inventory, stddev_pop(inventory) AS std_inventory,
        var_pop(inventory) AS inventory_variance, max(abs(inventory)) AS max_abs_inventory
    FROM {{agent_steps}} GROUP BY agent
)
SELECT agent, (row_number() OVER (ORDER BY mean_pnl DESC, agent))::INT AS place, * EXCLUDE (agent)
FROM by_episode JOIN by_step USING (agent)
