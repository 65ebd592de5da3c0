WITH counted AS (
    SELECT run_id, experiment_id, trial, upper(agent) AS name FROM strategy_runs
    WHERE name IN ('PPO', 'AS', 'FIXED', 'INV', 'RANDOM') AND run_id IN (SELECT run_id FROM step_traces)
    WINDOW attempts AS (PARTITION BY experiment_id, trial, name ORDER BY started_at DESC, run_id DESC)
    QUALIFY row_number() OVER attempts = 1
)
SELECT
    experiment_id, trial, episode, t,
    max(cum_pnl) FILTER (name = 'PPO') AS ppo_pnl, max(cum_pnl) FILTER (name = 'AS') AS as_pnl,
    max(cum_pnl) FILTER (name = 'FIXED') AS fixed_pnl, max(cum_pnl) FILTER (name = 'INV') AS inv_pnl,
    max(cum_pnl) FILTER (name = 'RANDOM') AS random_pnl,
    max(inventory) FILTER (name = 'PPO') AS ppo_inventory, max(inventory) FILTER (name = 'AS') AS as_inventory,
    ppo_pnl - greatest(as_pnl, fixed_pnl, inv_pnl, random_pnl) AS ppo_lead
FROM step_traces JOIN counted USING (run_id)
GROUP BY experiment_id, trial, episode, t
