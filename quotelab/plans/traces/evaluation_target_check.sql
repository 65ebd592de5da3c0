WITH episodes AS (
    SELECT
        run_id, arg_max(cum_pnl, t) AS result, sum(reward) AS rewards, avg(inventory) AS held,
        avg(greatest(filled_bid, filled_ask)) AS filled
    FROM step_traces GROUP BY run_id, episode
)
SELECT
    run_id, lambda_inv, soft_limit, trial, avg(result) AS pnl,
    CASE WHEN count(DISTINCT result) > 1 THEN pnl / stddev_pop(result) ELSE 0 END AS sharpe,
    var_pop(held) AS inv_var, avg(filled) AS fill_rate,
    pnl >= 0.9 * 1407.43 AND sharpe >= 2 AND inv_var <= 6000 AS meets_targets,
    avg(rewards) AS mean_reward, stddev_pop(rewards) AS std_reward, avg(held) AS mean_inventory
FROM episodes LEFT JOIN strategy_runs USING (run_id)
GROUP BY run_id, lambda_inv, soft_limit, trial
