WITH tuned AS (
    SELECT
        *, coalesce(lambda_inv, 0.0025) AS weight,
        greatest(0, abs(inventory) - coalesce(soft_limit, 30)) AS excess
    FROM {{adaptive_reward_inputs}} LEFT JOIN strategy_runs USING (run_id)
)
SELECT
    run_id, episode, t, pnl_change, vol_z,
    weight * (1 + 0.3 * vol_z) * inventory ** 2 + 3 * weight * excess ** 2 + 0.5 * weight * excess
        AS inventory_penalty,
    risk_penalty, pnl_change - inventory_penalty - risk_penalty AS adaptive_reward
FROM tuned
