WITH updates AS (
    SELECT
        run_id, timesteps, if(isnan(kl_div), NULL, kl_div) AS kl_div,
        coalesce(if(isnan(kl_div), NULL, kl_div) > 0.02, false) AS stopped,
        timesteps / CASE WHEN planned_steps > 0 THEN planned_steps ELSE 500000 END AS progress
    FROM training_logs LEFT JOIN strategy_runs USING (run_id)
)
SELECT
    *, CASE WHEN NOT stopped THEN 0.0003 - 0.0002 * progress END AS learning_rate,
    CASE WHEN NOT stopped THEN 0.01 - 0.005 * progress END AS entropy_coef
FROM updates
QUALIFY coalesce(timesteps <= min(timesteps) FILTER (stopped) OVER (PARTITION BY run_id), true)
