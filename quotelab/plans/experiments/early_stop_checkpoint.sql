WITH judged AS (
    SELECT *, coalesce(eval_sharpe > max(eval_sharpe) OVER earlier, true) AS improves
    FROM training_logs WHERE NOT isnan(eval_sharpe)
    WINDOW earlier AS (PARTITION BY run_id ORDER BY timesteps ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), waited AS (
    SELECT *, NOT bool_or(improves) OVER (PARTITION BY run_id ORDER BY timesteps ROWS 2 PRECEDING) AS stale
    FROM judged
), cut AS (
    SELECT
        *, min(timesteps) FILTER (stale) OVER (PARTITION BY run_id) AS stop_timesteps,
        coalesce(timesteps <= stop_timesteps, true) AS used
    FROM waited
)
SELECT
    run_id, stop_timesteps, count(*) FILTER (used) AS evaluations_used,
    count(*) FILTER (NOT used) AS evaluations_skipped,
    max(timesteps) FILTER (used AND improves) AS best_timesteps,
    arg_max(eval_sharpe, timesteps) FILTER (used AND improves) AS best_sharpe,
    arg_max_null(if(isnan(eval_pnl), NULL, eval_pnl), timesteps) FILTER (used AND improves) AS best_pnl
FROM cut GROUP BY ALL
