WITH results AS (
    SELECT trial FROM strategy_runs SEMI JOIN episode_logs USING (run_id) WHERE kind = 'repeat' AND error_text IS NULL
)
SELECT
    upper(agent) AS agent, trial, run_id, episode, t, cum_pnl, inventory,
    avg(cum_pnl) OVER (PARTITION BY upper(agent), trial, t) AS mean_pnl, cum_pnl - mean_pnl AS lead
FROM step_traces JOIN strategy_runs USING (run_id)
WHERE trial IN (FROM results) OR (NOT EXISTS (FROM results) AND trial IN (11, 23, 37))
