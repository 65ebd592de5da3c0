WITH peaks AS (
    SELECT *, max(cum_pnl) OVER (PARTITION BY run_id ORDER BY episode, t) AS run_peak FROM step_traces
)
SELECT
    run_id, episode, t, run_peak, run_peak - cum_pnl AS run_drawdown,
    max(run_peak - cum_pnl) OVER (PARTITION BY run_id ORDER BY episode, t) AS max_run_drawdown,
    max(cum_pnl) OVER (PARTITION BY run_id, episode ORDER BY t) - cum_pnl AS episode_drawdown
FROM peaks
