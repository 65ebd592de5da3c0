WITH peaks AS (
    SELECT *, max(cum_pnl) OVER w AS top_pnl, max(inventory) OVER w AS top_inventory
    FROM step_traces WINDOW w AS (PARTITION BY run_id, episode ORDER BY t)
)
SELECT
    run_id, episode, count(*) AS episode_length, arg_max(cum_pnl, t) AS episode_pnl,
    episode_pnl / episode_length AS episode_return, avg(greatest(filled_bid, filled_ask)) AS fill_rate,
    sum(reward) AS total_reward, max(top_pnl - cum_pnl) AS pnl_drawdown,
    max(top_inventory - inventory) AS inventory_drawdown,
    CASE WHEN arg_max(is_terminated, t) THEN 'risk_stop' WHEN arg_max(is_truncated, t) THEN 'time_limit'
        ELSE 'unfinished' END AS ended_by
FROM peaks GROUP BY run_id, episode
