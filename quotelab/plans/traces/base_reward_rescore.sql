SELECT
    run_id, episode, t, cum_pnl - lag(cum_pnl, 1, 0) OVER w AS pnl_change,
    0.0002 * mid * greatest(0, fill_qty * (filled_bid + filled_ask)) AS fee, sum(fee) OVER w AS fees_so_far,
    if(abs(inventory) > 300, 1e2, 0) + if(cum_pnl < -300, 500, 0) + if(cum_pnl < -1000, 1000, 0) risk_penalty,
    pnl_change - 0.001 * inventory ** 2 - fee - risk_penalty AS base_reward,
    if(abs(inventory) > 300, 100, 0.001 * inventory ** 2) AS capped_penalty
FROM step_traces
WINDOW w AS (PARTITION BY run_id, episode ORDER BY t)
