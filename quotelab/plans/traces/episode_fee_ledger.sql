WITH amounts AS (
    SELECT
        *, greatest(0, fill_qty * (filled_bid + filled_ask)) AS traded,
        coalesce(CASE filled_bid WHEN 1 THEN mid - exec_bid END, 0)
            + coalesce(CASE filled_ask WHEN 1 THEN exec_ask - mid END, 0) AS edge
    FROM step_traces
)
SELECT
    run_id, episode, count(*) FILTER (traded > 0) AS trade_steps, sum(traded) AS traded_qty,
    arg_max(cum_pnl, t) AS episode_pnl, sum(0.0002 * traded * mid) AS fees,
    sum(fill_qty * edge) AS spread_captured, episode_pnl - fees AS net_pnl
FROM amounts GROUP BY run_id, episode
