WITH marked AS (
    SELECT
        *, CASE WHEN is_terminated OR is_truncated THEN cum_pnl END AS result,
        greatest(filled_bid, filled_ask) AS filled,
        max(cum_pnl) OVER (PARTITION BY run_id ORDER BY episode, t) - cum_pnl AS fall
    FROM step_traces
)
SELECT
    run_id, coalesce(avg(result), arg_max(cum_pnl, (episode, t))) AS pnl,
    coalesce(stddev_pop(result), 0) AS pnl_std,
    CASE WHEN count(DISTINCT result) > 1 THEN pnl / pnl_std ELSE 0 END AS sharpe,
    avg(filled) AS fill_rate, var_pop(inventory) AS inv_var, max(fall) AS max_drawdown,
    sum(filled)::BIGINT AS total_fills, count(*) AS total_orders
FROM marked GROUP BY run_id
