WITH per_run AS (
    SELECT
        experiment_id, avg(l.pnl) AS pnl, avg(fill_rate) AS fill_rate, avg(inv_var) AS inv_var,
        max(max_dd) AS max_dd,
        CASE count(DISTINCT l.pnl) WHEN 1 THEN 0 ELSE avg(l.pnl) / stddev_pop(l.pnl) END AS sharpe
    FROM strategy_runs JOIN {{distinct_log_lines}} l USING (run_id)
    WHERE kind = 'repeat' AND error_text IS NULL GROUP BY experiment_id, run_id
)
SELECT
    experiment_id, metric, count(figure) AS runs, avg(figure) AS mean_value, stddev_samp(figure) AS std_value,
    coalesce(printf('%.2f', mean_value), 'n/a') || ' ± ' || coalesce(printf('%.2f', std_value), 'n/a') summary
FROM per_run UNPIVOT INCLUDE NULLS (figure FOR metric IN (pnl, sharpe, inv_var, fill_rate, max_dd))
GROUP BY experiment_id, metric
