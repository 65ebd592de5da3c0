SELECT
    run_id, trial, planned_steps, count(*) AS episodes, avg(pnl) AS mean_pnl, avg(sharpe) AS mean_sharpe,
    avg(fill_rate) AS mean_fill_rate, avg(inv_var) AS mean_inv_var, avg(max_dd) AS mean_max_dd,
    md5(config_text)[:8] AS config_hash
FROM strategy_runs JOIN {{distinct_log_lines}} USING (run_id) GROUP BY ALL
