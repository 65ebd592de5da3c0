-- Each line of the episode logs once, with NaN read as null.
SELECT DISTINCT
    run_id, episode, episode_length,
    if(isnan(pnl), NULL, pnl) AS pnl, if(isnan(sharpe), NULL, sharpe) AS sharpe,
    if(isnan(inv_var), NULL, inv_var) AS inv_var, if(isnan(fill_rate), NULL, fill_rate) AS fill_rate,
    if(isnan(max_dd), NULL, max_dd) AS max_dd, if(isnan(mean_inventory), NULL, mean_inventory) AS mean_inventory
FROM episode_logs
