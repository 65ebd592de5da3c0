SELECT agent, trial, t, count(*) AS episodes, avg(cum_pnl) AS mean_pnl, avg(inventory) AS mean_inventory
FROM {{agent_steps}} GROUP BY ALL
