SELECT
    agent, symbol, count(*) AS steps, avg(bid_quote) AS mean_bid, avg(ask_quote) AS mean_ask,
    avg(ask_quote - bid_quote) AS agent_spread, avg(spread) AS market_spread,
    avg(bid_quote - (mid - spread / 2)) AS bid_gap, avg(ask_quote - (mid + spread / 2)) AS ask_gap,
    arg_max(inventory, (started_at, run_id, episode, t)) AS final_inventory,
    arg_max(cum_pnl, (started_at, run_id, episode, t)) AS final_pnl
FROM {{agent_steps}} GROUP BY ALL
