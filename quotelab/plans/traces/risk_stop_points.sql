WITH ruled AS (
    SELECT *, unnest(['market', 'replay', 'base_reward', 'adaptive_reward']) AS rule_set FROM step_traces
), judged AS (
    SELECT
        *, abs(inventory) > CASE rule_set WHEN 'market' THEN 300 WHEN 'replay' THEN 450 END AS too_much,
        too_much OR CASE rule_set
            WHEN 'market' THEN cum_pnl < -300 WHEN 'replay' THEN cum_pnl < -1000
            WHEN 'base_reward' THEN abs(cum_pnl) > 300 ELSE abs(cum_pnl) > 1000 OR cum_pnl < -300
        END AS breach
    FROM ruled
), cut AS (
    SELECT
        *, min(t) FILTER (breach) OVER (PARTITION BY run_id, episode, rule_set) AS breach_t,
        coalesce(t <= breach_t, true) AS kept
    FROM judged
)
SELECT
    run_id, episode, rule_set, breach_t,
    max(CASE WHEN too_much THEN 'inventory' WHEN cum_pnl < 0 THEN 'loss' ELSE 'gain' END)
        FILTER (t = breach_t) AS reason,
    count(*) FILTER (kept) AS steps_kept, count(*) FILTER (NOT kept) AS steps_cut,
    arg_max(cum_pnl, t) FILTER (kept) AS final_pnl, arg_max(inventory, t) FILTER (kept) AS final_inventory
FROM cut GROUP BY ALL
