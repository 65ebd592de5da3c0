WITH penalised AS (
    SELECT *, unnest([0.0025, 0.003, 0.0035])::DOUBLE AS weight FROM {{adaptive_reward_inputs}}
), limited AS (
    SELECT *, greatest(0, abs(inventory) - bound) AS excess
    FROM (SELECT *, unnest([25, 30, 40]) AS bound FROM penalised)
), episodes AS (
    SELECT
        run_id, weight, bound, count(*) AS steps, count(*) FILTER (excess > 0) AS steps_over,
        sum(pnl_change - risk_penalty - weight * (1 + 0.3 * vol_z) * inventory ** 2
            - 3 * weight * excess ** 2 - 0.5 * weight * excess) AS score
    FROM limited GROUP BY run_id, episode, weight, bound
)
SELECT
    upper(agent) AS agent, weight AS lambda_inv, bound AS soft_limit, count(*) AS episodes,
    avg(score) AS mean_reward, stddev_pop(score) AS std_reward,
    CASE WHEN count(DISTINCT score) > 1 THEN mean_reward / std_reward ELSE 0 END AS sharpe,
    sum(steps_over) / sum(steps) AS over_limit_share
FROM episodes JOIN strategy_runs USING (run_id) GROUP BY 1, 2, 3
