WITH attempts AS (
    SELECT * FROM strategy_runs WHERE kind = 'sweep'
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, lambda_inv, soft_limit, trial ORDER BY started_at DESC, run_id DESC
    ) = 1
), penalties AS (
    SELECT DISTINCT experiment_id, unnest([0.0025, 0.003, 0.0035])::DOUBLE AS lambda_inv FROM attempts
), limits AS (
    SELECT *, unnest([25, 30, 40]) AS soft_limit FROM penalties
), points AS (
    SELECT
        experiment_id, lambda_inv, soft_limit, trial, run_id,
        CASE WHEN run_id IS NULL THEN 'missing' WHEN error_text IS NULL THEN 'ok' ELSE 'failed' END AS status,
        error_text
    FROM (SELECT *, unnest([11, 23]) AS trial FROM limits)
    LEFT JOIN attempts USING (experiment_id, lambda_inv, soft_limit, trial)
)
SELECT
    p.*, count(episode) AS episodes, coalesce(avg(l.pnl), 0) AS pnl,
    CASE WHEN count(DISTINCT l.pnl) > 1 THEN avg(l.pnl) / stddev_pop(l.pnl) ELSE 0 END AS sharpe,
    coalesce(var_pop(mean_inventory), 0) AS inv_var, coalesce(avg(fill_rate), 0) AS fill_rate,
    coalesce(max(max_dd), 0) AS max_dd
FROM points p LEFT JOIN {{distinct_log_lines}} l ON l.run_id = p.run_id AND status = 'ok'
GROUP BY ALL
