WITH observed AS (
    SELECT run_id, rollout, unnest(range(5))::INT AS feature, unnest(obs)::DOUBLE AS x FROM rollout_steps
), scattered AS (
    SELECT *, var_pop(x) OVER (PARTITION BY run_id, rollout, feature) AS own_var FROM observed
)
SELECT
    b.run_id, b.rollout, feature, count(*) AS obs_count, avg(x) AS running_mean, avg(own_var) AS running_var,
    var_pop(x) AS pooled_var
FROM (SELECT DISTINCT run_id, rollout FROM rollout_steps) b
JOIN scattered s ON s.run_id = b.run_id AND s.rollout <= b.rollout
GROUP BY ALL
