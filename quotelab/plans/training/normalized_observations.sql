WITH gathered AS (
    SELECT
        run_id, rollout, obs_count,
        list(running_mean ORDER BY feature) AS m, list(running_var ORDER BY feature) AS v
    FROM {{observation_normalizer}} GROUP BY ALL
)
SELECT
    s.run_id, s.rollout, t, coalesce(obs_count, 0) AS seen,
    list_transform(obs::DOUBLE[], lambda x, i: coalesce((x - m[i]) / sqrt(v[i] + 1e-8), x)) AS norm_obs
FROM rollout_steps s ASOF LEFT JOIN gathered g ON s.run_id = g.run_id AND s.rollout > g.rollout
