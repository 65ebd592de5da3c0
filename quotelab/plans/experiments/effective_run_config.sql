WITH entries AS (
    SELECT run_id, unnest(config_entries, recursive := true), generate_subscripts(config_entries, 1) AS listed
    FROM strategy_runs
)
SELECT run_id, param, layer, setting FROM entries
WHERE layer IS NOT NULL AND param IS NOT NULL
QUALIFY layer = max(layer) OVER (PARTITION BY run_id, split_part(param, '.', 1))
    AND listed = max(listed) OVER (PARTITION BY run_id, layer, param)
