WITH samples AS (SELECT struct_pack(trial) AS label, 50 AS bins, inventory AS x FROM {{agent_steps}})
SELECT * FROM {{density_histogram}}
