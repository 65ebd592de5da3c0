WITH offsets AS (SELECT agent, bid_off AS bid, ask_off AS ask FROM {{agent_steps}}), samples AS (
    SELECT struct_pack(agent, side) AS label, 20 AS bins, picked::DOUBLE AS x
    FROM offsets UNPIVOT (picked FOR side IN (bid, ask))
)
SELECT * EXCLUDE (upper_edge) FROM {{density_histogram}}
