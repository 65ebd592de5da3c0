WITH arrivals AS (
    SELECT
        a.run_id, a.episode, a.t + 3 AS t, a.t AS decided_t,
        m.mid - m.spread / 2 - 0.5 * a.bid_off AS bid_price,
        m.mid + m.spread / 2 + 0.5 * a.ask_off AS ask_price, (a.size_idx + 1) * 1e1 AS qty
    FROM step_traces a JOIN step_traces m ON m.run_id = a.run_id AND m.episode = a.episode AND m.t = a.t + 2
)
SELECT
    run_id, episode, t, decided_t, bid_price, ask_price, qty,
    (count(*) OVER (PARTITION BY run_id, episode ORDER BY t RANGE 2 PRECEDING))::INT AS pending
FROM step_traces LEFT JOIN arrivals USING (run_id, episode, t)
