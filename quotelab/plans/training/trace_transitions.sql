SELECT
    s.run_id, s.episode, s.t, ((row_number() OVER w - 1) // 2048)::INT AS rollout,
    ((row_number() OVER w - 1) % 2048)::INT AS slot,
    [p.mid / 100, p.spread / 0.01, p.inventory / 100, p.cum_pnl / 1000, s.t / 1000] AS obs,
    [s.bid_off, s.ask_off, s.size_idx] AS actions, s.reward, s.is_terminated OR s.is_truncated AS done
FROM step_traces s JOIN step_traces p ON p.run_id = s.run_id AND p.episode = s.episode AND p.t = s.t - 1
WHERE s.reward IS NOT NULL
WINDOW w AS (PARTITION BY s.run_id ORDER BY s.episode, s.t)
