SELECT
    run_id, episode, t, -0.004 * inventory * (t / 1000) AS reservation,
    0.004 * (t / 1000) + 20 * ln(1.1) AS optimal_spread,
    CASE WHEN spread > 0 THEN least(9, floor(4 * abs(reservation - optimal_spread / 2 - mid) / spread))
        ELSE 9 END::INT AS bid_off,
    CASE WHEN spread > 0 THEN least(9, floor(4 * abs(reservation + optimal_spread / 2 - mid) / spread))
        ELSE 9 END::INT AS ask_off,
    CASE WHEN abs(inventory) < 20 THEN 4 WHEN abs(inventory) < 50 THEN 3 WHEN abs(inventory) < 80 THEN 2
        ELSE 1 END AS size_idx
FROM step_traces
