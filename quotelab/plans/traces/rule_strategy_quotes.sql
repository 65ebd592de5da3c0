WITH states AS (
    SELECT run_id, episode, t, mid, spread, inventory AS q, floor(0.5 * abs(inventory)) AS k FROM step_traces
), actions AS (
    SELECT *, 'FIXED' AS strategy, CASE WHEN abs(q) > 50 THEN [9, 9, 0] ELSE [2, 2, 2] END AS pick FROM states
    UNION ALL
    SELECT *, 'INV', [
        CASE WHEN q > 0 THEN greatest(0, 2 - k) ELSE least(9, 2 + k) END,
        CASE WHEN q > 0 THEN least(9, 2 + k) ELSE greatest(0, 2 - k) END,
        CASE WHEN abs(q) > 80 THEN 0 WHEN abs(q) > 50 THEN 1 ELSE 2 END
    ]::INT[] FROM states
)
SELECT
    run_id, episode, t, strategy, pick[1] AS bid_off, pick[2] AS ask_off, pick[3] AS size_idx,
    mid - spread / 2 - 0.5 * bid_off AS bid_price, mid + spread / 2 + 0.5 * ask_off AS ask_price,
    (size_idx + 1) * 1e1 AS qty
FROM actions
