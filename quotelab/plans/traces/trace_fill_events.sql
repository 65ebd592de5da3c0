WITH fills AS (
    SELECT run_id, episode, t, 'bid' side, fill_qty signed_qty, bid_quote AS quote, exec_bid exec_price, mid
    FROM step_traces WHERE filled_bid = 1
    UNION ALL
    SELECT run_id, episode, t, 'ask', -fill_qty, ask_quote, exec_ask, mid FROM step_traces WHERE filled_ask = 1
)
SELECT * EXCLUDE (mid), signed_qty * (mid - exec_price) AS edge FROM fills
