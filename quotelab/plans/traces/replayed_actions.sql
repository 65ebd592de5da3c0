-- Logged actions traded again. `market` is one row of latencies, fill model, slippage, drift and limits.
WITH steps AS (
    SELECT run_id, episode, t, mid, vol, (SELECT market FROM market) AS rules FROM step_traces
), drawn AS (
    SELECT *, unnest(latencies) AS latency, list_transform(
        ['bid', 'ask', 'bid_a', 'bid_b', 'ask_a', 'ask_b'],
        lambda tag: ('0x' || md5(concat_ws('|', 42, run_id, episode, t, tag))[:13])::BIGINT / 2 ** 52
    ) AS u
    FROM (SELECT * EXCLUDE (rules), unnest(rules) FROM steps)
), orders AS (
    SELECT
        s.*, a.bid_off, a.ask_off, (a.size_idx + 1) * 1e1 AS qty,
        m.mid - m.spread / 2 - a.bid_off / 2
            - slippage * m.vol * sqrt(-2 * ln(1 - u[3])) * cos(2 * pi() * u[4]) AS bid,
        m.mid + m.spread / 2 + a.ask_off / 2
            + slippage * m.vol * sqrt(-2 * ln(1 - u[5])) * cos(2 * pi() * u[6]) AS ask,
        bid IS NOT NULL
            AND u[1] < if(a.bid_off = 0, 0.8, alpha * exp(-beta * a.bid_off / 2 - penalty * m.vol)) filled_bid,
        ask IS NOT NULL
            AND u[2] < if(a.ask_off = 0, 0.8, alpha * exp(-beta * a.ask_off / 2 - penalty * m.vol)) filled_ask
    FROM drawn s
    LEFT JOIN step_traces a ON a.run_id = s.run_id AND a.episode = s.episode AND a.t = s.t - latency - 1
    LEFT JOIN step_traces m ON m.run_id = s.run_id AND m.episode = s.episode AND m.t = s.t - 1
), pushed AS (
    SELECT
        *, drift * CASE WHEN filled_ask THEN 1 - ask_off / 10 WHEN filled_bid THEN bid_off / 10 - 1 ELSE 0 END AS push
    FROM orders
), shifted AS (
    SELECT *, lag(push) OVER (PARTITION BY run_id, episode, latency ORDER BY t) AS moved FROM pushed
), booked AS (
    SELECT
        run_id, episode, t, latency, filled_bid, filled_ask,
        sum(if(filled_bid, qty, 0) - if(filled_ask, qty, 0)) OVER w AS inventory,
        sum(if(filled_ask, qty * (ask + moved), 0) - if(filled_bid, qty * (bid + moved), 0)) OVER w AS cash,
        cash + inventory * (mid + push) AS pnl, abs(inventory) > max_inventory OR pnl < -max_loss AS stopped,
        mid + push AS mid, vol
    FROM shifted WINDOW w AS (PARTITION BY run_id, episode, latency ORDER BY t)
)
SELECT * FROM booked
QUALIFY coalesce(t <= min(t) FILTER (stopped) OVER (PARTITION BY run_id, episode, latency), true)
