"""Input table schemas. Timestamps are UTC; `_us` and `_ms` columns hold epoch microseconds and milliseconds."""

TRADE_PRINTS = """
    trade_id bigint, file_id bigint, exchange string, symbol string, ts_us bigint, received_us bigint,
    side string, price double, amount double
"""

BOOK_SNAPSHOTS = """
    snapshot_id bigint, file_id bigint, exchange string, symbol string, ts_us bigint, received_us bigint,
    bids string, asks string
"""

LANDED_FILES = (
    "file_id bigint, file_path string, size_bytes bigint, landed_at timestamp"
)

QUOTE_TICKS = """
    tick_id bigint, symbol string, ts timestamp, received_at timestamp, midprice double, spread double,
    bid_size double, ask_size double, trades array<struct<size: double, price: double>>, volume double,
    volatility double
"""

KLINE_BARS = """
    bar_id bigint, symbol string, fetched_at timestamp, open_ms bigint, open_px string, high_px string,
    low_px string, close_px string, volume string, close_ms bigint, quote_volume string, trade_count string,
    taker_buy_base string, taker_buy_quote string, unused string
"""

STRATEGY_RUNS = """
    run_id bigint, experiment_id bigint, kind string, agent string, trial int, symbol string,
    started_at timestamp, lambda_inv double, soft_limit int, planned_steps bigint, error_text string,
    config_text string, config_entries array<struct<layer: int, param: string, setting: string>>,
    report_json string
"""

STEP_TRACES = """
    run_id bigint, episode bigint, t int, mid double, spread double, vol double, bid_off int, ask_off int,
    size_idx int, bid_quote double, ask_quote double, filled_bid int, filled_ask int, fill_qty double,
    exec_bid double, exec_ask double, inventory double, cum_pnl double, reward double,
    is_terminated boolean, is_truncated boolean
"""

ORDER_EVENTS = """
    order_id bigint, run_id bigint, symbol string, ts timestamp, received_at timestamp, side string,
    distance double, price double, qty double, volatility double, filled boolean, exec_price double
"""

ROLLOUT_STEPS = """
    run_id bigint, rollout int, t int, policy_id bigint, obs array<float>, actions array<int>,
    log_probs array<float>, reward double, done boolean, value_est double
"""

# Collected rollout buffers also include the next state's value, for bootstrapping when a buffer ends mid-episode.
BOOTSTRAPPED_STEPS = f"{ROLLOUT_STEPS}, last_value double"

POLICY_CHECKPOINTS = """
    policy_id bigint, obs_count bigint, obs_mean array<float>, obs_var array<float>,
    w1 array<array<float>>, b1 array<float>, w2 array<array<float>>, b2 array<float>,
    w3 array<array<float>>, b3 array<float>
"""

EPISODE_LOGS = """
    run_id bigint, episode bigint, timesteps bigint, pnl double, sharpe double, inv_var double,
    fill_rate double, max_dd double, episode_length bigint, mean_inventory double, std_inventory double,
    total_trades bigint
"""

TRAINING_LOGS = """
    run_id bigint, timesteps bigint, reward double, policy_loss double, value_loss double, entropy double,
    kl_div double, eval_sharpe double, eval_pnl double
"""

TABLES = {
    "trade_prints": TRADE_PRINTS,
    "book_snapshots": BOOK_SNAPSHOTS,
    "landed_files": LANDED_FILES,
    "quote_ticks": QUOTE_TICKS,
    "kline_bars": KLINE_BARS,
    "strategy_runs": STRATEGY_RUNS,
    "step_traces": STEP_TRACES,
    "order_events": ORDER_EVENTS,
    "rollout_steps": ROLLOUT_STEPS,
    "policy_checkpoints": POLICY_CHECKPOINTS,
    "episode_logs": EPISODE_LOGS,
    "training_logs": TRAINING_LOGS,
}
