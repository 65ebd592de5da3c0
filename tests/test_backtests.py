"""Tests comparing backtests and evaluations with the step-by-step reference implementation."""

import dataclasses
import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from quotelab import settings
from quotelab.functions.quotes import Action
from quotelab.functions.strategies import RandomQuotes
from quotelab.operators import backtest, episodes, open_loop
from quotelab.operators.batches import rebatch_by_group
from quotelab.plans.backtests import evaluations, traces
from quotelab.plans.index import QUERIES
from quotelab.plans.statements import load_statement
from quotelab.sources.store import publish
from quotelab.sources.tables import read_ticks, table_path, table_paths
from tests import step_by_step as plain
from tests.comparison import (
    assert_same_rows,
    load_checkpoints,
    connect_duckdb,
    to_tuples,
)
from tests.odd_tables import at


def group_ticks_by_episode(ticks) -> dict[tuple, list]:
    """Group (key..., t, midprice, spread) rows into an ordered list of (midprice, spread) ticks per episode."""
    by_episode = defaultdict(list)
    for *key, _, midprice, spread in sorted(ticks):
        by_episode[tuple(key)].append((midprice, spread))
    return by_episode


def load_recorded_episodes(data_dir: str) -> dict[tuple, list]:
    sql = f"SELECT symbol, episode, t, midprice, spread FROM ({load_statement('replay_episodes')})"
    return group_ticks_by_episode(connect_duckdb(data_dir).sql(sql).fetchall())


def run_reference_backtest(
    episode_ticks: dict, agents: dict, market: plain.MarketConfig
) -> dict[tuple, list[list[dict]]]:
    """Return the simulated steps of each episode, grouped by agent and key. Episodes with no steps are omitted."""
    results = defaultdict(list)
    for (name, agent), (key, ticks) in itertools.product(
        agents.items(), episode_ticks.items()
    ):
        if steps := [
            {**step, "episode": key[-1]}
            for step in plain.simulate_episode(key, ticks, agent, market)
        ]:
            results[name, *key[:-1]].append(steps)
    return results


def assert_trace(trace, results: dict) -> None:
    columns = trace.columns[2:]
    expected = [
        (*key, *map(step.get, columns))
        for key, runs in results.items()
        for steps in runs
        for step in steps
    ]
    assert any(
        step["cash"] for runs in results.values() for steps in runs for step in steps
    )
    assert_same_rows(trace, expected)


def sharpe(values: list[float]) -> float:
    return np.mean(values) / np.std(values) if len(set(values)) > 1 else 0.0


def get_final_pnls(runs: list) -> list[float]:
    return [steps[-1]["pnl"] for steps in runs]


def get_mean_step_pnls(runs: list) -> list[float]:
    return [steps[-1]["pnl"] / len(steps) for steps in runs]


def get_inventories(runs: list) -> list[np.ndarray]:
    return [np.array([step["inventory"] for step in steps]) for steps in runs]


def compute_mean_fill_rate(runs: list) -> float:
    return np.mean(
        [
            np.mean([step["filled_bid"] or step["filled_ask"] for step in steps])
            for steps in runs
        ]
    )


def compute_totals(results: dict) -> list[tuple]:
    return [
        (
            *key,
            agent,
            len(runs),
            sum(map(len, runs)),
            sum(
                step["filled_bid"] + step["filled_ask"]
                for steps in runs
                for step in steps
            ),
            sum(steps[-1]["stopped"] for steps in runs),
            sum(get_final_pnls(runs)),
            min(get_final_pnls(runs)),
        )
        for (agent, *key), runs in results.items()
    ]


@pytest.mark.parametrize(
    ("query", "market"),
    [
        (traces.baseline_backtest_trace, plain.REPLAY_MARKET),
        (traces.realistic_backtest_trace, plain.REALISTIC_MARKET),
        (traces.plain_backtest_trace, plain.SIMPLE_MARKET),
    ],
)
def test_rule_based_agent_traces_match_reference(spark, data_dir, query, market):
    assert_trace(
        query(spark, data_dir),
        run_reference_backtest(
            load_recorded_episodes(data_dir), plain.RULE_BASED_AGENTS, market
        ),
    )


def test_policy_traces_match_reference(spark, data_dir):
    agents = {
        key: plain.make_replay_policy(checkpoint)
        for key, checkpoint in load_checkpoints(data_dir).items()
    }
    assert_trace(
        traces.policy_backtest_trace(spark, data_dir),
        run_reference_backtest(
            load_recorded_episodes(data_dir), agents, plain.REPLAY_MARKET
        ),
    )


def test_backtest_log_is_valid_report_input(spark, odd_dir, tmp_path):
    log = traces.log_backtest(
        spark,
        table_path(odd_dir, "quote_ticks"),
        str(tmp_path),
        agents=list(plain.RULE_BASED_AGENTS),
    )
    results = run_reference_backtest(
        load_recorded_episodes(odd_dir), plain.RULE_BASED_AGENTS, plain.REALISTIC_MARKET
    )
    by_agent = defaultdict(list)
    for (agent, _), runs in results.items():
        by_agent[agent] += runs
    expected = [
        (agent, sum(get_final_pnls(runs)), compute_mean_fill_rate(runs))
        for agent, runs in by_agent.items()
    ]
    leaderboard = QUERIES["agent_leaderboard"](spark, str(tmp_path))
    assert_same_rows(
        leaderboard.select("agent", "total_pnl", "mean_fill_rate"), expected
    )

    expanding_window = "OVER (PARTITION BY run_id, episode ORDER BY t)"
    recomputed = log.selectExpr(
        "run_id",
        "episode",
        "t",
        f"sum(fill_qty * (filled_bid - filled_ask)) {expanding_window}",
        f"sum(fill_qty * (coalesce(exec_ask, 0) - coalesce(exec_bid, 0))) {expanding_window} + inventory * mid",
    )
    assert_same_rows(
        log.select("run_id", "episode", "t", "inventory", "cum_pnl"), recomputed
    )


def test_backtest_accepts_stored_replay_table_as_ticks(spark, tmp_path):
    rows = [
        (exchange, "A", at(i), 1.0 + i, 0.1, 1)
        for exchange in ("north", "south")
        for i in range(4)
    ]
    schema = "exchange string, symbol string, ts timestamp, midprice double, spread double, trades int"
    publish(spark.createDataFrame(rows, schema), str(tmp_path), "replay")
    market = dataclasses.replace(settings.REPLAY, warmup=1)
    totals = evaluations.backtest_totals(spark, str(tmp_path), ["fixed"], market)
    assert_same_rows(
        totals.select("symbol", "total_steps"), [("north:A", 2), ("south:A", 2)]
    )


def test_policy_vs_baselines_evaluation_matches_reference(spark, data_dir):
    checkpoints = load_checkpoints(data_dir)
    agents = {
        "PPO": plain.make_replay_policy(checkpoints[max(checkpoints)]),
        **plain.RULE_BASED_AGENTS,
        "RANDOM": plain.at_random,
    }
    results = run_reference_backtest(
        load_recorded_episodes(data_dir), agents, plain.REPLAY_MARKET
    )
    expected = []
    for (agent, symbol), runs in results.items():
        means = {
            name: np.mean(get_final_pnls(results[name, symbol]))
            for name in ("PPO", "AS", "FIXED", "RANDOM", "INV")
        }
        best_agent = next(
            name for name, mean in means.items() if mean >= max(means.values()) - 1e-6
        )
        inventories = get_inventories(runs)
        max_drawdown = max(
            (np.maximum.accumulate(values) - values).max() for values in inventories
        )
        metrics = (
            means[agent],
            sharpe(get_mean_step_pnls(runs)),
            compute_mean_fill_rate(runs),
            np.concatenate(inventories).var(),
            max_drawdown,
        )
        expected.append(
            (
                symbol,
                agent,
                len(runs),
                sum(map(len, runs)),
                *metrics,
                agent == best_agent,
            )
        )
    assert_same_rows(evaluations.replay_agent_evaluation(spark, data_dir), expected)


def test_harsh_market_baseline_evaluation_matches_reference(spark, data_dir):
    results = run_reference_backtest(
        load_recorded_episodes(data_dir),
        {**plain.RULE_BASED_AGENTS, "RANDOM": plain.at_random},
        plain.HARSH_MARKET,
    )
    rows = []
    for agent in ("FIXED", "RANDOM", "INV", "AS"):
        runs = [
            steps
            for (name, _), symbol_runs in results.items()
            if name == agent
            for steps in symbol_runs
        ]
        metrics = (
            sum(get_final_pnls(runs)),
            sharpe(get_mean_step_pnls(runs)),
            compute_mean_fill_rate(runs),
        )
        rows.append((agent, len(runs), sum(map(len, runs)), *metrics))
    expected = [
        (*row, *(row is max(rows, key=lambda other: other[i]) for i in (3, 4, 5)))
        for row in rows
    ]
    assert_same_rows(evaluations.realistic_agent_evaluation(spark, data_dir), expected)


def test_harsh_market_checkpoint_evaluation_matches_reference(spark, data_dir):
    agents = {
        key: plain.make_realistic_policy(checkpoint)
        for key, checkpoint in load_checkpoints(data_dir).items()
    }
    expected = []
    for key, runs in run_reference_backtest(
        load_recorded_episodes(data_dir), agents, plain.HARSH_MARKET
    ).items():
        pnl = np.mean(get_final_pnls(runs))
        sharpe_ratio = sharpe(get_final_pnls(runs))
        inv_var = np.var([values.mean() for values in get_inventories(runs)])
        meets_targets = bool(
            pnl >= 0.9 * 1407.43 and sharpe_ratio >= 2 and inv_var <= 6000
        )
        expected.append(
            (
                *key,
                len(runs),
                pnl,
                sharpe_ratio,
                inv_var,
                compute_mean_fill_rate(runs),
                meets_targets,
            )
        )
    assert_same_rows(evaluations.checkpoint_evaluation(spark, data_dir), expected)


def test_raw_feed_backtest_matches_reference_and_resumes_from_stored_replay(
    spark, data_dir, tmp_path
):
    sql = f"""
        SELECT exchange, symbol, day, n // 1000, n % 1000, midprice, spread FROM (
            SELECT *, ts::DATE AS day, row_number() OVER (PARTITION BY exchange, symbol, day ORDER BY ts) - 51 AS n
            FROM ({load_statement("trade_book_replay_etl")}) WHERE midprice > 0 AND spread > 0
        ) WHERE n >= 0
    """
    market = dataclasses.replace(plain.REPLAY_MARKET, fee=0.0002)
    expected = compute_totals(
        run_reference_backtest(
            group_ticks_by_episode(connect_duckdb(data_dir).sql(sql).fetchall()),
            plain.RULE_BASED_AGENTS,
            market,
        )
    )
    input_paths = table_paths(data_dir, "trade_prints", "book_snapshots")
    assert_same_rows(
        evaluations.backtest_raw_feed(spark, *input_paths, str(tmp_path)), expected
    )
    assert_same_rows(
        evaluations.backtest_raw_feed(spark, "gone", "gone", str(tmp_path)), expected
    )


def test_sampled_window_backtest_matches_reference(spark, odd_dir):
    ticks = QUERIES["sampled_episode_windows"](spark, odd_dir).select(
        "symbol", "episode", "t", "midprice", "spread"
    )
    expected = compute_totals(
        run_reference_backtest(
            group_ticks_by_episode(to_tuples(ticks)),
            plain.RULE_BASED_AGENTS,
            plain.REPLAY_MARKET,
        )
    )
    assert_same_rows(evaluations.sampled_window_backtest(spark, odd_dir), expected)


def test_candle_feed_backtest_matches_reference(spark, odd_dir):
    ticks = sorted(
        to_tuples(
            QUERIES["kline_tick_expansion"](spark, odd_dir).select(
                "symbol", "ts", "midprice", "spread"
            )
        )
    )
    indexed_ticks = [
        (symbol, *divmod(n, 1000), *tick[2:])
        for symbol, symbol_ticks in itertools.groupby(ticks, key=lambda tick: tick[0])
        for n, tick in enumerate(list(symbol_ticks)[100:])
    ]
    expected = compute_totals(
        run_reference_backtest(
            group_ticks_by_episode(indexed_ticks),
            plain.RULE_BASED_AGENTS,
            plain.REPLAY_MARKET,
        )
    )
    assert_same_rows(evaluations.candle_feed_backtest(spark, odd_dir), expected)


@pytest.fixture
def short_episodes(spark):
    """Return a DataFrame of episodes with 1 to 12 ticks."""
    rows = [
        (1, episode, t, 100.0 + t % 3, 0.1)
        for episode in range(12)
        for t in range(episode + 1)
    ]
    return spark.createDataFrame(
        rows, "run_id long, episode long, t int, midprice double, spread double"
    )


@pytest.mark.parametrize("latency", [0, 3])
def test_action_executes_one_step_after_latency(short_episodes, latency):
    always_fill_market = dataclasses.replace(
        settings.PLAIN, latency=latency, fill_model=lambda distance, vol: 1.0
    )
    agents = {"touch": lambda state: Action(0, 0, 0)}
    trace = backtest.backtest(
        short_episodes, ["run_id"], agents, always_fill_market, ["filled_bid"]
    ).collect()
    assert len(trace) == sum(range(12))
    assert all(row.filled_bid == (row.t > latency) for row in trace)


def test_replaying_logged_actions_reproduces_trace(short_episodes):
    outcome_columns = [
        "filled_bid",
        "filled_ask",
        "inventory",
        "cash",
        "pnl",
        "stopped",
    ]
    agents = {
        "lean": lambda state: Action(state.inventory > 0, state.inventory <= 0, 1)
    }
    trace = backtest.backtest(
        short_episodes,
        ["run_id"],
        agents,
        settings.PLAIN,
        [*Action._fields, *outcome_columns],
    )
    next_ticks = short_episodes.selectExpr(
        "run_id", "episode", "t - 1 AS t", "midprice AS mid", "spread", "0D AS vol"
    )
    action_log = trace.drop(*outcome_columns).join(
        next_ticks, ["run_id", "episode", "t"]
    )
    assert_same_rows(
        open_loop.replay_actions(action_log, [1]).drop("latency"),
        trace.drop("agent", *Action._fields),
    )


@pytest.mark.parametrize("limit", [1, 2, 9])
def test_episodes_are_not_split_across_batches(limit):
    steps = [t for length in (1, 7, 2, 1, 5) for t in range(length)]
    tables = list(
        rebatch_by_group(iter(pa.table({"t": steps}).to_batches(3)), "t", limit)
    )
    assert pa.concat_tables(tables)["t"].to_pylist() == steps
    assert all(
        table["t"][0].as_py() == 0 and table["t"].to_pylist().count(0) <= limit
        for table in tables
    )


def test_task_retry_produces_same_trace(short_episodes):
    def fail_on_first_attempt(state):
        if TaskContext.get().attemptNumber() == 0 and state.elapsed > 0:
            raise ConnectionError
        return RandomQuotes()(state)

    fail_on_first_attempt.uses_noise = True
    expected, retried = (
        backtest.backtest(
            short_episodes,
            ["run_id"],
            {"random": agent},
            settings.REALISTIC,
            traces.PRICE_TRACE_COLUMNS,
        )
        for agent in (RandomQuotes(), fail_on_first_attempt)
    )
    assert_same_rows(retried, expected)


def test_episode_with_gaps_raises_error(short_episodes):
    agents = backtest.build_baseline_agents(["fixed"], settings.PLAIN)
    with pytest.raises(PythonException, match="without gaps"):
        backtest.backtest(
            short_episodes.where("t != 4"), ["run_id"], agents, settings.PLAIN, ["pnl"]
        ).collect()


def test_agent_names_are_case_insensitive_and_partition_output(
    spark, odd_dir, tmp_path
):
    ticks_path = table_path(odd_dir, "quote_ticks")
    with pytest.raises(ValueError, match="unknown agent 'BEST'"):
        traces.backtest_baselines(spark, ticks_path, str(tmp_path), ["fixed", "best"])
    traces.backtest_baselines(spark, ticks_path, str(tmp_path), ["fixed", "Random"])
    assert {path.parent.name for path in tmp_path.rglob("*.csv")} == {
        "agent=FIXED",
        "agent=RANDOM",
    }


def test_agent_failure_is_isolated(short_episodes):
    agents = {
        "broken": lambda state: 1 / 0,
        **backtest.build_baseline_agents(["inv"], settings.PLAIN),
    }
    trace, errors = evaluations.run_with_failure_isolation(
        agents,
        lambda subset: backtest.backtest(
            short_episodes, ["run_id"], subset, settings.PLAIN, ["pnl"]
        ),
    )
    assert {row.agent for row in trace.collect()} == {"INV"}
    assert errors == {"broken": "ZeroDivisionError: division by zero"}


def test_ppo_agent_failure_aborts_comparison(short_episodes):
    agents = {
        "PPO": lambda state: 1 / 0,
        **backtest.build_baseline_agents(["inv"], settings.PLAIN),
    }
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        evaluations.run_with_failure_isolation(
            agents,
            lambda subset: backtest.backtest(
                short_episodes, ["run_id"], subset, settings.PLAIN, ["pnl"]
            ),
        )


def test_missing_size_and_trade_columns_use_defaults(spark, table, tmp_path):
    ticks = table(
        "quote_ticks",
        [
            dict(tick_id=i, symbol="A", ts=at(i), midprice=1.0, spread=0.1)
            for i in range(3)
        ],
    )
    ticks.select(
        "tick_id", "symbol", "ts", "midprice", "spread", "ask_size"
    ).write.parquet(str(tmp_path / "ticks"))
    result = episodes.quote_episodes_with_depth(
        read_ticks(spark, str(tmp_path / "ticks")), length=1, warmup=1
    )
    expected = [(0, 100.0, None, 0), (1, 100.0, None, 0)]
    assert_same_rows(
        result.select("episode", "bid_size", "ask_size", "num_trades"), expected
    )
