"""Back-tests that output step-level traces."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quotelab.functions.quotes import Action
from quotelab.learning.experience import backtest_networks
from quotelab.learning.network import map_network_batches, read_checkpoints
from quotelab.operators import step_log
from quotelab.operators.backtest import backtest, build_baseline_agents
from quotelab.plans.backtests.agents import ALL_AGENTS, RULE_AGENTS, build_agents
from quotelab.plans.backtests.episodes import read_episodes
from quotelab.session import scratch_path
from quotelab.settings import (
    LOGGED,
    PLAIN,
    REALISTIC,
    REPLAY,
    MarketSettings,
    settings_to_json,
)
from quotelab.sources.store import Store
from quotelab.sources.tables import read_table, table_path, table_paths

FILL_TRACE_COLUMNS = (
    *Action._fields,
    "filled_bid",
    "filled_ask",
    "inventory",
    "cash",
    "pnl",
    "reward",
    "stopped",
)
PRICE_TRACE_COLUMNS = (
    *Action._fields,
    "mid",
    "vol",
    "exec_bid",
    "exec_ask",
    "inventory",
    "cash",
    "pnl",
    "stopped",
)


def _write_trace(trace: DataFrame, output: str, agent: str) -> DataFrame:
    with Store(trace.sparkSession, output).commit() as txn:
        txn.upsert("trace", trace, [agent], "csv", partition_by=[agent])
    return txn.written("trace")


def backtest_baselines(
    spark: SparkSession,
    ticks: str,
    output: str,
    agents: Sequence[str] = RULE_AGENTS,
    settings: MarketSettings = REPLAY,
    seed: int = 42,
    columns: Sequence[str] = FILL_TRACE_COLUMNS,
) -> DataFrame:
    """Back-test rule-based agents on all recorded ticks and write their `trace` as CSV, partitioned by `agent`."""
    agents_by_name = build_baseline_agents(agents, settings)
    trace = backtest(
        read_episodes(spark, ticks, settings, seed),
        ["symbol"],
        agents_by_name,
        settings,
        columns,
        seed,
    )
    return _write_trace(trace, output, "agent")


def backtest_policies(
    spark: SparkSession,
    ticks: str,
    checkpoints: str,
    output: str,
    settings: MarketSettings = REPLAY,
    seed: int = 42,
    columns: Sequence[str] = FILL_TRACE_COLUMNS,
) -> DataFrame:
    """Back-test policy checkpoints on all recorded ticks and write their `trace` as CSV, partitioned by `policy_id`."""
    episodes = read_episodes(spark, ticks, settings, seed)
    trace = map_network_batches(
        read_checkpoints(spark, checkpoints),
        lambda networks: backtest_networks(
            episodes, ["symbol"], networks, settings, columns, seed
        ),
    )
    return _write_trace(
        trace.selectExpr("bigint(agent) AS policy_id", "* EXCEPT (agent)"),
        output,
        "policy_id",
    )


def log_backtest(
    spark: SparkSession,
    ticks: str,
    output: str,
    checkpoints: str | None = None,
    policy_id: int | None = None,
    agents: Sequence[str] = ALL_AGENTS,
    settings: MarketSettings = LOGGED,
    seed: int = 42,
    started_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Back-test agents and write the logs to a new data directory that any step log query can read.

    Each agent-symbol pair is one run in `strategy_runs`, with its steps in `step_traces`. PPO uses checkpoint
    `policy_id` from `checkpoints`, by default the latest. The output is deterministic for the same input and options.
    """
    agents_by_name = build_agents(spark, agents, settings, checkpoints, policy_id)
    trace = backtest(
        read_episodes(spark, ticks, settings, seed),
        ["symbol"],
        agents_by_name,
        settings,
        step_log.INPUT_COLUMNS,
        seed,
    )
    steps_path = table_path(output, "step_traces")
    step_log.as_logged_steps(trace, seed).write.parquet(steps_path)
    runs = step_log.as_runs(
        spark.read.parquet(steps_path), seed, settings_to_json(settings), started_at
    )
    runs.write.parquet(table_path(output, "strategy_runs"))
    return read_table(spark, output, "step_traces")


def baseline_backtest_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based agents' trace with latency, fees and risk stops."""
    return backtest_baselines(
        spark,
        table_path(data_dir, "quote_ticks"),
        scratch_path(spark, "baseline-trace"),
    )


def realistic_backtest_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based agents' trace with volatility-aware fills, slippage and adverse drift."""
    ticks = table_path(data_dir, "quote_ticks")
    output = scratch_path(spark, "realistic-trace")
    return backtest_baselines(
        spark, ticks, output, settings=REALISTIC, columns=PRICE_TRACE_COLUMNS
    )


def plain_backtest_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based agents' best-case trace, with exponential fills and no trading costs."""
    ticks = table_path(data_dir, "quote_ticks")
    output = scratch_path(spark, "plain-trace")
    return backtest_baselines(spark, ticks, output, settings=PLAIN)


def policy_backtest_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy checkpoint's closed-loop trace, in which its own fills affect later observations."""
    input_paths = table_paths(data_dir, "quote_ticks", "policy_checkpoints")
    return backtest_policies(spark, *input_paths, scratch_path(spark, "policy-trace"))


def backtest_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the realistic back-test for the latest checkpoint and four baselines, and return a step log for reporting."""
    ticks, checkpoints = table_paths(data_dir, "quote_ticks", "policy_checkpoints")
    return log_backtest(spark, ticks, scratch_path(spark, "backtest-log"), checkpoints)
