"""Back-tests that output only aggregated results, for comparing agents."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession

from quotelab.functions.quotes import Agent
from quotelab.learning import experience
from quotelab.learning.network import map_network_batches, read_checkpoints
from quotelab.operators import evaluation
from quotelab.operators.backtest import backtest, build_baseline_agents
from quotelab.operators.episodes import session_episodes
from quotelab.operators.feeds import SESSION
from quotelab.operators.performance import Targets
from quotelab.plans.backtests.agents import (
    ALL_AGENTS,
    POLICY_AGENT,
    RULE_AGENTS,
    build_agents,
)
from quotelab.plans.backtests.episodes import read_episodes
from quotelab.plans.market.candles import build_candle_ticks
from quotelab.plans.market.replay import build_trade_book_replay
from quotelab.session import materialize, scratch_path
from quotelab.settings import HARSH, REPLAY, SESSIONS, MarketSettings
from quotelab.sources.files import append_csv
from quotelab.sources.store import Store, publish
from quotelab.sources.tables import table_path, table_paths

log = logging.getLogger(__name__)

# Listed in tie-breaking order.
REALISTIC_BASELINES = ("FIXED", "RANDOM", "INV", "AS")


def _evaluate_episodes(
    episodes: DataFrame,
    keys: Sequence[str],
    agents: Mapping[str, Agent],
    settings: MarketSettings,
    seed: int = 42,
) -> DataFrame:
    trace = backtest(episodes, keys, agents, settings, evaluation.OUTCOME_INPUTS, seed)
    return evaluation.episode_outcomes(trace, keys)


def run_with_failure_isolation(
    agents: Mapping[str, Agent],
    run_backtest: Callable[[Mapping[str, Agent]], DataFrame],
) -> tuple[DataFrame, dict[str, str]]:
    """Back-test all agents in one pass; if one of them raises, retry each individually.

    Returns the results of successful agents and the error messages of failed ones. Re-raises if the policy agent
    fails, since a comparison without it would report the wrong winner, or if no agent succeeds.
    """
    try:
        return materialize(run_backtest(agents), "outcomes"), {}
    except PythonException:
        results, errors = [], {}
        for name, agent in agents.items():
            try:
                results.append(materialize(run_backtest({name: agent}), "outcomes"))
            except PythonException as error:
                if name == POLICY_AGENT:
                    raise
                errors[name] = str(error).strip().splitlines()[-1]
                log.error("agent %s failed: %s", name, errors[name])
        if not results:
            raise
        return reduce(DataFrame.unionByName, results), errors


def compare_with_baselines(
    spark: SparkSession,
    ticks: str,
    checkpoints: str,
    output: str,
    policy_id: int | None = None,
    settings: MarketSettings = REPLAY,
    seed: int = 42,
) -> DataFrame:
    """Compare a policy checkpoint, by default the latest, with the baselines on every symbol.

    Writes `comparison` as JSON. Failed baselines are excluded and recorded in the `failed_agents` commit note.
    """
    agents = build_agents(spark, ALL_AGENTS, settings, checkpoints, policy_id)
    episodes = read_episodes(spark, ticks, settings, seed)
    outcomes, errors = run_with_failure_isolation(
        agents,
        lambda batch: _evaluate_episodes(episodes, ["symbol"], batch, settings, seed),
    )
    with Store(spark, output).commit() as txn:
        txn.replace(
            "comparison", evaluation.compare_by_symbol(outcomes, list(agents)), "json"
        )
        txn.notes["failed_agents"] = errors
    return txn.read("comparison")


def compare_baselines(
    spark: SparkSession,
    ticks: str,
    output: str,
    settings: MarketSettings = HARSH,
    seed: int = 42,
) -> DataFrame:
    """Compare the four baselines over all symbols and write `comparison` as JSON."""
    agents = build_baseline_agents(REALISTIC_BASELINES, settings)
    outcomes = _evaluate_episodes(
        read_episodes(spark, ticks, settings, seed), ["symbol"], agents, settings, seed
    )
    return publish(
        evaluation.compare_overall(outcomes, REALISTIC_BASELINES),
        output,
        "comparison",
        "json",
    )


def evaluate_checkpoints(
    spark: SparkSession,
    ticks: str,
    checkpoints: str,
    summary: str,
    settings: MarketSettings = HARSH,
    targets: Targets = Targets(),
    seed: int = 42,
) -> DataFrame:
    """Evaluate every checkpoint on every symbol against the targets, and append the results to a CSV summary."""
    episodes = read_episodes(spark, ticks, settings, seed)
    outcomes = map_network_batches(
        read_checkpoints(spark, checkpoints),
        lambda networks: experience.evaluate(
            episodes, ["symbol"], networks, settings, seed
        ),
    )
    metrics = evaluation.network_metrics(outcomes, "symbol").withColumn(
        "meets_targets", targets.met()
    )
    results = materialize(
        metrics.selectExpr("bigint(agent) AS policy_id", "* EXCEPT (agent, max_dd)"),
        "verdicts",
    )
    append_csv(results, summary, results.columns)
    return results


def backtest_totals(
    spark: SparkSession,
    ticks: str,
    agents: Sequence[str] = RULE_AGENTS,
    settings: MarketSettings = REPLAY,
    seed: int = 42,
) -> DataFrame:
    """Back-test rule-based agents and return their steps, fills, risk stops and PnL per symbol."""
    agents_by_name = build_baseline_agents(agents, settings)
    outcomes = _evaluate_episodes(
        read_episodes(spark, ticks, settings, seed),
        ["symbol"],
        agents_by_name,
        settings,
        seed,
    )
    return evaluation.aggregate_totals(outcomes, "symbol")


def backtest_raw_feed(
    spark: SparkSession,
    trades: str,
    books: str,
    output: str,
    agents: Sequence[str] = RULE_AGENTS,
    settings: MarketSettings = SESSIONS,
    bin_ms: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Back-test agents on raw trades and book snapshots, and write `results` per session and agent.

    The back-test runs on the stored `replay` table. If the output directory already has a committed one, it is
    reused as is, so use a new directory for new input.
    """
    agents_by_name = build_baseline_agents(agents, settings)
    store = Store(spark, output)
    if "replay" in store:
        replay = store.read("replay")
    else:
        replay = build_trade_book_replay(spark, trades, books, output, bin_ms)
    episodes = session_episodes(replay, settings.episode_length, settings.warmup)
    outcomes = _evaluate_episodes(episodes, SESSION, agents_by_name, settings, seed)
    return publish(evaluation.aggregate_totals(outcomes, *SESSION), output, "results")


def replay_agent_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest checkpoint with the four baselines on every symbol and flag the best agent."""
    input_paths = table_paths(data_dir, "quote_ticks", "policy_checkpoints")
    return compare_with_baselines(
        spark, *input_paths, scratch_path(spark, "replay-evaluation")
    )


def realistic_agent_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four baselines under harsh fills, latency and slippage, and identify the best on three metrics."""
    return compare_baselines(
        spark,
        table_path(data_dir, "quote_ticks"),
        scratch_path(spark, "harsh-evaluation"),
    )


def checkpoint_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every checkpoint on each symbol under harsh fills against the performance targets."""
    input_paths = table_paths(data_dir, "quote_ticks", "policy_checkpoints")
    return evaluate_checkpoints(
        spark, *input_paths, scratch_path(spark, "checkpoint-summary")
    )


def raw_feed_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test the rule-based agents on every session of the raw trade and book feeds."""
    input_paths = table_paths(data_dir, "trade_prints", "book_snapshots")
    return backtest_raw_feed(
        spark, *input_paths, scratch_path(spark, "raw-feed-backtest")
    )


def sampled_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test the rule-based agents per symbol on rescaled random windows to assess their robustness."""
    return backtest_totals(
        spark,
        table_path(data_dir, "quote_ticks"),
        settings=replace(REPLAY, feed="sampled"),
    )


def candle_feed_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-test the rule-based agents per symbol on synthetic ticks generated from candles."""
    ticks = scratch_path(spark, "candle-ticks")
    build_candle_ticks(spark, table_path(data_dir, "kline_bars"), ticks)
    return backtest_totals(spark, ticks)
