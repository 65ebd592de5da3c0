"""Tests for backtest logs, fitted fill models and reward selection against the sequential reference simulator."""

import dataclasses
import math
from collections import defaultdict

import numpy as np
import pytest

from quotelab import settings
from quotelab.functions.rewards import BaseReward
from quotelab.plans.backtests import scenarios, traces
from quotelab.plans.fills.calibration import (
    fill_model_calibration,
    fill_probability_fit,
)
from quotelab.plans.index import QUERIES
from quotelab.sources.store import Store, publish
from quotelab.sources.tables import table_path, table_paths
from tests import step_by_step as plain
from tests.comparison import assert_same_rows, load_checkpoints
from tests.test_backtests import (
    load_recorded_episodes,
    compute_totals,
    run_reference_backtest,
)


def build_reference_agents(data_dir):
    checkpoints = load_checkpoints(data_dir)
    return {
        "PPO": plain.make_realistic_policy(checkpoints[max(checkpoints)]),
        **plain.RULE_BASED_AGENTS,
        "RANDOM": plain.at_random,
    }


@pytest.fixture(scope="module")
def scored(odd_dir):
    """Return reference steps with the terms of all three reward functions, keyed by (symbol, agent, episode)."""
    results = run_reference_backtest(
        load_recorded_episodes(odd_dir),
        build_reference_agents(odd_dir),
        plain.REALISTIC_MARKET,
    )
    return {
        (symbol, agent, steps[0]["episode"]): steps
        for (agent, symbol), episodes in results.items()
        for steps in plain.with_reward_terms(episodes)
    }


def test_reward_breakdown(spark, odd_dir, scored):
    expected = []
    for key, steps in scored.items():
        for name in ("replay", "base", "adaptive"):
            terms = np.sum([step[name] for step in steps], axis=0, dtype=float)
            pnl = steps[-1]["pnl"]
            expected.append(
                (*key, name, len(steps), pnl, *terms, pnl - terms[:3].sum() + terms[3])
            )
    assert_same_rows(
        scenarios.backtest_reward_breakdown(spark, odd_dir), expected, tolerance=1e-6
    )


def test_step_log_includes_ppo_agent_episode_end_flags_and_adaptive_reward(
    spark, odd_dir, scored, tmp_path
):
    ticks_path, checkpoints_path = table_paths(
        odd_dir, "quote_ticks", "policy_checkpoints"
    )
    traces.log_backtest(spark, ticks_path, str(tmp_path), checkpoints_path)
    log_df = spark.read.parquet(table_path(str(tmp_path), "step_traces"))
    steps_df = log_df.selectExpr(
        "symbol",
        "agent",
        "episode",
        "reward",
        "int(is_terminated) + int(is_truncated) AS closes",
    )
    expected = [
        (*key, steps[-1]["pnl"] - sum(sum(step["adaptive"][:2]) for step in steps), 1)
        for key, steps in scored.items()
    ]
    assert_same_rows(
        steps_df.groupBy("symbol", "agent", "episode").sum("reward", "closes"),
        expected,
        tolerance=1e-6,
    )
    assert (
        QUERIES["agent_step_comparison"](spark, str(tmp_path))
        .where("ppo_lead != 0")
        .count()
        > 0
    )


def test_settings_override_selects_trace_reward_function(
    spark, odd_dir, scored, tmp_path
):
    config = settings.apply_overrides(settings.REALISTIC, {"reward": {"kind": "base"}})
    assert config.reward == BaseReward()
    trace_df = traces.backtest_baselines(
        spark, table_path(odd_dir, "quote_ticks"), str(tmp_path), ["inv"], config
    )
    expected = [
        (*key, steps[-1]["pnl"] - np.sum([step["base"] for step in steps]))
        for key, steps in scored.items()
    ]
    assert_same_rows(
        trace_df.groupBy("symbol", "agent", "episode").sum("reward"),
        [row for row in expected if row[1] == "INV"],
    )


def test_backtests_with_fitted_models_match_reference(spark, data_dir):
    actual = scenarios.calibrated_backtest(spark, data_dir).collect()
    rows_by_model = defaultdict(list)
    for row in actual:
        rows_by_model[
            row.symbol, row.fill_model, row.alpha, row.beta, row.vol_penalty
        ].append((row.symbol, row.agent, *row[6:]))
    episodes = {
        key: ticks
        for key, ticks in load_recorded_episodes(data_dir).items()
        if len(ticks) > 1
    }
    models = [
        (r.symbol, "replay", r.alpha, r.beta, 0.0)
        for r in fill_model_calibration(spark, data_dir).collect()
    ]
    models += [
        (r.symbol, "orders", r.alpha, r.beta, r.vol_penalty)
        for r in fill_probability_fit(spark, data_dir).collect()
    ]
    assert_same_rows(
        rows_by_model,
        [model for model in models if (model[0], 0) in episodes],
        tolerance=1e-6,
    )
    for (symbol, _, alpha, beta, penalty), rows in rows_by_model.items():
        market = dataclasses.replace(
            plain.REALISTIC_MARKET,
            chance=lambda d, vol: (
                alpha * math.exp(-beta * d - penalty * vol) if d else 0.8
            ),
        )
        symbol_episodes = {
            key: ticks for key, ticks in episodes.items() if key[0] == symbol
        }
        assert_same_rows(
            rows,
            compute_totals(
                run_reference_backtest(
                    symbol_episodes, build_reference_agents(data_dir), market
                )
            ),
        )


def test_symbols_without_a_model_are_reported(spark, odd_dir, tmp_path):
    publish(
        spark.sql("SELECT 'HOT' AS symbol, 1D AS alpha, 1D AS beta"),
        str(tmp_path),
        "calibration",
    )
    df = scenarios.backtest_fitted_models(
        spark, table_path(odd_dir, "quote_ticks"), str(tmp_path), str(tmp_path)
    )
    assert {row[:2] for row in df.collect()} == {("HOT", "replay")}
    required_models = {
        (key[0], kind)
        for key, ticks in load_recorded_episodes(odd_dir).items()
        if len(ticks) > 1
        for kind in ("replay", "orders")
    }
    assert_same_rows(
        Store(spark, tmp_path).read("missing_models"),
        required_models - {("HOT", "replay")},
    )
