"""Tests that a backtest task's peak memory stays flat as its input grows beyond 100,000 ticks."""

import dataclasses
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quotelab import settings
from quotelab.learning.network import Network, NetworkAgent
from quotelab.operators.backtest import backtest, build_baseline_agents
from quotelab.operators.evaluation import OUTCOME_INPUTS
from quotelab.plans.backtests import evaluations
from quotelab.plans.backtests.traces import FILL_TRACE_COLUMNS, PRICE_TRACE_COLUMNS

BATCH_ROWS = 10_000


@pytest.fixture
def growth(spark, monkeypatch):
    """Return a function that measures a task's peak memory at 300,000 synthetic ticks relative to 100,000."""
    episodes = spark.sql(
        "SELECT 'A' AS symbol, 0L AS episode, 0 AS t, 1D AS midprice, 1D AS spread"
    )
    monkeypatch.setattr(
        type(episodes), "mapInArrow", lambda df, task, _: (task, df.columns)
    )

    def measure_growth(market, columns, agents=None, length=50):
        agents = agents or build_baseline_agents(evaluations.RULE_AGENTS, market)
        market = dataclasses.replace(market, episode_length=length)
        (task, input_columns), peaks = (
            backtest(episodes, ["symbol"], agents, market, columns),
            [],
        )

        def make_batch(offset):
            row_ids = np.arange(offset, offset + BATCH_ROWS)
            rng = np.random.default_rng(offset)
            key_columns = {
                "symbol": pa.repeat("A", BATCH_ROWS),
                "episode": row_ids // length,
                "t": row_ids % length,
            }
            return pa.record_batch(
                {name: rng.random(BATCH_ROWS) for name in input_columns} | key_columns
            )

        for num_ticks in (BATCH_ROWS, 100_000, 300_000):
            tracemalloc.start()
            try:
                trace_batches = task(map(make_batch, range(0, num_ticks, BATCH_ROWS)))
                num_episodes = sum(
                    (batch["t"].to_numpy() == 0).sum() for batch in trace_batches
                )
                peaks.append(tracemalloc.get_traced_memory()[1])
            finally:
                tracemalloc.stop()
            assert num_episodes == len(agents) * num_ticks // length
        return peaks[-1] / peaks[-2]

    return measure_growth


def test_memory_is_bounded_for_session_outcomes(growth):
    assert growth(settings.SESSIONS, OUTCOME_INPUTS) < 1.1


def test_memory_is_bounded_for_traces_with_slippage(growth):
    assert growth(settings.REALISTIC, PRICE_TRACE_COLUMNS) < 1.1


def test_memory_is_bounded_for_stochastic_agents(growth):
    assert (
        growth(
            settings.HARSH,
            OUTCOME_INPUTS,
            build_baseline_agents(evaluations.REALISTIC_BASELINES, settings.HARSH),
        )
        < 1.1
    )


def test_memory_is_bounded_for_traces_with_rewards(growth):
    assert growth(settings.REPLAY, FILL_TRACE_COLUMNS) < 1.1


def test_memory_is_bounded_for_multiple_network_agents(growth):
    agents = {
        str(seed): NetworkAgent(Network.untrained(seed, 4), settings.REALISTIC)
        for seed in range(6)
    }
    assert growth(settings.REALISTIC, OUTCOME_INPUTS, agents) < 1.1


def test_memory_is_bounded_for_short_episode_outcomes(growth):
    assert growth(settings.REPLAY, OUTCOME_INPUTS, length=10) < 1.1
