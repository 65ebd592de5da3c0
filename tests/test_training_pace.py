"""Tests for training performance: agent calls are batched across ticks, and cycle output is saved asynchronously."""

import dataclasses
import threading

import numpy as np
import pytest

from quotelab.functions.quotes import Action
from quotelab.learning import training
from quotelab.learning.training import Run, Syllabus, TrainingSettings, train
from quotelab.operators.backtest import (
    FILL_DRAW_COLUMNS,
    SLIPPAGE_DRAW_COLUMNS,
    trade_episodes,
)
from quotelab.settings import REALISTIC
from quotelab.sources.store import Draft, Store
from tests.comparison import assert_same_rows

SHORT = dataclasses.replace(REALISTIC, episode_length=60)
TWO_CYCLE_SETTINGS = TrainingSettings(
    SHORT, buffer_size=128, timesteps=512, sync_every=2, hidden=8
)


@pytest.fixture(scope="module")
def syllabus(spark):
    """Build a syllabus of five synthetic episodes."""
    price_exprs = "100 + sin(id / 7) / 10 AS midprice", "0.02D AS spread"
    ticks_df = spark.range(300).selectExpr(
        "'A' AS symbol", "id div 60 AS episode", "int(id % 60) AS t", *price_exprs
    )
    return Syllabus.of(ticks_df, TWO_CYCLE_SETTINGS)


@pytest.mark.parametrize("latency, calls", [(0, 30), (1, 20), (4, 10)])
def test_agent_calls_are_batched_across_ticks_unaffected_by_their_actions(
    latency, calls
):
    rng, states = np.random.default_rng(1), []
    ticks = {
        "t": np.arange(60),
        "midprice": 100 + rng.random(60) / 10,
        "spread": np.full(60, 0.02),
    }
    ticks |= {
        name: rng.random(60) for name in (*FILL_DRAW_COLUMNS, *SLIPPAGE_DRAW_COLUMNS)
    }

    def inventory_skew_agent(state):
        states.append(state)
        return Action(3 * (state.inventory > 0), 3 * (state.inventory <= 0), 0)

    market = dataclasses.replace(SHORT, latency=latency)
    ((_, trace),) = trade_episodes(
        ticks, [inventory_skew_agent], market, ["mid", "vol", "inventory", "pnl"]
    )
    observed = {
        name: np.concatenate([getattr(state, name) for state in states])
        for name in trace
    }
    assert len(states) == calls and trace["inventory"].any()
    np.testing.assert_equal(
        observed,
        trace | {name: np.append(0, trace[name][:-1]) for name in ("inventory", "pnl")},
    )


def test_next_cycle_runs_while_previous_cycle_is_saved(
    spark, syllabus, tmp_path, monkeypatch
):
    original_work = training._work
    original_upsert = Draft.upsert
    next_cycle_started = threading.Event()
    overlaps = []

    def signal_and_run_cycle(syllabus, cycle, *args):
        if cycle:
            next_cycle_started.set()
        return original_work(syllabus, cycle, *args)

    def wait_and_upsert(*args):
        overlaps.append(next_cycle_started.wait(20))
        original_upsert(*args)

    monkeypatch.setattr(training, "_work", signal_and_run_cycle)
    monkeypatch.setattr(Draft, "upsert", wait_and_upsert)
    train(syllabus, [Run(1)], TWO_CYCLE_SETTINGS, Store(spark, tmp_path))
    assert overlaps == [True, True]
    assert_same_rows(
        Store(spark, tmp_path).history("checkpoints").select("timesteps"),
        [(256,), (512,)],
    )


@pytest.mark.parametrize("owner, step", [(training, "_work"), (Draft, "upsert")])
def test_resumes_from_last_checkpoint_after_cycle_or_write_failure(
    spark, syllabus, tmp_path, monkeypatch, owner, step
):
    original_step, calls = getattr(owner, step), []

    def fail_on_second_call(*args):
        calls.append(step)
        if len(calls) == 2:
            raise OSError("lost")
        return original_step(*args)

    monkeypatch.setattr(owner, step, fail_on_second_call)
    with pytest.raises(OSError, match="lost"):
        train(
            syllabus, [Run(1)], TWO_CYCLE_SETTINGS, Store(spark, tmp_path / "resumed")
        )
    resumed_store = Store(spark, tmp_path / "resumed")
    uninterrupted_store = Store(spark, tmp_path / "straight")
    assert [run["timesteps"] for run in resumed_store.notes["runs"]] == [256]
    for store in (resumed_store, uninterrupted_store):
        train(syllabus, [Run(1)], TWO_CYCLE_SETTINGS, store)
    for table_name in ("checkpoints", "training_log", "episode_log"):
        assert_same_rows(
            resumed_store.read(table_name),
            uninterrupted_store.read(table_name),
            tolerance=0,
        )
