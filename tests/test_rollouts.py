"""Tests for episodes that span rollout buffers: resumable market state, value bootstrapping and rollout collection."""

import dataclasses
import itertools

import numpy as np
import pyarrow as pa
import pytest

from quotelab.learning import practice
from quotelab.learning.network import Network, NetworkAgent
from quotelab.learning.updates import Learner
from quotelab.operators import backtest
from quotelab.operators.backtest import MarketState
from quotelab.operators.rollouts import AdvantageEstimator
from quotelab.plans.training import buffers, collection
from quotelab.session import arrow_schema
from quotelab.settings import HARSH, LOGGED, PLAIN
from quotelab.sources.tables import table_path, table_paths
from tests import step_by_step as plain
from tests.comparison import assert_same_rows, load_checkpoints
from tests.odd_tables import write_tables
from tests.test_backtests import load_recorded_episodes


@pytest.mark.parametrize(
    "market", [HARSH, PLAIN, dataclasses.replace(LOGGED, latency=25)]
)
def test_episode_split_at_any_step_matches_full_episode(market):
    rng = np.random.default_rng(0)
    columns = [
        name
        for name in backtest.STEP_TYPES
        if not name.endswith(("fall", "reward", "done"))
    ]
    ticks = {
        name: rng.random(60)
        for name in (
            "spread",
            *backtest.FILL_DRAW_COLUMNS,
            *backtest.SLIPPAGE_DRAW_COLUMNS,
            *backtest.NOISE_COLUMNS,
        )
    }
    ticks |= {"t": np.arange(60), "midprice": 100 + rng.normal(size=60).cumsum() / 20}
    agent = NetworkAgent(Network.untrained(1, 8), market, uses_noise=True)

    def run_segment(first, last, state):
        segment_ticks = {
            name: values[first : last + 1] for name, values in ticks.items()
        }
        return next(
            backtest.trade_episodes(
                segment_ticks, [agent], market, columns, states={0: [state]}
            )
        )[1]

    expected = run_segment(0, 59, MarketState())
    assert expected["filled_bid"].sum() + expected["filled_ask"].sum() > 5
    for boundaries in (range(60), (0, 1, 3, 9, 10, 10, 31, 59)):
        state, segments = MarketState(), []
        for first, last in itertools.pairwise(boundaries):
            segments.append(run_segment(first, last, state))
            state = state.after(segments[-1], market.latency)
        for name in columns:
            np.testing.assert_array_equal(
                np.concatenate([steps[name] for steps in segments]),
                expected[name],
                name,
            )


def test_small_buffers_match_one_large_buffer_across_restarts(spark):
    def make_episode(index):
        length = 2 + index * 37 % 60
        return practice.Episode(
            "A", index, 100 + np.sin(np.arange(length)) / 9, np.full(length, 0.1)
        )

    def fill_buffers(size, count):
        state = practice.Trainee(Learner.fresh(Network.untrained(1, 8)))
        rollouts = []
        for _ in range(count):
            rollouts.append(
                practice.fill_buffer(
                    state, make_episode, practice.RolloutSettings(buffer_size=size), [7]
                )
            )
            (saved_state,) = pa.Table.from_pylist(
                [rollouts[-1].trainee.carried()],
                arrow_schema(practice.ROLLOUT_STATE_SCHEMA),
            ).to_pylist()
            state = practice.Trainee(
                state.learner, started=rollouts[-1].trainee.started
            ).carrying(saved_state)
        return rollouts

    (large_buffer,), small_buffers = fill_buffers(13 * 20, 1), fill_buffers(13, 20)
    for name, values in large_buffer.steps.items():
        concatenated = np.concatenate([buffer.steps[name] for buffer in small_buffers])
        np.testing.assert_allclose(concatenated, values, atol=1e-5, err_msg=name)
    finished = [
        (ep.episode.number, len(ep.steps["pnl"]))
        for buffer in small_buffers
        for ep in buffer.finished
    ]
    assert finished == [
        (ep.episode.number, len(ep.steps["pnl"])) for ep in large_buffer.finished
    ]
    assert [number for number, _ in finished] == list(
        range(large_buffer.trainee.started - 1)
    )
    for buffer, next_buffer in itertools.pairwise(small_buffers):
        assert (
            buffer.steps["done"][-1]
            or buffer.next_obs[0, 3] == next_buffer.steps["inventory_before"][0] / 300
        )


def test_bootstrap_value_applies_only_to_unfinished_episodes():
    rewards = np.array([1.0, 2.0])
    values = np.array([0.5, 0.25])
    truncated, terminated = (
        AdvantageEstimator(0.9, 0.5).of(rewards, values, np.array([False, done]), 10.0)
        for done in (False, True)
    )
    assert (
        truncated.tolist() == pytest.approx([0.725 + 0.45 * 10.75, 10.75])
        and terminated[1] == 1.75
    )


def sample_steps(checkpoint: dict, episodes: dict) -> list[dict]:
    def predict(obs):
        outputs = plain.outputs(checkpoint, obs)
        return [
            np.exp(logits) / np.exp(logits).sum()
            for logits in np.split(outputs[:25], [10, 20])
        ], outputs[25]

    def sample_action(state):
        head_probs, _ = predict(
            (
                state.ret,
                state.vol,
                state.spread,
                state.inventory / 300,
                1 - state.t / 1000,
            )
        )
        draws = (
            plain.draw(*state.key, state.t, name)
            for name in ("bid_off", "ask_off", "size_idx")
        )
        return tuple(
            int(np.argmax(probs.cumsum() > draw))
            for probs, draw in zip(head_probs, draws)
        )

    steps = []
    for _, keys in itertools.groupby(
        sorted(episodes, key=lambda key: (key[0].encode(), key[1])), lambda key: key[0]
    ):
        traces = {
            key: plain.simulate_episode(
                key, episodes[key], sample_action, plain.REALISTIC_MARKET
            )
            for key in keys
        }
        symbol_episodes = [
            [step | {"key": key} for step in episode] for key, episode in traces.items()
        ]
        for episode in plain.with_reward_terms(symbol_episodes):
            steps += [step | {"done": step is episode[-1]} for step in episode]
    for step in steps:
        head_probs, step["value"] = predict(step["obs"])
        step["actions"] = [step["bid_off"], step["ask_off"], step["size_idx"]]
        step["log_probs"] = [
            np.log(probs[action]) for probs, action in zip(head_probs, step["actions"])
        ]
        step["reward"], step["obs"] = step["pnl_change"] - sum(
            step["adaptive"][:2]
        ), list(map(float, step["obs"]))
    return steps


def test_collected_rollouts_match_reference_with_bootstrapping_at_buffer_boundaries(
    spark, data_dir, tmp_path
):
    buffer_size, expected = 64, []
    for policy_id, checkpoint in load_checkpoints(data_dir).items():
        next_value = advantage = 0.0
        for position, step in reversed(
            list(enumerate(sample_steps(checkpoint, load_recorded_episodes(data_dir))))
        ):
            next_return = next_value + 0.95 * advantage * (
                position % buffer_size < buffer_size - 1
            )
            advantage = np.clip(
                step["reward"]
                + 0.99 * next_return * (not step["done"])
                - step["value"],
                -1000,
                1000,
            )
            step_fields = [
                step[name]
                for name in ("obs", "actions", "log_probs", "reward", "done", "value")
            ]
            row_key = (
                policy_id,
                *step["key"],
                step["t"],
                *divmod(position, buffer_size),
            )
            next_value = step["value"]
            expected.append(
                (*row_key, *step_fields, advantage, advantage + step["value"])
            )
    inputs = table_paths(data_dir, "quote_ticks", "policy_checkpoints")
    rollouts_df = collection.collect_rollouts(
        spark, *inputs, str(tmp_path), buffer_size=buffer_size
    )
    assert_same_rows(rollouts_df, expected, tolerance=1e-5)
    advantages_df = buffers.rollout_advantages(spark, str(tmp_path)).drop(
        "std_advantage"
    )
    assert_same_rows(
        advantages_df,
        rollouts_df.select("policy_id", "rollout", "slot", "advantage", "value_target"),
    )


def test_resumed_collection_matches_uninterrupted_run(spark, odd_rows, tmp_path):
    tables = dict(
        quote_ticks=odd_rows["quote_ticks"],
        policy_checkpoints=odd_rows["policy_checkpoints"][:1],
    )
    inputs = table_paths(write_tables(tmp_path, **tables), *tables)
    options = dict(
        settings=dataclasses.replace(LOGGED, episode_length=30), buffer_size=70
    )
    full_dir = str(tmp_path / "whole")
    resumed_dir = str(tmp_path / "resumed")
    full_df = collection.collect_rollouts(spark, *inputs, full_dir, **options)
    batch_dfs = (
        collection.collect_rollouts(spark, *inputs, resumed_dir, **options, buffers=n)
        for n in (3, None, 1)
    )
    batches = [df.collect() for df in batch_dfs]
    assert (len(batches[0]), batches[0][0].rollout < 3, batches[2]) == (210, True, [])
    assert_same_rows(batches[0] + batches[1], full_df.collect())
    assert_same_rows(
        *(
            spark.read.parquet(table_path(output, "rollout_steps"))
            for output in (resumed_dir, full_dir)
        )
    )
    with pytest.raises(ValueError, match="other options"):
        collection.collect_rollouts(spark, *inputs, resumed_dir, **options, seed=1)


def test_collection_is_empty_without_checkpoints(spark, odd_rows, tmp_path):
    folder = write_tables(tmp_path, quote_ticks=odd_rows["quote_ticks"])
    assert collection.policy_rollout_collection(spark, folder).isEmpty()
