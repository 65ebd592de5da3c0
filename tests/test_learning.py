"""Tests for advantages, policy scoring, losses and offline training against reference implementations."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from quotelab.learning import network, updates
from quotelab.learning.network import WEIGHT_NAMES, Network
from quotelab.learning.scoring import PPOObjective
from quotelab.plans.training import buffers, offline
from quotelab.session import SHUFFLE_PARTITIONS_CONF, configured
from quotelab.sources.tables import read_table, table_path, table_paths
from tests import step_by_step as plain
from tests.comparison import assert_same_rows, load_checkpoints, connect_duckdb


def prepare_steps(data_dir: str) -> list[dict]:
    sql = "FROM rollout_steps ORDER BY run_id, rollout, t DESC"
    steps = connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pylist()
    for _, reversed_steps in itertools.groupby(
        steps, key=lambda step: (step["run_id"], step["rollout"])
    ):
        buffer, value, advantage = list(reversed_steps), 0.0, 0.0
        for step in buffer:
            bootstrap_term = (
                0.0 if step["done"] else 0.99 * value + 0.99 * 0.95 * advantage
            )
            value = step["value_est"]
            advantage = float(
                np.clip(step["reward"] + bootstrap_term - value, -1000, 1000)
            )
            step.update(advantage=advantage, value_target=advantage + value)
        advantages = np.array([step["advantage"] for step in buffer])
        for step, std_advantage in zip(
            buffer, (advantages - advantages.mean()) / (advantages.std() + 1e-8)
        ):
            step.update(
                std_advantage=std_advantage,
                key=(step["run_id"], step["rollout"], step["t"]),
            )
    return steps


def score(checkpoint: dict, step: dict) -> tuple:
    outputs = plain.outputs(checkpoint, step["obs"])
    head_probs = [
        np.exp(logits) / np.exp(logits).sum()
        for logits in (outputs[:10], outputs[10:20], outputs[20:25])
    ]
    log_prob = sum(
        math.log(probs[action]) for probs, action in zip(head_probs, step["actions"])
    )
    return (
        *plain.select_greedy_action(outputs),
        outputs[25],
        log_prob,
        -sum((probs * np.log(probs + 1e-8)).sum() for probs in head_probs),
    )


def compute_losses(checkpoints: dict, steps: list[dict]) -> tuple:
    """Return the step count, actor loss, value loss, entropy, total loss and approximate KL divergence."""
    loss_terms = []
    for step in steps:
        *_, value, log_prob, entropy = score(checkpoints[step["policy_id"]], step)
        log_ratio = log_prob - sum(step["log_probs"])
        advantage = step["std_advantage"]
        surrogate = min(
            math.exp(log_ratio) * advantage,
            np.clip(math.exp(log_ratio), 0.8, 1.2) * advantage,
        )
        loss_terms.append(
            (-surrogate, (value - step["value_target"]) ** 2, entropy, -log_ratio)
        )
    actor, value, entropy, approx_kl = np.mean(loss_terms, axis=0)
    return (
        len(steps),
        actor,
        value,
        entropy,
        actor + 0.5 * value - 0.01 * entropy,
        approx_kl,
    )


def test_advantages_match_reference(spark, data_dir):
    columns = ("advantage", "value_target", "std_advantage")
    expected = [
        (*step["key"], *map(step.get, columns)) for step in prepare_steps(data_dir)
    ]
    assert_same_rows(buffers.rollout_advantages(spark, data_dir), expected)


@pytest.mark.parametrize("team_size", [2, 32])
def test_scores_and_losses_match_reference_for_any_policy_group_size(
    spark, data_dir, monkeypatch, team_size
):
    monkeypatch.setattr(network, "TEAM_SIZE", team_size)
    checkpoints = load_checkpoints(data_dir)
    steps_by_rollout = defaultdict(list)
    matched_steps = [
        step for step in prepare_steps(data_dir) if step["policy_id"] in checkpoints
    ]
    for step in matched_steps:
        steps_by_rollout[step["key"][:2]].append(step)
    expected_scores = [
        (*step["key"], *score(checkpoints[step["policy_id"]], step))
        for step in matched_steps
    ]
    assert_same_rows(buffers.policy_batch_scoring(spark, data_dir), expected_scores)
    expected_losses = [
        (*key, *compute_losses(checkpoints, steps))
        for key, steps in steps_by_rollout.items()
    ]
    assert_same_rows(buffers.policy_loss_by_rollout(spark, data_dir), expected_losses)


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 33])
def test_identical_output_units_tie_for_any_batch_size(rows):
    *hidden_weights, w3, b3 = Network.untrained(1).weights
    uniform_network = Network.untrained(1).with_weights(
        [*hidden_weights, np.tile(w3[0], (len(w3), 1)), 0 * b3]
    )
    for seed in range(20):
        assert not np.any(
            network.greedy_action(
                uniform_network.outputs(
                    np.random.default_rng(seed).normal(size=(rows, 5))
                )
            )
        )


def test_gradient_matches_finite_differences(odd_dir):
    steps = [
        step | {"policy_id": 1, "value_target": step["value_target"] / 500}
        for step in prepare_steps(odd_dir)
    ]
    weights = [3 * values for values in Network.untrained(0, hidden=3).weights]
    columns = {name: np.array([step[name] for step in steps]) for name in steps[0]}
    batch = updates.Batch(
        columns["obs"],
        network.action_output_indices(columns["actions"]),
        columns["log_probs"].sum(axis=1),
        columns["std_advantage"],
        columns["value_target"],
    )
    gradient, _ = updates.compute_gradient(weights, batch, PPOObjective())
    for seed in range(5):
        direction = [
            np.random.default_rng([seed, i]).normal(size=values.shape)
            for i, values in enumerate(weights)
        ]
        loss_plus, loss_minus = (
            compute_losses(
                {
                    1: {"obs_count": 0}
                    | {
                        n: w + h * d
                        for n, w, d in zip(WEIGHT_NAMES, weights, direction)
                    }
                },
                steps,
            )[4]
            for h in (1e-7, -1e-7)
        )
        assert gradient @ np.concatenate(direction, axis=None) == pytest.approx(
            (loss_plus - loss_minus) / 2e-7, rel=1e-4
        )


def test_offline_update_reduces_loss_and_resumes_from_checkpoint(
    spark, data_dir, tmp_path
):
    steps_path, checkpoints_path = table_paths(
        data_dir, "rollout_steps", "policy_checkpoints"
    )
    first_run = {
        row.policy_id: row
        for row in offline.update_policies(
            spark, steps_path, checkpoints_path, str(tmp_path)
        ).collect()
    }
    checkpoints = load_checkpoints(data_dir)
    prepared_steps = prepare_steps(data_dir)
    assert first_run.keys() == checkpoints.keys() & {
        step["policy_id"] for step in prepared_steps
    }
    for policy_id, row in first_run.items():
        policy_steps = [
            step for step in prepared_steps if step["policy_id"] == policy_id
        ]
        updated_checkpoint = checkpoints[policy_id] | {
            name: np.array(row[name]) for name in WEIGHT_NAMES
        }
        assert all(
            updated_checkpoint[name].shape == checkpoints[policy_id][name].shape
            for name in WEIGHT_NAMES
        )
        assert all(
            (updated_checkpoint[name] != checkpoints[policy_id][name]).any()
            for name in WEIGHT_NAMES
        )
        assert row.obs_var == checkpoints[policy_id][
            "obs_var"
        ].tolist() and row.steps == len(policy_steps)
        assert row.loss_before == pytest.approx(
            compute_losses(checkpoints, policy_steps)[4], rel=1e-10
        )
        assert row.loss_after == pytest.approx(
            compute_losses({policy_id: updated_checkpoint}, policy_steps)[4], rel=1e-10
        )
        assert row.loss_after < row.loss_before

    for row in offline.update_policies(
        spark, steps_path, str(tmp_path), str(tmp_path), passes=1
    ).collect():
        assert (
            row.loss_after
            < row.loss_before
            == pytest.approx(first_run[row.policy_id].loss_after)
        )


def test_offline_update_is_independent_of_partition_count(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(updates, "SHARD_STEPS", 220)
    inputs = table_paths(sample_dir, "rollout_steps", "policy_checkpoints")
    results = []
    for num_partitions in (1, 8):
        monkeypatch.setattr(
            updates, "fan_out", lambda df, *keys: df.repartition(num_partitions, *keys)
        )
        with configured(spark, SHUFFLE_PARTITIONS_CONF, num_partitions):
            results.append(
                offline.update_policies(
                    spark, *inputs, str(tmp_path / str(num_partitions)), passes=1
                )
            )
    assert_same_rows(*results, tolerance=0)


def test_offline_update_raises_when_loss_never_improves(spark, sample_dir, tmp_path):
    inputs = table_paths(sample_dir, "rollout_steps", "policy_checkpoints")
    with pytest.raises(ArithmeticError, match="no learning rate"):
        offline.update_policies(
            spark,
            *inputs,
            str(tmp_path),
            updates.Optimiser(learning_rate=-0.001),
            passes=1,
        )


def test_critic_matches_least_squares_on_training_split_and_reloads_for_scoring(
    spark, data_dir, tmp_path
):
    steps = prepare_steps(data_dir)
    rollouts = defaultdict(set)
    for step in steps:
        rollouts[step["run_id"]].add(step["rollout"])
    is_holdout = np.array(
        [
            min(rollouts[s["run_id"]]) < s["rollout"] == max(rollouts[s["run_id"]])
            for s in steps
        ]
    )
    obs, targets = (
        np.array([step[name] for step in steps]) for name in ("obs", "value_target")
    )
    design_matrix = np.column_stack([np.ones(len(obs)), obs, obs**2])
    predicted = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[~is_holdout], targets[~is_holdout], rcond=None)[
            0
        ]
    )
    expected = [
        (*step["key"], step["value_target"], value)
        for step, value in zip(steps, predicted)
    ]

    holdout_df = offline.fit_critic(
        spark, table_path(data_dir, "rollout_steps"), str(tmp_path)
    )
    assert_same_rows(
        holdout_df, itertools.compress(expected, is_holdout), tolerance=1e-5
    )
    scored_df = offline.with_state_values(
        read_table(spark, data_dir, "rollout_steps"), str(tmp_path)
    )
    expected_scores = [(*key, value) for *key, _, value in expected]
    assert_same_rows(
        scored_df.select("run_id", "rollout", "t", "predicted"),
        expected_scores,
        tolerance=1e-5,
    )
