"""Tests for the training loops: learning progress, checkpoint recovery, early stopping and failure handling."""

import dataclasses
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelab.learning import practice, training
from quotelab.learning.adaptation import AdaptationSettings, adapt
from quotelab.learning.network import WEIGHT_NAMES, Network, NetworkAgent
from quotelab.learning.training import Run, Syllabus, TrainingSettings, train
from quotelab.learning.updates import Learner, Optimiser
from quotelab.operators.backtest import backtest
from quotelab.operators.stopping import LinearDecay
from quotelab.plans.backtests.episodes import read_episodes
from quotelab.plans.training import online
from quotelab.session import SHUFFLE_PARTITIONS_CONF, configured
from quotelab.settings import REALISTIC
from quotelab.sources.store import Store
from quotelab.sources.tables import table_path
from tests import step_by_step as plain
from tests.comparison import assert_same_rows, load_checkpoints
from tests.test_backtests import load_recorded_episodes, run_reference_backtest

SHORT = dataclasses.replace(REALISTIC, episode_length=40, warmup=5)
SMALL_SETTINGS = TrainingSettings(
    SHORT, buffer_size=256, timesteps=1024, sync_every=2, hidden=16
)


@pytest.fixture(scope="module")
def episodes(spark):
    """Return 60 synthetic episodes with a low-amplitude sinusoidal midprice."""
    price_exprs = "100 + sin(id / 7) / 10 AS midprice", "0.02D AS spread"
    return spark.range(60 * 40).selectExpr(
        "'A' AS symbol", "id div 40 AS episode", "int(id % 40) AS t", *price_exprs
    )


@pytest.fixture
def output(spark, tmp_path, monkeypatch):
    """Redirect the training query's output to `tmp_path` and return a function that opens its store."""
    monkeypatch.setattr(online, "scratch_path", lambda *_: str(tmp_path))
    return lambda: Store(spark, tmp_path)


def compute_held_out_reward_gains(spark, data_dir, checkpoints, seeds):
    """Return each network's gain in mean reward per step on held-out episodes over its untrained baseline."""
    settings = TrainingSettings()
    market = dataclasses.replace(settings.market, reward=settings.reward)
    held_out = Syllabus.of(
        read_episodes(spark, table_path(data_dir, "quote_ticks"), market), settings
    ).held_out
    networks = {
        f"after {row.policy_id}": Network.from_row(row) for row in checkpoints.collect()
    }
    networks |= {f"before {seed}": Network.untrained(seed) for seed in seeds}
    agents = {
        name: NetworkAgent(network, market, uses_noise=True)
        for name, network in networks.items()
    }
    repeated_df = held_out.selectExpr("*", "explode(sequence(1, 8)) AS repeat")
    mean_rewards = dict(
        backtest(repeated_df, ["symbol", "repeat"], agents, market, ["reward"])
        .groupBy("agent")
        .avg("reward")
        .collect()
    )
    return [
        mean_rewards[f"after {policy_id}"] - mean_rewards[f"before {seed}"]
        for policy_id, seed in enumerate(seeds, 1)
    ]


def test_policy_training_improves_held_out_reward(spark, sample_dir, output):
    log = online.policy_training(spark, sample_dir).orderBy("update").collect()
    assert [row.timesteps for row in log] == list(range(2048, 65_537, 2048))
    assert output().read("checkpoints").first().optimizer_steps == 32 * 128
    assert sorted(
        row.timesteps for row in output().history("checkpoints").collect()
    ) == list(range(8192, 65_537, 8192))
    assert (
        min(
            compute_held_out_reward_gains(
                spark, sample_dir, output().read("checkpoints"), [42]
            )
        )
        > 0
    )


def test_multi_seed_training_improves_held_out_reward(spark, sample_dir, output):
    results = (
        online.multi_seed_training(spark, sample_dir).orderBy("policy_id").collect()
    )
    assert [row.seed for row in results] == [11, 23, 37]
    assert all(
        row.updates == (row.best_update + 12 if row.status == "stagnated" else 32)
        for row in results
    )
    assert (
        np.mean(
            compute_held_out_reward_gains(
                spark, sample_dir, output().read("checkpoints"), [11, 23, 37]
            )
        )
        > 0
    )


def test_risk_sweep_training_stops_at_first_divergence(spark, sample_dir, output):
    results = (
        online.risk_sweep_training(spark, sample_dir).orderBy("policy_id").collect()
    )
    high_kl_updates = (
        output()
        .read("training_log")
        .where("kl_div > 0.02")
        .select("policy_id", "update")
    )
    assert len(results) == 18 and all(
        row.status == "diverged" or row.updates == 32 for row in results
    )
    assert_same_rows(
        high_kl_updates,
        [(row.policy_id, row.updates) for row in results if row.status == "diverged"],
    )
    assert (
        np.mean(
            compute_held_out_reward_gains(
                spark,
                sample_dir,
                output().read("checkpoints"),
                [row.seed for row in results],
            )
        )
        > 0
    )


def test_frozen_network_does_not_diverge():
    episode = practice.Episode("A", 0, 100 + np.sin(np.arange(40)), np.full(40, 0.02))
    state = practice.Trainee(Learner.fresh(Network.untrained(1)))
    for _ in range(3):
        state, metrics, _ = practice.run_update(
            state, lambda _: episode, SMALL_SETTINGS, Optimiser(learning_rate=0), [1]
        )
        assert abs(metrics["kl_div"]) < 1e-5
    assert state.learner.network.obs_count == 3 * 256


def test_workers_use_every_episode_and_resume_exactly_on_any_partitioning(
    spark, episodes, tmp_path
):
    baseline_store = Store(spark, tmp_path / "straight")
    schedule = Syllabus.of(episodes, dataclasses.replace(SMALL_SETTINGS, timesteps=1))
    assert_same_rows(
        train(schedule, [Run(1)], SMALL_SETTINGS, baseline_store).select(
            "updates", "timesteps"
        ),
        [(4, 2 * 4 * 256)],
    )
    completed, held_out = (
        {row.episode for row in df.collect()}
        for df in (baseline_store.read("episode_log"), schedule.held_out)
    )
    # Every training episode is completed and logged, except the one still in progress on each of the two workers.
    in_progress = {
        row.cut.number
        for row in baseline_store.read("workers").where("cut IS NOT NULL").collect()
    }
    assert (
        len(held_out) == 12
        and len(in_progress) <= 2
        and completed | in_progress == set(range(60)) - held_out
    )
    num_started = (
        baseline_store.read("training_log").groupBy().sum("episodes").first()[0]
    )
    assert num_started == baseline_store.read("episode_log").count() + len(in_progress)
    with configured(spark, SHUFFLE_PARTITIONS_CONF, 1):
        repartitioned_schedule = Syllabus.of(episodes.repartition(3), SMALL_SETTINGS)
        for updates in (2, 4):
            train(
                dataclasses.replace(repartitioned_schedule, updates=updates),
                [Run(1)],
                SMALL_SETTINGS,
                resumed_store := Store(spark, tmp_path / "resumed"),
            )
    for name in ("checkpoints", "training_log", "episode_log"):
        assert_same_rows(
            resumed_store.read(name), baseline_store.read(name), tolerance=0
        )
    with pytest.raises(ValueError, match="other runs"):
        train(schedule, [Run(2)], SMALL_SETTINGS, resumed_store)


@pytest.mark.parametrize(
    "policy_ids, workers, sizes",
    [([1], 3, [1] * 3), ([1], 32, [8] * 4), ([2, 9], 20, [5] * 8)],
)
def test_workers_are_partitioned_evenly_across_cores(spark, policy_ids, workers, sizes):
    df = spark.range(workers).select(
        F.explode(F.lit(policy_ids)).alias("policy_id"), F.col("id").alias("worker")
    )
    partition_sizes = (
        training._partition_workers(df, policy_ids, workers)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert [count for _, count in partition_sizes.collect()] == sizes


def test_patience_counts_evaluations_without_strict_sharpe_improvement():
    run = Run(1)
    for run.updates, sharpe in enumerate([-1.0, -2.0, 0.5, 0.5, 0.4], 1):
        run.record_evaluation(sharpe, patience=3)
        assert run.status == "ok"
    run.record_evaluation(0.5, patience=3)
    assert (run.status, run.best_update) == ("stagnated", 3)


def test_stagnated_runs_stop_early_and_keep_best_checkpoint(spark, odd_dir, tmp_path):
    zero_lr_settings = dataclasses.replace(
        SMALL_SETTINGS,
        market=dataclasses.replace(SHORT, normalise=False),
        timesteps=10_000,
        learning_rate=LinearDecay(0, 0),
        evaluate_every=1,
        patience=1,
    )
    results = online.train_seeds(
        spark,
        table_path(odd_dir, "quote_ticks"),
        str(tmp_path),
        [11, 23],
        zero_lr_settings,
    )
    expected = [(11, "stagnated", 4, 2), (23, "stagnated", 4, 2)]
    assert_same_rows(
        results.select("seed", "status", "updates", "best_update"), expected
    )
    store = Store(spark, tmp_path)
    assert store.read("best").count() == 2
    assert {row.runs for row in store.read("summary").collect()} == {2}
    assert json.loads(store.read("settings").first().config_text)["patience"] == 1


def test_sweep_tolerates_failed_runs_and_stops_diverging_runs(spark, odd_dir, tmp_path):
    high_lr_settings = dataclasses.replace(
        SMALL_SETTINGS, learning_rate=LinearDecay(0.5, 0.1), max_kl=0.02
    )
    ticks_path = table_path(odd_dir, "quote_ticks")
    results = online.train_risk_grid(
        spark,
        ticks_path,
        str(tmp_path),
        [math.nan, 0.003],
        [30],
        [11],
        high_lr_settings,
    )
    failed, diverged = results.orderBy("policy_id").collect()
    assert (failed.status, failed.updates, failed.pnl) == (
        "failed",
        0,
        None,
    ) and "finite" in failed.error_text
    assert (diverged.status, diverged.updates) == ("diverged", 1) and math.isfinite(
        diverged.pnl
    )


def test_evaluation_count_does_not_grow_with_schedule_length():
    settings = TrainingSettings(evaluate_every=2)
    for cycles in (8, 800, 80_001):
        assert (
            3
            <= sum(
                settings.evaluates_after(cycle, 4 * cycles)
                for cycle in range(1, cycles + 1)
            )
            <= 4
        )


def test_learning_rate_and_entropy_weight_decay_over_full_schedule():
    optimisers = [
        online.DECAY_SETTINGS.optimiser(update, updates=5) for update in (0, 2, 4)
    ]
    assert [optimiser.learning_rate for optimiser in optimisers] == pytest.approx(
        [0.0003, 0.0002, 0.0001]
    )
    assert [
        optimiser.objective.entropy_weight for optimiser in optimisers
    ] == pytest.approx([0.01, 0.0075, 0.005])


def value_error(checkpoint, trajectories):
    squared_errors = []
    for steps in plain.with_reward_terms(trajectories):
        discounted_return = 0.0
        for step in reversed(steps):
            discounted_return = (
                step["pnl_change"]
                - sum(step["adaptive"][:2])
                + 0.99 * discounted_return
            )
            squared_errors.append(
                (plain.outputs(checkpoint, step["obs"])[25] - discounted_return) ** 2
            )
    return np.mean(squared_errors)


def test_per_symbol_training_uses_timestep_budget_and_reduces_value_error(
    spark, data_dir
):
    results = online.symbol_policy_training(spark, data_dir).collect()
    all_episodes = load_recorded_episodes(data_dir)
    _, pretrained = max(load_checkpoints(data_dir).items())
    trajectories = run_reference_backtest(
        all_episodes,
        {"PPO": plain.make_realistic_policy(pretrained)},
        plain.REALISTIC_MARKET,
    )
    assert sorted(("PPO", row.symbol) for row in results) == sorted(trajectories)
    for row in results:
        updates = math.ceil(
            sum(
                len(ticks)
                for key, ticks in all_episodes.items()
                if key[0] == row.symbol
            )
            / 2048
        )
        assert row[1:4] == (updates, 2048 * updates, 128 * updates)
        assert row.obs_count == pretrained["obs_count"] + row.timesteps
        fine_tuned = {
            name: np.array(row[name])
            for name in ("obs_count", "obs_mean", "obs_var", *WEIGHT_NAMES)
        }
        assert all(
            values.shape == pretrained[name].shape
            and (values != pretrained[name]).any()
            for name, values in fine_tuned.items()
        )
        assert row[4:6] == pytest.approx(
            [
                value_error(network, trajectories["PPO", row.symbol])
                for network in (pretrained, fine_tuned)
            ]
        )
    assert sum(row.error_after for row in results) < sum(
        row.error_before for row in results
    )


def test_per_symbol_training_resumes_exactly_from_checkpoints(
    spark, episodes, tmp_path
):
    """Use a small buffer so the first symbol has more episodes than fit in a task's in-memory window."""
    ticks = episodes.union(
        episodes.where("episode = 0 AND t < 3").replace("A", "B")
    ).where("t < 9")
    settings = AdaptationSettings(
        SHORT, buffer_size=8, timesteps=88, checkpoint_every=30
    )
    initial_learner = Learner.fresh(Network.untrained(1, 8))
    baseline_store = Store(spark, tmp_path / "straight")
    baseline_df = adapt(ticks, initial_learner, 1, settings, 42, baseline_store)
    for timesteps in (32, 88):
        run_settings = dataclasses.replace(settings, timesteps=timesteps)
        resumed_df = adapt(
            ticks.repartition(3),
            initial_learner,
            1,
            run_settings,
            42,
            Store(spark, tmp_path / "resumed"),
        )
    assert_same_rows(resumed_df, baseline_df, tolerance=0)
    assert_same_rows(
        baseline_store.read("checkpoints").where("symbol = 'B'").select("timesteps"),
        [(32,), (64,), (88,)],
    )
    assert baseline_store.read("training_log").count() == 2 * 11
    assert_same_rows(
        baseline_store.read("episode_log").where("symbol = 'A'").select("episode"),
        zip(range(11)),
    )


def test_per_symbol_training_resumes_exactly_mid_episode(spark, episodes, tmp_path):
    initial_learner = Learner.fresh(Network.untrained(1, 8))
    settings = AdaptationSettings(SHORT, buffer_size=25, timesteps=100)
    baseline_df = adapt(
        episodes,
        initial_learner,
        1,
        settings,
        42,
        baseline_store := Store(spark, tmp_path / "straight"),
    )
    for timesteps in (50, 100):
        run_settings = dataclasses.replace(settings, timesteps=timesteps)
        resumed_df = adapt(
            episodes,
            initial_learner,
            1,
            run_settings,
            42,
            resumed_store := Store(spark, tmp_path / "resumed"),
        )
    assert_same_rows(resumed_df, baseline_df, tolerance=0)
    assert_same_rows(
        resumed_store.read("episode_log"),
        baseline_store.read("episode_log"),
        tolerance=0,
    )
    assert_same_rows(
        resumed_store.read("episode_log").select("update", "episode", "episode_length"),
        [(2, 0, 39), (4, 1, 39)],
    )
