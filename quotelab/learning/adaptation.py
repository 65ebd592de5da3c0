"""Per-symbol fine-tuning of a network, with one update per rollout buffer and checkpoints keyed by timestep.

A symbol's updates are sequential, so training is parallelised across symbols. It runs in rounds: in each, a task
receives a symbol's checkpoint and a bounded window of its episodes, and runs a bounded number of updates. A skewed
symbol therefore needs more rounds but no more memory, and losing an executor costs one round for its symbols.
"""

import zlib
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions.rewards import Reward
from quotelab.learning.experience import (
    OBSERVATION_INPUTS,
    build_observations,
    backtest_networks,
)
from quotelab.learning.network import VALUE_INDEX, Network
from quotelab.learning.practice import (
    ROLLOUT_STATE_SCHEMA,
    EPISODE_LOG_SCHEMA,
    UPDATE_LOG_SCHEMA,
    RolloutSettings,
    Trainee,
    run_update,
    pack_episodes,
    unpack_episodes,
)
from quotelab.learning.updates import LEARNER_SCHEMA, Learner, Optimiser
from quotelab.operators.joins import lookup
from quotelab.operators.rollouts import AdvantageEstimator
from quotelab.session import arrow_schema, fan_out, materialize, create_small_df
from quotelab.settings import LOGGED
from quotelab.sources.store import Store

SCORING_BATCH_EPISODES = 64

CHECKPOINT_SCHEMA = f"timesteps bigint, updates bigint, started bigint, {ROLLOUT_STATE_SCHEMA}, {LEARNER_SCHEMA}"
TRAINING_ROUND_SCHEMA = f"""
    symbol string, checkpoints array<struct<{CHECKPOINT_SCHEMA}>>, updates array<struct<{UPDATE_LOG_SCHEMA}>>,
    episodes array<struct<{EPISODE_LOG_SCHEMA}>>
"""


@dataclass(frozen=True)
class AdaptationSettings(RolloutSettings):
    """Settings for fine-tuning a saved network.

    Attributes:
        timesteps: the training budget per symbol; defaults to the number of ticks in its episodes.
        checkpoint_every: a checkpoint is taken after each update that reaches a new multiple of this many timesteps.
        checkpoints_per_leg: the maximum number of checkpoints a task produces in a round before they are persisted.
    """

    reward: Reward = LOGGED.reward
    optimiser: Optimiser = Optimiser(epochs=4)
    timesteps: int | None = None
    checkpoint_every: int = 10_000
    checkpoints_per_leg: int = 20

    @property
    def window(self) -> int:
        """The number of episodes loaded per task. Each has at least one step, so half of them always fill a buffer."""
        return 2 * self.buffer_size


def _run_training_round(
    packed: DataFrame,
    pending: DataFrame,
    base_learner: Learner,
    policy_id: int,
    settings: AdaptationSettings,
    seed: int,
) -> DataFrame:
    schema = arrow_schema(TRAINING_ROUND_SCHEMA)
    buffer_size = settings.buffer_size

    def build_checkpoint(trainee: Trainee) -> dict:
        return {
            **vars(trainee),
            **trainee.carried(),
            **trainee.learner.to_row(),
            "policy_id": policy_id,
            "timesteps": trainee.updates * buffer_size,
        }

    def train_symbol(window: pa.Table, states: pa.Table) -> pa.Table:
        (state,), episodes = states.to_pylist(), {
            episode.number: episode for episode in unpack_episodes(window)
        }
        trainee = Trainee(base_learner, reward_scale=1.0)
        num_episodes = state["episodes"]
        if state["updates"]:
            trainee = Trainee(
                Learner.from_row(state), 1.0, state["updates"], state["started"]
            ).carrying(state)
        max_started = (
            trainee.started + buffer_size if num_episodes > settings.window else np.inf
        )
        symbol_seed = [seed, zlib.crc32(state["symbol"].encode())]
        checkpoints = []
        update_logs = []
        episode_logs = []
        done = False
        while not done and len(checkpoints) < settings.checkpoints_per_leg:
            trainee, update_log, new_episode_logs = run_update(
                trainee,
                lambda position: episodes[position % num_episodes],
                settings,
                settings.optimiser,
                symbol_seed,
            )
            update_logs.append(update_log)
            episode_logs += new_episode_logs
            done = (
                update_log["timesteps"] >= state["budget"]
                or trainee.started > max_started
            )
            if (
                done
                or update_log["timesteps"] % settings.checkpoint_every < buffer_size
            ):
                checkpoints.append(build_checkpoint(trainee))
        return pa.table(
            [[state["symbol"]], [checkpoints], [update_logs], [episode_logs]],
            schema=schema,
        )

    cursors = pending.selectExpr(
        "symbol", "episodes", "coalesce(started, 0) AS started"
    )
    # A window is one block long, so it can only extend into the next block or wrap around to the first.
    block_expr = f"explode(array(0, pmod(started, episodes) div {settings.window} + step)) AS block"
    blocks = (
        cursors.selectExpr("*", "explode(array(0, 1)) AS step")
        .selectExpr(block_expr)
        .distinct()
        .collect()
    )
    candidates = packed.where(F.col("block").isin([row["block"] for row in blocks]))
    windows = lookup(candidates, cursors, ["symbol"], ["episode"]).where(
        f"pmod(episode - started, episodes) < {settings.window}"
    )
    grouped = [
        fan_out(df, "symbol").groupBy("symbol")
        for df in (windows.select(packed.columns), pending)
    ]
    return (
        grouped[0].cogroup(grouped[1]).applyInArrow(train_symbol, TRAINING_ROUND_SCHEMA)
    )


def _get_latest_timesteps(checkpoints: DataFrame) -> DataFrame:
    return checkpoints.groupBy("symbol").agg(F.max("timesteps").alias("timesteps"))


def _select_checkpoints(checkpoints: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join checkpoints to the keys in `wanted`. Checkpoint rows are large, so avoid shuffling them."""
    join_keys = ["symbol", "timesteps"]
    return lookup(
        checkpoints, wanted.select(*join_keys), join_keys, ["updates"], "left_semi"
    )


def get_latest_checkpoints(store: Store) -> DataFrame:
    checkpoints = store.read("checkpoints")
    return _select_checkpoints(checkpoints, _get_latest_timesteps(checkpoints))


def adapt(
    ticks: DataFrame,
    base_learner: Learner,
    policy_id: int,
    settings: AdaptationSettings,
    seed: int,
    store: Store,
) -> DataFrame:
    """Fine-tune a network for each symbol that has at least one step, and return the final checkpoints.

    Training resumes from a symbol's latest checkpoint, or starts from `base_learner`. It cycles through the episodes in
    order, and an episode can span buffers. Appends to three tables in the store: `checkpoints` (keyed by `symbol` and
    `timesteps`), `training_log` (one row per update) and `episode_log` (one row per completed episode).
    """
    packed = pack_episodes(ticks).withColumn(
        "block", F.expr(f"episode div {settings.window}")
    )
    packed = materialize(packed.hint("rebalance", "block"), "episodes", "block")
    budget = F.sum("ticks") if settings.timesteps is None else F.lit(settings.timesteps)
    symbols = packed.groupBy("symbol").agg(
        F.expr("count_if(ticks > 1) AS episodes"), budget.alias("budget")
    )
    symbols = symbols.where("episodes > 0")
    empty_df = create_small_df(store.spark, [], f"symbol string, {CHECKPOINT_SCHEMA}")
    checkpoints = store.read("checkpoints") if "checkpoints" in store else empty_df
    while True:
        unfinished = symbols.join(
            _get_latest_timesteps(checkpoints), "symbol", "left"
        ).where("coalesce(timesteps, 0) < budget")
        unfinished = materialize(unfinished, "behind")
        if "checkpoints" in store and unfinished.isEmpty():
            return get_latest_checkpoints(store)
        symbols = unfinished.drop("timesteps")
        pending = materialize(
            symbols.join(
                _select_checkpoints(checkpoints, unfinished), "symbol", "left"
            ),
            "pending",
        )
        round_df = materialize(
            _run_training_round(
                packed.where("ticks > 1"),
                pending,
                base_learner,
                policy_id,
                settings,
                seed,
            ),
            "leg",
        )
        with store.commit() as txn:
            txn.append(
                "checkpoints", round_df.select("symbol", F.inline("checkpoints"))
            )
            txn.append(
                "training_log", round_df.select("symbol", F.inline("updates")), "csv"
            )
            txn.append("episode_log", round_df.select(F.inline("episodes")), "csv")
        # Every unfinished symbol was trained in this round, so there is no need to re-read older checkpoints.
        checkpoints = txn.written("checkpoints")


def compute_value_errors(
    ticks: DataFrame,
    before: Network,
    adapted: DataFrame,
    settings: AdaptationSettings,
    seed: int,
) -> DataFrame:
    """Compute the per-symbol mean squared error of state values against discounted returns, before and after adaptation.

    Both networks are scored on the steps from a back-test of the `before` network, in batches of episodes.
    """
    market = replace(settings.market, reward=settings.reward)
    return_estimator = AdvantageEstimator(
        settings.advantage.discount, smoothing=1.0, limit=np.inf
    )
    columns = [*OBSERVATION_INPUTS, "reward", "done"]
    trace = backtest_networks(ticks, ["symbol"], {0: before}, market, columns, seed)
    steps = materialize(
        trace.withColumn("block", F.expr(f"episode div {SCORING_BATCH_EPISODES}")),
        "scored-steps",
    )
    blocks = steps.selectExpr("symbol AS symbol", "block AS block").distinct()
    networks = blocks.join(adapted.drop("mean_slope", "mean_square"), "symbol")
    output_ddl = "symbol string, steps bigint, before double, after double"
    schema = arrow_schema(output_ddl)

    def score_block(block: pa.Table, checkpoints: pa.Table) -> pa.Table:
        block = block.sort_by([("episode", "ascending"), ("t", "ascending")])
        values = {name: block[name].to_numpy() for name in ("t", *columns)}
        obs = np.column_stack(build_observations(values, market))
        targets = return_estimator.of(
            values["reward"], np.zeros(len(obs)), values["done"]
        )

        def sum_squared_errors(network: Network) -> float:
            return (
                (network.outputs(network.normalise(obs))[:, VALUE_INDEX] - targets) ** 2
            ).sum()

        rows = [
            {
                "symbol": row["symbol"],
                "steps": len(obs),
                "before": sum_squared_errors(before),
                "after": sum_squared_errors(Network.from_row(row)),
            }
            for row in checkpoints.to_pylist()
        ]
        return pa.Table.from_pylist(rows, schema)

    grouped = [
        fan_out(df, "symbol", "block").groupBy("symbol", "block")
        for df in (steps, networks)
    ]
    mse_columns = [
        F.expr(f"sum({name}) / sum(steps) AS error_{name}")
        for name in ("before", "after")
    ]
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(score_block, output_ddl)
        .groupBy("symbol")
        .agg(*mse_columns)
    )
