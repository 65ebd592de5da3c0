"""Data-parallel policy updates.

Training data is split into fixed-size shards. In each turn, several workers each train a replica of a network on one
shard, and Spark averages the replicas (Stich, Local SGD converges fast and communicates little, 2019). Shards and
workers depend only on the data, so any cluster produces the same weights. Only the averages are collected to the
driver, never the training steps.
"""

import itertools
import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotelab.functions.observations import NUM_FEATURES
from quotelab.functions.stats import EPSILON
from quotelab.learning.network import (
    HEADS,
    VALUE_INDEX,
    Network,
    forward_pass,
    action_output_indices,
    log_softmax_per_head,
    to_matrix,
    reduce_per_head,
)
from quotelab.learning.scoring import PPOObjective, compute_losses, with_scores
from quotelab.session import fan_out, materialize, create_small_df
from quotelab.sources.schemas import POLICY_CHECKPOINTS

log = logging.getLogger(__name__)

LEARNER_SCHEMA = f"{POLICY_CHECKPOINTS}, optimizer_steps bigint, mean_slope array<float>, mean_square array<float>"
SHARD_STEPS = 16_384
STATE_CHUNK_SIZE = 8192
STEP_COLUMNS = [
    "policy_id",
    "obs",
    "actions",
    "old_log_prob",
    "std_advantage",
    "value_target",
]

# Decay rates of Adam's first and second moments (beta1 and beta2).
MOMENTUM, RESCALING = 0.9, 0.999

# Keeps the gradient within float32 range for actions logged with near-zero probability.
MAX_LOG_RATIO = 20


@dataclass(frozen=True)
class Optimiser:
    """Settings for Adam on shuffled mini-batches with gradient clipping. One pass uses each step `epochs` times."""

    objective: PPOObjective = PPOObjective()
    learning_rate: float = 0.0003
    epochs: int = 1
    batch_size: int = 64
    max_grad_norm: float = 0.5


class Batch(NamedTuple):
    inputs: np.ndarray
    chosen: np.ndarray
    old_log_prob: np.ndarray
    advantage: np.ndarray
    value_target: np.ndarray


class TrainingMetrics(NamedTuple):
    """Means over the last epoch's mini-batches. `capped_share` is the fraction of steps above `MAX_LOG_RATIO`."""

    policy_loss: float
    value_loss: float
    entropy: float
    kl_div: float
    capped_share: float


def compute_gradient(
    weights: Sequence[np.ndarray],
    batch: Batch,
    objective: PPOObjective,
    measured: bool = True,
) -> tuple[np.ndarray, TrainingMetrics | None]:
    """Return the flattened gradient of the batch's mean loss, and the loss metrics if `measured` is true."""
    hidden1, hidden2, outputs = forward_pass(weights, batch.inputs)
    log_probs = log_softmax_per_head(outputs)
    probs = np.exp(log_probs)
    rows = np.arange(len(log_probs))[:, None]
    log_ratio = log_probs[rows, batch.chosen].sum(axis=1) - batch.old_log_prob
    ratio = np.exp(np.minimum(log_ratio, MAX_LOG_RATIO))
    surrogate = ratio * batch.advantage
    clipped_surrogate = (
        ratio.clip(1 - objective.clip, 1 + objective.clip) * batch.advantage
    )
    value_error = outputs[:, VALUE_INDEX] - batch.value_target
    entropy_terms = -probs * log_probs

    surrogate_grad = np.where(surrogate <= clipped_surrogate, surrogate, 0)[:, None]
    grad = np.empty_like(outputs)
    grad[:, :VALUE_INDEX] = surrogate_grad * probs - objective.entropy_weight * (
        entropy_terms - probs * reduce_per_head(np.add, entropy_terms)
    )
    grad[rows, batch.chosen] -= surrogate_grad
    grad[:, VALUE_INDEX] = 2 * objective.value_weight * value_error
    grad /= len(grad)

    param_grads = []
    for layer_input, layer_weights in (
        (hidden2, weights[4]),
        (hidden1, weights[2]),
        (batch.inputs, None),
    ):
        param_grads = [(grad.T @ layer_input).ravel(), grad.sum(axis=0), *param_grads]
        if layer_weights is not None:
            grad = grad @ layer_weights * (1 - layer_input**2)
    if not measured:
        return np.concatenate(param_grads), None
    step_metrics = (
        -np.minimum(surrogate, clipped_surrogate),
        value_error**2,
        entropy_terms.sum(axis=1),
        -log_ratio,
        log_ratio > MAX_LOG_RATIO,
    )
    metrics = TrainingMetrics(*(values.mean() for values in step_metrics))
    return np.concatenate(param_grads), metrics


def _unflatten_weights(
    vector: np.ndarray, weights: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Split a flat vector into views with the same shapes as `weights`."""
    chunks = np.split(vector, np.cumsum([values.size for values in weights])[:-1])
    return [chunk.reshape(values.shape) for chunk, values in zip(chunks, weights)]


@dataclass(frozen=True, eq=False)
class Learner:
    """A network and its optimiser state: Adam's first and second moments in float32, and the step count."""

    network: Network
    mean_slope: np.ndarray
    mean_square: np.ndarray
    optimizer_steps: int = 0

    @classmethod
    def fresh(cls, network: Network) -> "Learner":
        return cls(
            network,
            *np.zeros((2, sum(values.size for values in network.weights)), np.float32),
        )

    @classmethod
    def from_row(cls, row: Row | Mapping) -> "Learner":
        """Load a learner from a checkpoint row, with or without optimiser state."""
        if "mean_slope" not in row:
            return cls.fresh(Network.from_row(row))
        moments = np.array([row["mean_slope"], row["mean_square"]], np.float32)
        return cls(Network.from_row(row), *moments, row["optimizer_steps"])

    def to_row(self) -> dict:
        return {**vars(self), **self.network.to_row()}

    def after(
        self, steps: Batch, optimiser: Optimiser, random: np.random.Generator
    ) -> tuple["Learner", TrainingMetrics]:
        """Train on the steps in float32 and return the updated learner and its metrics."""
        steps = Batch(
            *(
                column.astype(np.float32) if column.dtype.kind == "f" else column
                for column in steps
            )
        )
        flat_weights = np.concatenate(self.network.weights, axis=None, dtype=np.float32)
        weights = _unflatten_weights(flat_weights, self.network.weights)
        count = len(steps.inputs)
        adam_steps = self.optimizer_steps
        first_moment = self.mean_slope.copy()
        second_moment = self.mean_square.copy()
        for epoch in range(1, optimiser.epochs + 1):
            metric_sums, is_last, order = (
                np.zeros(len(TrainingMetrics._fields)),
                epoch == optimiser.epochs,
                random.permutation(count),
            )
            column_batches = (
                np.array_split(column[order], -(-count // optimiser.batch_size))
                for column in steps
            )
            for batch in map(Batch, *column_batches):
                grad, metrics = compute_gradient(
                    weights, batch, optimiser.objective, measured=is_last
                )
                grad *= min(
                    1.0,
                    optimiser.max_grad_norm / (float(np.linalg.norm(grad)) + EPSILON),
                )
                adam_steps += 1
                first_moment += (1 - MOMENTUM) * (grad - first_moment)
                second_moment += (1 - RESCALING) * (grad * grad - second_moment)
                step_size = (
                    optimiser.learning_rate
                    * (1 - RESCALING**adam_steps) ** 0.5
                    / (1 - MOMENTUM**adam_steps)
                )
                flat_weights -= (
                    step_size * first_moment / (np.sqrt(second_moment) + EPSILON)
                )
                if is_last:
                    metric_sums += len(batch.inputs) * np.array(metrics)
        trained = Learner(
            self.network.with_weights(weights), first_moment, second_moment, adam_steps
        )
        return trained, TrainingMetrics(*(metric_sums / count).tolist())

    def _parts(self) -> list[np.ndarray]:
        network = self.network
        counts = np.array([self.optimizer_steps, network.obs_count])
        return [
            counts,
            network.obs_mean,
            network.obs_var,
            self.mean_slope,
            self.mean_square,
            *network.weights,
        ]

    def state(self) -> np.ndarray:
        """Flatten the full learner state into one vector for averaging."""
        return np.concatenate(self._parts(), axis=None, dtype=np.float64)

    def moved_to(self, mean_state: np.ndarray, copies: int) -> "Learner":
        """Return a learner with the mean state of its trained replicas. Its normaliser counts all their observations."""
        (adam_steps, mean_obs_count), *parts = _unflatten_weights(
            mean_state, self._parts()
        )
        obs_mean, obs_var, first_moment, second_moment, *weights = (
            part.astype(np.float32) for part in parts
        )
        obs_count = self.network.obs_count + round(
            copies * (mean_obs_count - self.network.obs_count)
        )
        network = Network(
            (), obs_count, obs_mean.astype(float), obs_var.astype(float)
        ).with_weights(weights)
        return Learner(network, first_moment, second_moment, round(adam_steps))


def build_learner_table(
    spark: SparkSession, learners: Iterable[tuple[Learner, Mapping]], also: str
) -> DataFrame:
    """Build a checkpoint table of learners, each with its `policy_id` and the extra columns declared in `also`."""
    return create_small_df(
        spark,
        [{**learner.to_row(), **fields} for learner, fields in learners],
        f"{LEARNER_SCHEMA}, {also}",
    )


class Rota(NamedTuple):
    """Shard schedule: a number of sequential turns, each processed by parallel workers."""

    turns: int
    workers: int

    @classmethod
    def of(cls, num_shards: int, workers: int | None = None) -> "Rota":
        """Build a schedule. By default, turns and workers both scale with the square root of the shard count.

        More data therefore gives both more updates and lower variance per update.
        """
        workers = max(1, min(workers or math.isqrt(num_shards), num_shards))
        return cls(max(1, math.ceil(num_shards / workers)), workers)

    def places(self, shard_key: Column) -> dict[str, Column]:
        """Return the `turn` and `worker` columns that assign rows to shards by an integer key."""
        shard_id = F.pmod(shard_key, F.lit(self.turns * self.workers))
        return {
            "turn": F.floor(shard_id / self.workers).cast("int"),
            "worker": (shard_id % self.workers).cast("int"),
        }


def average_learners(
    copies: DataFrame, learners: Mapping[int, Learner]
) -> dict[int, Learner]:
    """Return a learner for each `policy_id` with the mean `state` of its workers, weighted by `weight`.

    States are averaged in chunks, always in worker order.
    """

    def average_chunks(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("worker")
        values = (
            chunks["piece"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(chunks), -1)
        )
        mean_chunk = np.average(values, axis=0, weights=chunks["weight"].to_numpy())
        group_keys = {name: chunks[name][:1] for name in ("policy_id", "start")}
        return pa.table({**group_keys, "copies": [len(chunks)], "piece": [mean_chunk]})

    chunks_df = copies.selectExpr(
        "*", f"explode(sequence(1, size(state), {STATE_CHUNK_SIZE})) AS start"
    ).selectExpr(
        "policy_id",
        "start",
        "worker",
        "weight",
        f"slice(state, start, {STATE_CHUNK_SIZE}) AS piece",
    )
    schema = "policy_id bigint, start int, copies bigint, piece array<double>"
    means = (
        chunks_df.groupBy("policy_id", "start")
        .applyInArrow(average_chunks, schema)
        .toArrow()
        .sort_by("start")
    )
    averaged = {}
    for key in means["policy_id"].unique().to_pylist():
        policy_means = means.filter(means["policy_id"].to_numpy() == key)
        averaged[key] = learners[key].moved_to(
            policy_means["piece"].combine_chunks().flatten().to_numpy(),
            policy_means["copies"][0].as_py(),
        )
    return averaged


def _train_on_shards(
    shards: DataFrame,
    learners: Mapping[int, Learner],
    optimiser: Optimiser,
    seed: Sequence[int],
) -> dict[int, Learner]:
    """Train each learner on its shards in parallel. Learners without a shard are omitted."""

    def train_shard(shard: pa.Table) -> pa.Table:
        (steps,) = shard.sort_by("draw").combine_chunks().to_batches()
        learner = learners[steps["policy_id"][0].as_py()]
        worker = steps["worker"][0].as_py()
        inputs = learner.network.normalise(to_matrix(steps["obs"], NUM_FEATURES))
        targets = [steps[name].to_numpy() for name in STEP_COLUMNS[3:]]
        batch = Batch(
            inputs,
            action_output_indices(to_matrix(steps["actions"], len(HEADS))),
            *targets,
        )
        trained, _ = learner.after(
            batch, optimiser, np.random.default_rng([*seed, worker])
        )
        group_keys = {name: steps[name][:1] for name in ("policy_id", "worker")}
        return pa.table(
            {**group_keys, "weight": [float(len(steps))], "state": [trained.state()]}
        )

    partitioned_df = fan_out(
        shards.where(F.col("policy_id").isin(list(learners))), "policy_id", "worker"
    )
    schema = "policy_id bigint, worker int, weight double, state array<double>"
    return average_learners(
        partitioned_df.groupBy("policy_id", "worker").applyInArrow(train_shard, schema),
        learners,
    )


class TrainingResult(NamedTuple):
    learner: Learner
    steps: int
    loss_before: float
    loss_after: float


def train_on_stored_steps(
    steps: DataFrame,
    learners: Mapping[int, Learner],
    optimiser: Optimiser = Optimiser(),
    passes: int = 4,
    max_attempts: int = 6,
) -> dict[int, TrainingResult]:
    """Train each learner for several passes over its stored steps, and measure its loss before and after.

    If the loss doesn't decrease, the learner restarts with a lower learning rate; `ArithmeticError` is raised if every
    attempt fails. Learners without steps are omitted. Warns about steps that are so unlikely under the logged policy
    that their gradient is capped.
    """

    def evaluate_losses(candidates: Mapping[int, Learner]) -> dict[int, Row]:
        scored_df = with_scores(
            steps, {key: learner.network for key, learner in candidates.items()}
        )
        capped_count = F.expr(
            f"count_if(log_prob - old_log_prob > {MAX_LOG_RATIO}) AS capped"
        )
        rows = compute_losses(
            scored_df, "policy_id", objective=optimiser.objective, also=[capped_count]
        ).collect()
        for row in rows:
            if row.capped:
                log.warning(
                    "the probability ratio of %d steps of policy %d is capped",
                    row.capped,
                    row.policy_id,
                )
        return {row.policy_id: row for row in rows}

    baseline, results = evaluate_losses(learners), {}
    if not baseline:
        return results
    schedules = {
        key: Rota.of(math.ceil(row.steps / SHARD_STEPS))
        for key, row in baseline.items()
    }
    assignments = {
        key: schedule.places(F.col("draw")) for key, schedule in schedules.items()
    }
    assigned_df = steps.where(F.col("policy_id").isin(list(baseline))).withColumn(
        "draw", F.xxhash64(*STEP_COLUMNS)
    )
    for name in ("turn", "worker"):
        by_policy = [
            F.when(F.col("policy_id") == key, columns[name])
            for key, columns in assignments.items()
        ]
        assigned_df = assigned_df.withColumn(name, F.coalesce(*by_policy))
    shards = materialize(assigned_df.hint("rebalance", "turn"), "shards", "turn")

    for attempt in range(max_attempts):
        pending = {key: learners[key] for key in baseline if key not in results}
        attempt_optimiser = replace(
            optimiser, learning_rate=optimiser.learning_rate / 4**attempt
        )
        for pass_index, turn in itertools.product(
            range(passes), range(max(schedules[key].turns for key in pending))
        ):
            pending |= _train_on_shards(
                shards.where(F.col("turn") == turn),
                pending,
                attempt_optimiser,
                [pass_index, turn],
            )
        for key, row in evaluate_losses(pending).items():
            if row.total_loss < baseline[key].total_loss:
                results[key] = TrainingResult(
                    pending[key], row.steps, baseline[key].total_loss, row.total_loss
                )
        if len(results) == len(baseline):
            return results
    raise ArithmeticError(
        f"no learning rate lowered the loss of the policies {sorted(baseline.keys() - results.keys())}"
    )
