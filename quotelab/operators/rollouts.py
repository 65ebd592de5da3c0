"""Rollout buffers: observations, transitions, advantages, normalisation and mini-batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quotelab.functions import observations, volatility
from quotelab.functions.observations import FEATURE_SETS, NUM_FEATURES
from quotelab.functions.quotes import Action, State
from quotelab.functions.stats import EPSILON
from quotelab.functions.variants import explode_variants
from quotelab.operators.batches import rebatch_by_group
from quotelab.operators.runs import (
    IS_EPISODE_END,
    EPISODE_LENGTH,
    RUN_STEPS,
    STEP_KEY,
    episode_window,
)
from quotelab.operators.series import POSITION, Series, running_sum

# The trainer held each buffer in memory for one update, so it fits in a task. Buffers per run are unbounded.
BUFFER_KEY = ["run_id", "rollout"]
RUN_BUFFERS = Series(["run_id"], ["rollout"], slice_width=4096)
BUFFER_SIZE = 2048
BUFFERS_PER_BATCH = 256


def observation_vectors(steps: DataFrame) -> DataFrame:
    """Compute each feature set's observation after every logged step, as columns `f1` to `f5`."""
    window = episode_window()
    price_changes = (
        steps.withColumns(
            {
                "previous": F.lag("mid").over(window),
                "prices": F.row_number().over(window),
            }
        )
        .withColumn(
            "growth",
            F.expr(
                "if(mid > 0 AND previous > 0, mid / previous, nvl2(previous, 1D, NULL))"
            ),
        )
        .selectExpr("*", "ln(growth) AS log_return", "mid - previous AS difference")
    )
    vol_estimates = {
        "vol": volatility.annualised_volatility("log_return", F.col("prices"), window),
        "diff_vol": F.coalesce(
            volatility.price_change_stddev("difference", window), F.lit(0.0)
        ),
    }
    state = State(
        **{
            name: F.col(name) for name in ("mid", "spread", "inventory", *vol_estimates)
        },
        elapsed=F.expr(f"(t + 1D) / {EPISODE_LENGTH}"),
        pnl=F.col("cum_pnl"),
        mid_return=F.expr("coalesce(growth - 1, 0D)"),
    )
    feature_variants = explode_variants(
        {
            "feature_set": name,
            **{f"f{i}": value for i, value in enumerate(observe(state), 1)},
        }
        for name, observe in FEATURE_SETS.items()
    )
    return price_changes.withColumns(vol_estimates).select(*STEP_KEY, feature_variants)


def transitions(
    steps: DataFrame, buffer_size: int = BUFFER_SIZE, done_on_truncation: bool = True
) -> DataFrame:
    """Pair each step that has a reward with its pre-action observation, and assign consecutive buffers per run."""
    prev_step = F.col("before")
    state = State(
        prev_step["mid"],
        prev_step["spread"],
        prev_step["inventory"],
        F.col("t") / EPISODE_LENGTH,
        prev_step["cum_pnl"],
    )
    window = episode_window()
    lag_columns = {
        "previous_t": F.lag("t"),
        "before": F.lag(F.struct("mid", "spread", "inventory", "cum_pnl")),
    }
    transition_rows = (
        steps.withColumns(
            {name: value.over(window) for name, value in lag_columns.items()}
        )
        .where("reward IS NOT NULL AND previous_t = t - 1")
        .select(
            *STEP_KEY,
            F.array(*observations.replay(state)).alias("obs"),
            F.array(*Action._fields).alias("actions"),
            "reward",
            F.expr(IS_EPISODE_END if done_on_truncation else "is_terminated").alias(
                "done"
            ),
        )
    )
    return RUN_STEPS.number(transition_rows).selectExpr(
        *STEP_KEY,
        f"int({POSITION} div {buffer_size}) AS rollout",
        f"int({POSITION} % {buffer_size}) AS slot",
        *transition_rows.columns[len(STEP_KEY) :],
    )


@dataclass(frozen=True)
class AdvantageEstimator:
    """Generalised advantage estimation (Schulman et al., 2016), clipped at every step."""

    discount: float = 0.99
    smoothing: float = 0.95
    limit: float = 1000.0

    def of(
        self,
        rewards: np.ndarray,
        values: np.ndarray,
        done: np.ndarray,
        last_value: float = 0.0,
    ) -> np.ndarray:
        """Compute advantages for consecutive steps, vectorising the backward recursion across episodes.

        `last_value` is the bootstrap value of the state after the last step, used if its episode is not done.
        """
        ends = np.flatnonzero(np.append(done[:-1], True))
        advantages = (
            rewards + self.discount * ~done * np.append(values[1:], last_value) - values
        )
        advantages[ends] = advantages[ends].clip(-self.limit, self.limit)
        lengths = np.diff(ends, prepend=-1)
        ends = ends[np.argsort(-lengths)]
        for offset, num_active in enumerate(
            len(ends) - np.bincount(lengths).cumsum()[1:-1], 1
        ):
            indices = ends[:num_active] - offset
            unclipped = (
                advantages[indices]
                + self.smoothing * self.discount * advantages[indices + 1]
            )
            advantages[indices] = np.minimum(
                np.maximum(unclipped, -self.limit), self.limit
            )
        return advantages


def standardise_segments(
    values: np.ndarray, starts: Sequence[int] = (0,)
) -> np.ndarray:
    """Standardise each segment to zero mean and unit variance. Constant segments become all zeros."""
    sizes = np.diff(starts, append=len(values))

    def reduce_segments(ufunc: np.ufunc, array: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(array, starts).repeat(sizes)

    has_variance = reduce_segments(np.maximum, values) > reduce_segments(
        np.minimum, values
    )
    centred = np.where(
        has_variance,
        values - reduce_segments(np.add, values) / sizes.repeat(sizes),
        0.0,
    )
    return centred / (
        np.sqrt(reduce_segments(np.add, centred**2) / sizes.repeat(sizes)) + EPSILON
    )


def with_advantages(
    steps: DataFrame,
    buffer_keys: Sequence[str] = tuple(BUFFER_KEY),
    estimator: AdvantageEstimator = AdvantageEstimator(),
    order: str = "t",
) -> DataFrame:
    """Add `advantage`, `value_target` and `std_advantage`, which is standardised within the buffer.

    If `steps` has a `last_value` column, its value in each buffer's last row is used as the bootstrap value.
    Clipping makes the recursion non-linear, so it cannot be expressed as a window function. Each task processes
    many buffers per batch.
    """
    output_columns = ("advantage", "value_target", "std_advantage")

    def estimate_advantages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, POSITION, BUFFERS_PER_BATCH):
            is_buffer_start = table[POSITION].to_numpy() == 0
            values = table["value_est"].to_numpy()
            rewards = table["reward"].to_numpy()
            done = table["done"].to_numpy()
            is_buffer_end = np.roll(is_buffer_start, -1)
            if "last_value" in table.column_names:
                rewards = (
                    rewards
                    + estimator.discount
                    * (is_buffer_end & ~done)
                    * table["last_value"].fill_null(0).to_numpy()
                )
            advantage = estimator.of(rewards, values, done | is_buffer_end)
            results = (
                advantage,
                advantage + values,
                standardise_segments(advantage, np.flatnonzero(is_buffer_start)),
            )
            for name, column in zip(output_columns, results):
                table = table.append_column(name, pa.array(column))
            yield from table.drop_columns(POSITION).to_batches()

    schema = StructType(
        [*steps.schema, *[StructField(name, DoubleType()) for name in output_columns]]
    )
    numbered = steps.withColumn(
        POSITION,
        F.row_number().over(Window.partitionBy(*buffer_keys).orderBy(order)) - 1,
    )
    return numbered.sortWithinPartitions(*buffer_keys, order).mapInArrow(
        estimate_advantages, schema
    )


def _running_statistics(steps: DataFrame, own_buffer: bool) -> DataFrame:
    """Compute each run's cumulative count `seen` and per-feature arrays `mean`, `var` and `between` at every buffer.

    `var` is the mean within-buffer variance, and `between` is the variance of the buffer means. `own_buffer`
    controls whether the current buffer is included.
    """
    moments = {
        f"{name}_{i}": f"count(*) * {moment.format(x=f'double(obs[{i}])')}"
        for name, moment in (
            ("mean", "avg({x})"),
            ("var", "var_pop({x})"),
            ("square", "pow(avg({x}), 2)"),
        )
        for i in range(NUM_FEATURES)
    }
    agg_exprs = {"buffers": "1L", "seen": "count(*)", **moments}
    buffer_stats = steps.groupBy(*BUFFER_KEY).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    )

    def build_feature_array(template: str) -> str:
        return f"array({', '.join(template.format(i=i) for i in range(NUM_FEATURES))})"

    between_variance = (
        "if(buffers > 1, greatest(square_{i} / seen - pow(mean_{i} / seen, 2), 0D), 0D)"
    )
    return RUN_BUFFERS.scan(
        buffer_stats, **{name: running_sum(name, own_buffer) for name in agg_exprs}
    ).selectExpr(
        *BUFFER_KEY,
        "coalesce(seen, 0) AS seen",
        f"{build_feature_array('mean_{i} / seen')} AS mean",
        f"{build_feature_array('var_{i} / seen')} AS var",
        f"{build_feature_array(between_variance)} AS between",
    )


def observation_statistics(steps: DataFrame) -> DataFrame:
    """Return the normaliser's running statistics after each buffer, with the true variance that it underestimates."""
    return (
        _running_statistics(steps, own_buffer=True)
        .selectExpr("*", "posexplode(mean) AS (feature, running_mean)")
        .selectExpr(
            *BUFFER_KEY,
            "feature",
            "seen AS obs_count",
            "running_mean",
            "var[feature] AS running_var",
            "running_var + between[feature] AS pooled_var",
        )
    )


def normalise_observations(steps: DataFrame) -> DataFrame:
    """Normalise each observation using the running statistics of its run's preceding buffers."""

    def normalise_feature(i: int) -> Column:
        return F.expr(
            f"if(seen = 0, double(obs[{i}]), (obs[{i}] - mean[{i}]) / sqrt(var[{i}] + {EPSILON:e}))"
        )

    normalised = F.array(*map(normalise_feature, range(NUM_FEATURES))).alias("norm_obs")
    return steps.join(_running_statistics(steps, own_buffer=False), BUFFER_KEY).select(
        *BUFFER_KEY, "t", "seen", normalised
    )


def minibatches(
    steps: DataFrame, epochs: int = 4, size: int = 64, seed: int = 42
) -> DataFrame:
    """Sample as many full mini-batches per epoch as fit in each buffer.

    Steps are sampled without replacement within a batch, but batches are independent and may overlap.
    """

    def sample_batches(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rng = np.random.default_rng(
            [part % 2**64 for part in (seed, *(scalar.as_py() for scalar in key))]
        )
        shape = (epochs, len(table) // size, size)
        row_indices = [
            rng.choice(len(table), size, replace=False)
            for _ in range(shape[0] * shape[1])
        ]
        sampled = table.sort_by("t").take(np.array(row_indices, int).ravel())
        for name, axis_indices in zip(
            ("epoch", "batch", "slot"), np.indices(shape, np.int32)
        ):
            sampled = sampled.append_column(name, pa.array(axis_indices.ravel()))
        return sampled

    schema = "run_id bigint, rollout int, epoch int, batch int, slot int, t int, actions array<int>, reward double"
    return (
        steps.select(*BUFFER_KEY, "t", "actions", "reward")
        .groupBy(*BUFFER_KEY)
        .applyInArrow(sample_batches, schema)
    )
