"""Offline training on stored rollout buffers."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.learning import critic, updates
from quotelab.learning.network import (
    WEIGHT_NAMES,
    map_network_batches,
    read_checkpoints,
)
from quotelab.learning.scoring import with_old_log_prob
from quotelab.learning.updates import Learner, Optimiser
from quotelab.operators.rollouts import BUFFER_KEY, with_advantages
from quotelab.session import materialize, scratch_path
from quotelab.sources import schemas
from quotelab.sources.store import Store, publish
from quotelab.sources.tables import table_path, table_paths

UPDATE_METRICS_SCHEMA = "steps bigint, loss_before double, loss_after double"


def update_policies(
    spark: SparkSession,
    steps: str,
    checkpoints: str,
    output: str,
    optimiser: Optimiser = Optimiser(),
    passes: int = 4,
) -> DataFrame:
    """Train each checkpointed network on all its stored steps and upsert it into the output's `checkpoints` table.

    Checkpoints include the normaliser and optimiser state. To resume training, pass the output folder as the
    next call's `checkpoints`.
    """
    steps_df = with_old_log_prob(
        spark.read.schema(schemas.BOOTSTRAPPED_STEPS).parquet(steps)
    )
    prepared_df = materialize(
        with_advantages(steps_df).select(*updates.STEP_COLUMNS), "prepared-steps"
    )

    def train_learners(learners: dict[int, Learner]) -> DataFrame:
        results = updates.train_on_stored_steps(
            prepared_df, learners, optimiser, passes
        )
        rows = [
            (result.learner, {"policy_id": policy_id, **result._asdict()})
            for policy_id, result in results.items()
        ]
        return updates.build_learner_table(spark, rows, UPDATE_METRICS_SCHEMA)

    updated_checkpoints = map_network_batches(
        read_checkpoints(spark, checkpoints), train_learners, Learner.from_row
    )
    with Store(spark, output).commit() as draft:
        draft.upsert("checkpoints", updated_checkpoints, ["policy_id"])
    return draft.written("checkpoints")


def fit_critic(spark: SparkSession, steps: str, output: str) -> DataFrame:
    """Fit and store the value `model`, and return its predictions for each run's held-out last buffer."""
    steps_df = (
        spark.read.schema(schemas.BOOTSTRAPPED_STEPS)
        .parquet(steps)
        .drop("policy_id", "actions", "log_probs")
    )
    targets_df = materialize(
        with_advantages(steps_df).select(*BUFFER_KEY, "t", "obs", "value_target"),
        "value-targets",
    )
    split_df = critic.with_held_out(targets_df)
    publish(critic.fit(split_df.where("NOT held_out")), output, "model")
    return with_state_values(split_df.where("held_out"), output).drop("obs", "held_out")


def with_state_values(steps: DataFrame, model: str) -> DataFrame:
    """Add a `predicted` state value column computed from `obs`, using the model in a `fit_critic` output folder."""
    return steps.withColumn(
        "predicted",
        critic.predict_value(Store(steps.sparkSession, model).read("model")),
    )


def policy_offline_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each checkpointed network on its own buffers and return its weights and its loss before and after."""
    inputs = table_paths(data_dir, "rollout_steps", "policy_checkpoints")
    updated_checkpoints = update_policies(
        spark, *inputs, scratch_path(spark, "offline-update")
    )
    return updated_checkpoints.select(
        "policy_id", "steps", "loss_before", "loss_after", *WEIGHT_NAMES
    )


def critic_value_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and target value of each held-out state."""
    return fit_critic(
        spark, table_path(data_dir, "rollout_steps"), scratch_path(spark, "critic")
    )
