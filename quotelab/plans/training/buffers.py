"""Prepare rollout buffers and score them with checkpointed networks."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.functions.quotes import Action
from quotelab.learning import scoring
from quotelab.learning.network import map_network_batches
from quotelab.operators import rollouts
from quotelab.operators.rollouts import BUFFER_KEY
from quotelab.sources import schemas
from quotelab.sources.tables import read_table, read_tables, table_path


def _read_buffers(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.BOOTSTRAPPED_STEPS).parquet(
        table_path(folder, "rollout_steps")
    )


def observation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the agents' three five-feature observation vectors for each logged step."""
    return rollouts.observation_vectors(read_table(spark, data_dir, "step_traces"))


def trace_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged steps to rollout buffers of observation, action, reward and done flag."""
    return rollouts.transitions(read_table(spark, data_dir, "step_traces"))


def rollout_advantages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clipped advantages, value targets and standardised advantages for each buffer."""
    input_cols = ["reward", "done", "value_est", "last_value"]
    steps = _read_buffers(spark, data_dir).select(*BUFFER_KEY, "t", *input_cols)
    return rollouts.with_advantages(steps).drop(*input_cols)


def observation_normalizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's running observation statistics after each buffer, with the exact pooled variance."""
    return rollouts.observation_statistics(read_table(spark, data_dir, "rollout_steps"))


def normalized_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each observation using its run's statistics as of the start of its buffer."""
    return rollouts.normalise_observations(read_table(spark, data_dir, "rollout_steps"))


def rollout_minibatch_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample random mini-batches from each buffer for four training epochs."""
    return rollouts.minibatches(read_table(spark, data_dir, "rollout_steps"))


def policy_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the greedy action, state value and logged action's probability for each stored observation."""
    steps, checkpoints = read_tables(
        spark, data_dir, "rollout_steps", "policy_checkpoints"
    )
    scored_df = map_network_batches(
        checkpoints, lambda networks: scoring.with_scores(steps, networks)
    )
    return scored_df.select(*BUFFER_KEY, "t", *Action._fields, *scoring.SCORE_COLUMNS)


def policy_loss_by_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the checkpointed networks' clipped policy loss, value loss, entropy and KL divergence per buffer."""
    steps = _read_buffers(spark, data_dir)
    checkpoints = read_table(spark, data_dir, "policy_checkpoints")
    prepared_df = rollouts.with_advantages(scoring.with_old_log_prob(steps))
    return scoring.compute_losses(
        map_network_batches(
            checkpoints, lambda networks: scoring.with_scores(prepared_df, networks)
        ),
        *BUFFER_KEY
    )
