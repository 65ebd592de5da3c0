"""Collect rollout buffers by simulating trading with checkpointed networks."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.learning import collection
from quotelab.learning.collection import Cursor
from quotelab.learning.network import Network, map_network_batches, read_checkpoints
from quotelab.operators.rollouts import BUFFER_SIZE
from quotelab.plans.backtests.episodes import read_episodes
from quotelab.session import materialize, scratch_path
from quotelab.settings import LOGGED, MarketSettings, settings_to_json
from quotelab.sources.folders import Folder
from quotelab.sources.tables import table_path, table_paths

COLLECTION_CONFIG_FILE = "collection.json"


def collect_rollouts(
    spark: SparkSession,
    ticks: str,
    checkpoints: str,
    output: str,
    settings: MarketSettings = LOGGED,
    seed: int = 42,
    buffer_size: int = BUFFER_SIZE,
    buffers: int | None = None,
) -> DataFrame:
    """Run each checkpointed network with sampled actions and store its steps as rollout buffers.

    The output is a data folder containing `rollout_steps` and a copy of `policy_checkpoints`, and is valid input for
    any job or query on buffers. Episodes can span buffers. `buffers` limits the number of buffers collected per network
    in one call; the next call resumes with the copied checkpoints, producing the same table as a single uninterrupted
    call. Returns the new steps with their advantages.
    """
    if buffer_size < 1 or (buffers is not None and buffers < 1):
        raise ValueError("buffer_size and buffers must be above 0")
    folder, (steps_path, checkpoint_copy_path) = Folder(spark, output), table_paths(
        output, "rollout_steps", "policy_checkpoints"
    )
    config_json = settings_to_json(
        dict(
            ticks=ticks,
            checkpoints=checkpoints,
            market=settings,
            seed=seed,
            buffer_size=buffer_size,
        )
    )
    if not folder.exists(COLLECTION_CONFIG_FILE):
        read_checkpoints(spark, checkpoints).write.parquet(checkpoint_copy_path)
        folder.publish(COLLECTION_CONFIG_FILE, config_json)
    elif folder.read_last(COLLECTION_CONFIG_FILE) != config_json:
        raise ValueError(
            f"{output} holds buffers that were collected with other options; see {COLLECTION_CONFIG_FILE}"
        )
    existing_steps = (
        spark.read.parquet(steps_path)
        if Folder(spark, steps_path).exists("_SUCCESS")
        else None
    )
    episodes = read_episodes(spark, ticks, settings, seed)

    def collect_batch(networks: dict[int, Network]) -> DataFrame:
        cursors = (
            collection.get_cursors(
                existing_steps.where(F.col("policy_id").isin(list(networks))),
                buffer_size,
            )
            if existing_steps
            else {}
        )
        networks_by_cursor = defaultdict(dict) if networks else {Cursor(): {}}
        for policy_id, network in networks.items():
            networks_by_cursor[cursors.get(policy_id, Cursor())][policy_id] = network
        rollout_dfs = [
            collection.collect(
                episodes, network_group, settings, seed, buffer_size, cursor, buffers
            )
            for cursor, network_group in networks_by_cursor.items()
        ]
        return reduce(DataFrame.union, rollout_dfs)

    new_steps = materialize(
        map_network_batches(
            read_checkpoints(spark, checkpoint_copy_path), collect_batch
        ),
        "collected-steps",
    )
    collection.to_rollout_steps(new_steps).write.mode("append").parquet(steps_path)
    return new_steps.drop("last_value")


def policy_rollout_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each checkpoint's rollouts over all episodes, bootstrapping advantages at buffer boundaries."""
    ticks = table_path(data_dir, "quote_ticks")
    checkpoints = table_path(data_dir, "policy_checkpoints")
    return collect_rollouts(spark, ticks, checkpoints, scratch_path(spark, "rollouts"))
