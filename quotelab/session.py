"""SparkSession utilities and the shared scratch directory for intermediate data."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Window functions and backtests cost far more per byte than a scan, so preserve parallelism for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training updates and micro-batches repeat the same query plans, so they benefit from a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# In local mode the driver JVM also runs the tasks, so it is tuned for throughput.
LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for this library. Job results do not depend on this tuning."""
    local_conf = (
        {"spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS}
        if master and _is_local_master(master)
        else {}
    )
    builder = SparkSession.builder.appName("quotelab").config(
        map={**SESSION_DEFAULTS, **local_conf, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local_master(master: str) -> bool:
    return master.startswith("local")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory shared by all executors."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not _is_local_master(spark.sparkContext.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        root = _local_scratch_dir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@functools.cache
def _local_scratch_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="quotelab-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def materialize(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame to the scratch directory as Parquet and read it back, so it survives executor loss."""
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def fan_out(rows: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition a DataFrame that is compute-intensive relative to its size.

    Adaptive query execution sizes partitions by bytes and would coalesce this data into a few tasks. The partition
    count is the maximum of the default parallelism, the configured shuffle partitions and `at_least`.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_CONF, "1")),
        at_least,
    )
    return rows.repartition(num_partitions, *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results. Use when each would underutilise the cluster."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        # With pinned thread mode off there is nothing to inherit, and PySpark returns the session, not a decorator.
        futures = [
            pool.submit(
                action if inherit_properties is spark else inherit_properties(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist on exit. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config value and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema, for tasks that build their output from rows."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as models or run states."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)
