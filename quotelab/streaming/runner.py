"""Helpers for reading file streams and committing each micro-batch to an output directory exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotelab.functions.clock import utc_date
from quotelab.session import SHUFFLE_PARTITIONS_CONF, cached, configured
from quotelab.sources.store import Draft, Store, compact_versions

BatchHandler = Callable[[DataFrame, Draft], None]

# A row is late if it is received more than this many seconds after its event time.
LATE_AFTER_SECONDS = 60

SEEN_IDS_DATASET = "seen"


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger and micro-batch settings for a file stream.

    Attributes:
        files_per_batch: maximum number of files read from each source per micro-batch.
        interval: processing-time trigger interval, such as "10 seconds". If unset, the job stops after processing
            all available files.
        partitions: number of shuffle partitions, defaulting to the session's. Fixed when the query first starts.
        merge_every: number of micro-batches after which their small files are compacted into one version.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    partitions: int | None = None
    merge_every: int = 256

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(path)
        )

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session config when it starts.
        with configured(
            spark,
            SHUFFLE_PARTITIONS_CONF,
            self.partitions or spark.conf.get(SHUFFLE_PARTITIONS_CONF),
        ):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


def commit_batches(
    stream: DataFrame,
    output: str,
    handler: BatchHandler,
    trigger_settings: TriggerSettings,
) -> StreamingQuery:
    """Start a query in which `handler` writes each micro-batch as one version of the output directory.

    Each version records its batch ID, so a batch that Spark replays after a restart isn't written twice.
    """
    store = Store(stream.sparkSession, output)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store.spark = batch.sparkSession
        if batch_id <= store.notes.get("batch", -1):
            return
        with store.commit() as draft:
            handler(batch, draft)
            draft.notes["batch"] = batch_id
        if (batch_id + 1) % trigger_settings.merge_every == 0:
            compact_versions(store, after=store.notes.get("merged", 0))

    writer = stream.writeStream.foreachBatch(commit_batch)
    return trigger_settings.start(stream.sparkSession, writer, f"{output}/_checkpoint")


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache its batch and avoid costly recomputation. Skips empty batches after the first commit."""

    def cached_handler(batch: DataFrame, draft: Draft) -> None:
        with cached(batch):
            if batch.count() or "batch" not in draft.notes:
                handler(batch, draft)

    return cached_handler


def with_deduplication(
    id_column: str, arrival_us: Column, handler: BatchHandler
) -> BatchHandler:
    """Wrap a handler to deduplicate rows across batches, no matter how much later a duplicate is delivered.

    Processed IDs are stored in the `seen` dataset. Duplicates share an arrival time, so the lookup is pruned to the
    batch's day partitions and time range, and reads almost nothing while files arrive in order.
    """

    def deduplicating_handler(batch: DataFrame, draft: Draft) -> None:
        deduped_df = batch.distinct()
        if SEEN_IDS_DATASET in draft:
            agg_exprs = (
                F.collect_set(utc_date(arrival_us)),
                F.min(arrival_us),
                F.max(arrival_us),
            )
            days, min_us, max_us = batch.agg(*agg_exprs).first()
            seen_ids = draft.read(SEEN_IDS_DATASET).where(
                F.col("day").isin(days) & F.col("arrival_us").between(min_us, max_us)
            )
            deduped_df = deduped_df.join(
                seen_ids.select(id_column), id_column, "left_anti"
            )
        with cached(deduped_df):
            new_ids = deduped_df.select(
                id_column,
                arrival_us.alias("arrival_us"),
                utc_date(arrival_us).alias("day"),
            )
            draft.append(SEEN_IDS_DATASET, new_ids, partition_by=["day"])
            handler(deduped_df, draft)

    return deduplicating_handler


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
