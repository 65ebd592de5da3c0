"""Split documents into contiguous shards of nearly equal byte size using a global prefix sum.

Rows are range-partitioned. A row's offset is the total size of the preceding partitions plus the running sum within its
own, so only the per-partition totals have to pass through a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelab.llm.columns import id_nulls_last, or_empty
from quotelab.llm.tables import materialise_and_clean_shuffle, get_shuffle_partitions

SORT_COLUMNS = ("sort_id", "text_crc32", "size")


def _range_partition(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Range-partition the rows and add their partition ID.

    The result is materialised because Spark resamples the range boundaries for each action.
    """
    payload = or_empty("text").cast("binary")
    doc_sizes = docs.select(
        "doc_id",
        id_nulls_last().alias("sort_id"),
        (F.octet_length(payload).cast("bigint") + 1).alias("size"),
        F.crc32(payload).alias("text_crc32"),
        F.spark_partition_id().alias("origin"),
        *passthrough_cols,
    )
    # Salt with the source partition ID so rows with equal sort keys can spread across range partitions.
    partitioned = doc_sizes.repartitionByRange(
        get_shuffle_partitions(docs), *SORT_COLUMNS, "origin"
    )
    return materialise_and_clean_shuffle(
        partitioned.withColumn("part", F.spark_partition_id()).drop("origin"),
        "shard-ranges",
    )


def _split_into_shards(partitioned: DataFrame, num_shards: int) -> DataFrame:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    partition_totals = partitioned.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    cumulative_window = Window.orderBy("part")
    offsets = partition_totals.select(
        "part",
        (F.sum("bytes").over(cumulative_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    partition_window = (
        Window.partitionBy("part")
        .orderBy(*SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(partitioned), "part"
    )
    assignments = repartitioned.join(F.broadcast(offsets), "part").withColumns(
        {
            "byte_offset": F.col("bytes_before")
            + F.sum("size").over(partition_window)
            - F.col("size"),
            "position": F.col("rows_before") + F.row_number().over(partition_window),
        }
    )
    shard_expr = f"CAST(2 * byte_offset + size AS decimal(20)) * {num_shards} DIV (2 * all_bytes)"
    assignments = assignments.withColumn("shard", F.expr(shard_expr).cast("int"))
    shard_starts = assignments.groupBy("shard").agg(F.min("position").alias("opening"))
    return assignments.join(F.broadcast(shard_starts), "shard").withColumn(
        "slot", F.col("position") - F.col("opening")
    )


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return one row per input row: `doc_id`, `size`, `text_crc32`, `shard`, `slot` and the global `byte_offset`.

    `size` is the text's UTF-8 byte length plus 1 for a separator; a null text is treated as empty. Rows are ordered by
    `doc_id` (nulls last), then by checksum, and each is assigned to the shard containing its middle byte. A shard's size
    therefore differs from the mean by less than the longest document, and a shard can be empty only if a document
    exceeds that mean. Slots are consecutive from 0, and duplicate rows each get their own slot. No text is shuffled.
    """
    return _split_into_shards(_range_partition(docs), num_shards).select(
        "doc_id", "size", "text_crc32", "shard", "slot", "byte_offset"
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write full rows to `path/shard=N/` as assigned by `assign_shards`, replacing any `shard` and `slot` columns.

    Each range partition is written by its own task, so a large shard spans many files. Reading them in filename order
    yields the rows in `slot` order.
    """
    assignments = _split_into_shards(
        _range_partition(docs.drop("shard", "slot"), F.struct("*").alias("row")),
        num_shards,
    )
    sharded_docs = assignments.select("row.*", "shard", "slot")
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
