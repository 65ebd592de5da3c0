"""Shuffle large numbers of small records as compressed blocks, since Spark's cost scales with rows rather than bytes."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelab.llm.arrays import is_run_start, trim_allocators
from quotelab.session import arrow_schema

BLOCK_SCHEMA = "group bigint, size bigint, block binary"
BUFFER_BYTES = 2**24

# Memory is released after processing a group of at least this many bytes.
LARGE_GROUP_BYTES = 2**20


def pack_blocks(records: pa.RecordBatch) -> pa.RecordBatch:
    """Pack the records into one compressed block per `group` value, containing the remaining columns."""
    order = np.argsort(groups := records["group"].to_numpy(), kind="stable")
    starts = np.flatnonzero(is_run_start(groups[order]))
    payload = records.drop_columns("group")
    blocks = []
    sizes = []
    for start, stop in itertools.pairwise([*starts, len(order)]):
        serialized = payload.take(order[start:stop]).serialize()
        blocks.append(pa.compress(serialized, "zstd", asbytes=True))
        sizes.append(len(serialized))
    blocks = pa.array(blocks, pa.binary())
    sizes = pa.array(sizes, pa.int64())
    return pa.record_batch(
        {
            "group": groups[order[starts]].astype(np.int64),
            "size": sizes,
            "block": blocks,
        }
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    output_schema: str,
) -> DataFrame:
    """Run `mapInArrow` and release memory after each task, so that idle workers don't retain it."""

    def apply_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        trim_allocators()

    return df.mapInArrow(apply_and_release, output_schema)


def _drain_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the buffer, so the records aren't held in memory twice."""
    records = pa.concat_batches(buffer)
    buffer.clear()
    return records


def map_to_blocks(
    df: DataFrame,
    make_records: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Map each partition to records and pack them into blocks. Records are buffered first to produce large blocks."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for records in make_records(batches):
            buffer.append(records)
            if (buffered_bytes := buffered_bytes + records.nbytes) >= BUFFER_BYTES:
                yield pack_blocks(_drain_batches(buffer))
                buffered_bytes = 0
        if buffer:
            yield pack_blocks(_drain_batches(buffer))

    return map_batches(df, pack_partition, BLOCK_SCHEMA)


def apply_to_groups(
    blocks: DataFrame,
    records: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    output_schema: str,
) -> DataFrame:
    """Apply `func` to all records of each group. The caller must ensure that each group fits in memory."""
    record_schema = arrow_schema(records)

    def unpack_and_apply(group: pa.Table) -> pa.Table:
        compressed = zip(group["block"].to_pylist(), group["size"].to_pylist())
        batches = (
            pa.ipc.read_record_batch(pa.decompress(block, size, "zstd"), record_schema)
            for block, size in compressed
        )
        result = pa.table(func(pa.concat_batches(list(batches))))
        if group["size"].to_numpy().sum() >= LARGE_GROUP_BYTES:
            trim_allocators()
        return result

    return blocks.groupBy("group").applyInArrow(unpack_and_apply, output_schema)
