import tracemalloc

import numpy as np
import pyarrow as pa

from quotelab.llm import blocks, substrings
from tests.llm.corpus import generate_text


def test_map_to_blocks_groups_all_records_and_releases_memory(spark, monkeypatch):
    df, trim_calls = spark.range(1), []
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, func, schema: func)
    monkeypatch.setattr(blocks, "trim_allocators", lambda: trim_calls.append(True))
    monkeypatch.setattr(blocks, "BUFFER_BYTES", 200)
    batches = [
        pa.record_batch({"value": values, "group": values % 3})
        for values in np.arange(50).reshape(5, 10)
    ]
    schema = pa.schema({"value": pa.int64()})
    actual = {0: [], 1: [], 2: []}
    for block in pa.Table.from_batches(
        blocks.map_to_blocks(df, iter)(batches)
    ).to_pylist():
        records = pa.ipc.read_record_batch(
            pa.decompress(block["block"], block["size"], "zstd"), schema
        )
        actual[block["group"]] += records["value"].to_pylist()
    assert (
        actual == {group: list(range(group, 50, 3)) for group in actual}
        and len(trim_calls) == 1
    )


def test_leaf_generation_uses_bounded_memory_for_large_batch():
    texts = [generate_text(500, seed) for seed in range(20)] * 20
    indices = np.arange(400)
    chunks = pa.record_batch(
        {"id": indices, "variant": indices, "offset": indices, "text": texts}
    )
    partitioner = substrings._SubtreePartitioner(
        20, np.zeros(0, np.int64), waves=1, groups=4, document_groups=4
    )
    tracemalloc.start()
    try:
        num_leaves, (_, peak_bytes) = (
            sum(map(len, partitioner.leaves(0, [chunks]))),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert num_leaves == 400 * 481 and peak_bytes < 30 * 2**20
