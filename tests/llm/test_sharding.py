import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quotelab.llm import queries, sharding
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_statement,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_shard_assignments(rows, num_shards):
    doc_stats = [
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, text in rows
        for data in [(text or "").encode()]
    ]
    total_bytes = sum(size for _, size, _ in doc_stats)
    offset = 0
    docs_per_shard = Counter()
    for doc_id, size, crc in sorted(
        doc_stats, key=lambda row: (row[0] is None, row[0], row[2])
    ):
        shard = (2 * offset + size) * num_shards // (2 * total_bytes)
        yield doc_id, size, crc, shard, docs_per_shard[shard], offset
        docs_per_shard[shard] += 1
        offset += size


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, [(7, "the same row")] * 64, []],
    ids=["odd", "one row repeated", "empty"],
)
def test_assignment_matches_sequential_prefix_sum(spark, rows):
    assignments_df = sharding.assign_shards(
        with_conflicting_columns(create_documents_df(spark, rows)), 16
    )
    assert_same_rows(assignments_df, reference_shard_assignments(rows, 16))
    assert_no_python_udfs(assignments_df)


def test_written_shards_are_contiguous_and_balanced(spark, tmp_path):
    rows = [(doc_id, generate_text(5 + doc_id % 40, doc_id)) for doc_id in range(400)]
    sharding.write_shards(
        with_conflicting_columns(create_documents_df(spark, rows)),
        str(tmp_path / "out"),
        4,
    )
    shards = [
        pq.read_table(tmp_path / "out" / f"shard={shard}").to_pydict()
        for shard in range(4)
    ]
    assert [
        row for shard in shards for row in zip(shard["doc_id"], shard["text"])
    ] == rows
    shard_sizes = [sum(len(text) + 1 for text in shard["text"]) for shard in shards]
    assert all(
        abs(size - sum(shard_sizes) / 4) < max(len(text) for _, text in rows)
        for size in shard_sizes
    )
    assert shards[1]["slot"] == list(range(len(shards[1]["slot"]))) and set(
        shards[1]["size"]
    ) == {"extra"}


def test_single_shard_is_written_in_parallel_to_ordered_files(spark, tmp_path):
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "repeat('x', CAST(id % 50 AS int)) AS text"
    )
    sharding.write_shards(docs_df, str(tmp_path / "out"), 1)
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in sorted(tmp_path.glob("out/shard=0/*.parquet"))
    ]
    assert [slot for slots in slots_per_file for slot in slots] == list(range(2000))
    assert max(map(len, slots_per_file)) < 700


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_statement(
        queries.balanced_shards(spark, sample_dir), "shard_places", sample_dir
    )
