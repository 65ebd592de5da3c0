import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quotelab.llm import gray_index, simhash
from quotelab.llm.components import connected_components
from quotelab.session import SHUFFLE_PARTITIONS_CONF, configured, create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)

ORIGINAL = generate_text(3000, 1)
ROWS = [
    *[(doc_id, f"{ORIGINAL} edit{doc_id}") for doc_id in range(20, 30)],
    (3, ORIGINAL.upper()),
    (40, "Two Words"),
    (41, "two\twords"),
    (42, "É a"),
    (43, "é a"),
    (44, "a b c d"),
    *EDGE_CASE_ROWS,
]


def reference_simhash(text):
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = np.array(
        [
            xxhash.xxh64(b" ".join(words[start : start + 3]), seed=42).intdigest()
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def groups_of(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def hamming_clusters(fingerprints, radius):
    pairs = itertools.combinations(fingerprints, 2)
    return groups_of(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


@pytest.fixture(scope="module")
def expected():
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    groups = hamming_clusters({fingerprint for _, fingerprint in doc_fingerprints}, 3)
    ids_by_group = {
        group: [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group and doc_id is not None
        ]
        for group in groups.values()
    }
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(ids_by_group[groups[fingerprint]], default=None),
            groups[fingerprint],
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_groups_match_brute_force(spark, expected):
    assert_same_rows(
        simhash.near_duplicate_groups(
            with_conflicting_columns(create_documents_df(spark, ROWS))
        ),
        [row[:3] for row in expected],
    )
    assert {row[2] for row in expected[:11]} == {3} and len(
        {row[1] for row in expected[:11]}
    ) > 1


def test_deduplication_keeps_one_row_per_group(spark, expected):
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(canonical_id,) for canonical_id, _ in {row[2:] for row in expected}],
    )


@pytest.mark.parametrize(
    ("radius", "stretch"), [(3, 2**20), (3, 37), (6, 200), (0, 100)]
)
def test_index_preserves_connectivity_with_skewed_blocks(spark, radius, stretch):
    rng = random.Random(radius)
    fingerprints = (
        [rng.getrandbits(64) for _ in range(30)]
        + [0, 2**64 - 1]
        + [rng.getrandbits(22) for _ in range(200)]
    )
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), radius + rng.randint(0, 1)))
        )
    fingerprints = {fingerprint - 2**63 for fingerprint in fingerprints}
    fingerprints_df = create_small_df(
        spark, [{"code": fingerprint} for fingerprint in fingerprints], "code bigint"
    )
    assert groups_of(
        fingerprints,
        gray_index.find_hamming_edges(fingerprints_df, radius, stretch).collect(),
    ) == hamming_clusters(fingerprints, radius)


def test_gray_code_order_and_shared_bit_patterns(spark):
    sorted_rows = spark.range(8).orderBy(gray_index.gray_rank(F.col("id"))).collect()
    assert [row.id for row in sorted_rows] == [0, 1, 3, 2, 6, 7, 5, 4]
    (mask,), (pattern,) = gray_index.build_index(np.array([0b1100, 0b1101, 0b1111]))[-1]
    assert (~mask, pattern & mask) == (0b0011, 0b1100)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *[(500, leaf) for leaf in range(100, 900)],
        (7, 7),
    ]
    components_df = connected_components(
        create_small_df(
            spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
        )
    )
    assert_same_rows(
        components_df,
        [(node, 0) for node in range(1, 60)]
        + [(node, 100) for node in range(101, 900)],
    )


def test_connected_components_with_max_id_hub_and_null_or_duplicate_edges(spark):
    star_df = spark.range(50_000).selectExpr("id - 7 AS a", "1000000L AS b")
    degenerate_edges = [(None, 5), (2_000_000, None), (-9, -8), (-8, -9), (-9, -8)]
    components_df = connected_components(
        star_df.union(
            create_small_df(
                spark, [{"a": a, "b": b} for a, b in degenerate_edges], "a long, b long"
            )
        )
    )
    sizes_df = components_df.groupBy("root").agg(F.count_distinct("node"), F.count("*"))
    assert_same_rows(sizes_df, [(-7, 50_000, 50_000), (-9, 1, 1)])


def test_edges_within_one_chunk_point_to_min_fingerprint(spark):
    fingerprints_df = create_small_df(
        spark,
        [{"code": fingerprint} for fingerprint in (0b110, 0b111, 0b101, 0b100)],
        "code bigint",
    )
    with configured(spark, SHUFFLE_PARTITIONS_CONF, 1):
        assert {
            edge.b
            for edge in gray_index.find_hamming_edges(fingerprints_df, 3).collect()
        } == {0b100}


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
