import functools

import pytest
import xxhash
from pyspark.sql import functions as F

from quotelab.llm import sketches
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def shingles(text):
    words = words_of(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def hash_of(shingle):
    """Hash a shingle as Spark hashes an array, seeding each element's hash with the previous hash."""
    return (
        functools.reduce(
            lambda seed, word: xxhash.xxh64_intdigest(word.encode(), seed), shingle, 42
        )
        >> 1
    )


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    sketches_df = sketches.with_sketches(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert_no_python_udfs(sketches_df)
    rows = sketches_df.select(
        "text",
        "sketch",
        sketches.sketch("text", scale=1),
        sketches.sketch_to_hex("sketch"),
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, sketch, all_hashes, sketch_hex in rows:
        assert all_hashes == sorted(map(hash_of, shingles(text)))
        assert sketch == sorted(value for value in all_hashes if value < 2**60)
        assert sketch_hex == "".join(f"{value:016x}" for value in sketch)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    book = generate_text(40_000, 1)
    excerpt = " ".join(book.split()[5000:6000]) + " " + generate_text(1000, 2)
    pair_df = spark.range(1).select(
        sketches.sketch(F.lit(excerpt)).alias("a"),
        sketches.sketch(F.lit(book)).alias("b"),
    )
    estimates_df = pair_df.select(
        sketches.containment("a", "b"),
        sketches.containment("b", "a"),
        sketches.jaccard_similarity("a", "b"),
    )
    a, b = shingles(excerpt), shingles(book)
    exact_scores = len(a & b) / len(a), len(a & b) / len(b), len(a & b) / len(a | b)
    assert tuple(estimates_df.first()) == pytest.approx(exact_scores, rel=0.2)


def test_merged_sketch_is_union_of_inputs(spark):
    sketches_df = sketches.with_sketches(
        create_documents_df(
            spark,
            [
                (1, generate_text(300, 1)),
                (1, generate_text(400, 1)),
                (2, generate_text(300, 2)),
            ],
        )
    )
    input_sketches = [row["sketch"] for row in sketches_df.collect()]
    merged_col = sketches.merge(
        sketches.merge(F.lit(input_sketches[0]), F.lit(input_sketches[1])),
        F.lit(input_sketches[2]),
    )
    merged_sketch, containment = (
        spark.range(1)
        .select(merged_col, sketches.containment(F.lit(input_sketches[0]), merged_col))
        .first()
    )
    assert merged_sketch == sorted(set().union(*input_sketches)) and containment == 1
    assert (
        sorted(
            row["hash"]
            for row in sketches.merge_groups(sketches_df, "source").collect()
        )
        == merged_sketch
    )


def test_empty_sketches_and_tables(spark):
    empty_sketch = sketches.sketch(F.lit(""))
    nonempty_sketch = sketches.sketch(F.lit(generate_text(200, 1)))
    similarity_cols = (
        sketches.containment(empty_sketch, empty_sketch),
        sketches.containment(empty_sketch, nonempty_sketch),
        sketches.jaccard_similarity(empty_sketch, empty_sketch),
    )
    assert tuple(spark.range(1).select(*similarity_cols).first()) == (0, 0, 0)
    pairs_df = spark.createDataFrame(
        [("a", "a"), ("a", "b"), (None, "")], ["left", "right"]
    ).withColumn("none", empty_sketch)
    assert pairs_df.select(
        sketches.text_containment("left", "none", "right", "none")
    ).collect() == [(1,), (0,), (1,)]
    assert sketches.with_sketches(create_documents_df(spark, [])).isEmpty()
