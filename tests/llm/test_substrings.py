import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from quotelab.llm import queries, substrings, suffix_trees
from quotelab.session import configured
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_statement,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def reference_deduplicate_substrings(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - width + 1):
            if (ngram := tuple(words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduplicated_text,
        )
    return [results[row] for row in rows]


def find_maximal_repeats(rows, width):
    """Match each repeated n-gram not yet covered to its first occurrence and extend the match in both directions."""
    words_by_doc = {doc_id: words_of(text) for doc_id, text in sorted(rows)}
    first_occurrences = {}
    repeats = set()
    for doc_id, words in words_by_doc.items():
        end = 0
        for start in range(len(words) - width + 1):
            source_id, source_start = first_occurrences.setdefault(
                tuple(words[start : start + width]), (doc_id, start)
            )
            if (source_id, source_start) == (doc_id, start) or start + width <= end:
                continue
            source_words = words_by_doc[source_id]
            offset = source_start - start
            end = start + width
            while (
                min(start, start + offset) > 0
                and words[start - 1] == source_words[start + offset - 1]
            ):
                start -= 1
            while (
                end < len(words)
                and words[end : end + 1]
                == source_words[end + offset : end + offset + 1]
            ):
                end += 1
            repeats.add((doc_id, start, end, source_id, start + offset))
    return repeats


def test_removes_duplicate_passages_and_handles_edge_case_rows(spark):
    passage = generate_text(60, 1)
    rows = [
        (5, f"{generate_text(30, 2)} {passage}"),
        (9, f"before {passage.replace(' ', '\n')} between {passage}"),
        (10, f"nineteen {generate_text(19, 1)} words"),
        (11, f"twenty {generate_text(20, 1)} words"),
        (12, passage.upper()),
        (3, generate_text(25, 1009)),
        (None, passage),
        *EDGE_CASE_ROWS,
    ]
    deduplicated_rows = substrings.remove_repeats(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:4] for row in deduplicated_rows],
        reference_deduplicate_substrings(rows, 20),
    )
    assert [
        span[:2] for row in deduplicated_rows if row.doc_id == 9 for span in row.repeats
    ] == [(1, 61), (62, 122)]


@pytest.mark.parametrize("width", [3, 12])
def test_matches_brute_force_with_tiny_vocabulary_small_groups_and_multiple_passes(
    spark, monkeypatch, width
):
    monkeypatch.setattr(substrings, "SMALLEST_WAVE", 2500 * width)
    monkeypatch.setattr(substrings, "WAVE_SHARE", 0)
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("aab", k=rng.randrange(80))))
        for doc_id in range(120)
    ]
    rows += [(200 + doc_id, text) for doc_id, text in rows[::7]]
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        deduplicated_rows = substrings.remove_repeats(
            create_documents_df(spark, rows), width, group_suffixes=100
        ).collect()
    assert_same_rows(
        [row[:4] for row in deduplicated_rows],
        reference_deduplicate_substrings(rows, width),
    )
    assert_same_rows(
        [(row.doc_id, *span) for row in deduplicated_rows for span in row.repeats],
        find_maximal_repeats(rows, width),
    )


def test_keeps_ngrams_that_differ_only_in_trailing_words(spark):
    prefix = " ".join(f"w{i}" for i in range(18))
    rows = [
        (1, f"{prefix} a2142 b584"),
        (2, f"{prefix} a3458 b3751"),
        (3, f"{prefix} a2142 b5840"),
    ]
    assert {
        row.n_removed
        for row in substrings.remove_repeats(create_documents_df(spark, rows)).collect()
    } == {0}


def test_node_depths_equal_common_prefix_lengths_of_adjacent_suffixes():
    tokens = random.Random(0).choices(["a", "ab", "a\x00", "é", "x" * 70], k=400)
    suffixes = suffix_trees.Suffixes(pa.array([" ".join(tokens)]), 4)
    paths = sorted(suffixes.paths(suffixes.first).to_pylist())
    lcp_lengths = [
        len(os.path.commonprefix([left.split(), right.split()]))
        for left, right in itertools.pairwise(paths)
    ]
    assert suffix_trees.Subtree.of_sorted(pa.array(paths), 4).depths.tolist() == [
        0,
        *lcp_lengths,
    ]
    assert set(lcp_lengths) == {0, 1, 2, 3, 4}


def test_hot_prefixes_are_extended_until_subtrees_fit_size_limit(spark):
    texts = [generate_text(300, seed).replace(" ", " of the ") for seed in range(50)]
    hot_prefixes = substrings.find_hot_prefixes(
        spark.createDataFrame(enumerate(texts), "id long, text string"), 20, 500
    )
    prefixes, is_full_path = suffix_trees.Suffixes(pa.array(texts), 20).prefixes(
        hot_prefixes
    )
    subtree_sizes = np.unique_counts(prefixes).counts
    assert len(hot_prefixes) >= 3 and not is_full_path.any()
    assert subtree_sizes.sum() > 40_000 and subtree_sizes.max() < 2 * 500


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "too short")]], ids=["empty", "no window"]
)
def test_tables_without_suffixes(spark, rows):
    assert_same_rows(
        substrings.remove_repeats(create_documents_df(spark, rows)).drop("repeats"),
        reference_deduplicate_substrings(rows, 20),
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_statement(
        queries.substring_dedup(spark, sample_dir), "substring_dedup", sample_dir
    )
