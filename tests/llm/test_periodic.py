import hashlib
import random

import numpy as np
import pytest

from quotelab.llm import grammar, periodic
from quotelab.llm.arrays import lengths_to_offsets
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def brute_force_runs(words, min_words=6, min_exponent=4):
    """Return (start, length, period) for each run by comparing the text with itself at every shift."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1].astype(
        np.int32
    )
    period_by_span = {}
    for period in range(1, len(word_ids) // min_exponent + 1):
        matches = np.flatnonzero(word_ids[period:] == word_ids[:-period])
        if len(matches) >= (min_exponent - 1) * period:
            for segment in np.split(matches, np.flatnonzero(np.diff(matches) > 1) + 1):
                if len(segment) + period >= max(min_words, min_exponent * period):
                    period_by_span.setdefault(
                        (int(segment[0]), len(segment) + period), period
                    )
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id, words):
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    longest_run = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2])
        if longest_run
        else (None,) * 4
    )
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (runs_csv, collapsed_text)
        ),
    )


def generate_nested_repeats(rng, depth=3):
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    return [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


def find_runs_batched(texts, *limits):
    offsets = lengths_to_offsets([len(text) for text in texts])
    runs = grammar.find_maximal_runs(
        np.array([word for text in texts for word in text], np.int32), offsets, *limits
    )
    text_indices = np.searchsorted(offsets, runs.start, "right") - 1
    return list(
        zip(
            text_indices,
            runs.start - offsets[text_indices],
            runs.end - runs.start,
            runs.period,
        )
    )


@pytest.mark.parametrize("limits", [(6, 4), (3, 3)])
def test_grammar_runs_match_brute_force(limits):
    rng = random.Random(0)
    texts = [generate_nested_repeats(rng) for _ in range(150)] + [
        rng.choices((0, 1), k=length) for length in range(150)
    ]
    texts += [
        [],
        [0] * 999,
        ([0] * 70 + [1]) * 5,
        [bin(i).count("1") % 2 for i in range(2048)] * 4,
        *texts[:9],
    ]
    expected = [
        (i, *run)
        for i, text in enumerate(texts)
        for run in brute_force_runs(text, *limits)
    ]
    assert len(expected) > 1000 and find_runs_batched(texts, *limits) == expected


def test_fingerprint_collisions_do_not_affect_runs(monkeypatch):
    monkeypatch.setattr(grammar, "PRIME", 101)
    rng = random.Random(1)
    for text in (rng.choices((0, 0, 1), k=30) for _ in range(200)):
        assert [run[1:] for run in find_runs_batched([text], 6, 4)] == brute_force_runs(
            text
        )


def test_rule_occurrences_expand_identically_and_duplicate_texts_share_rules():
    text = np.random.default_rng(0).integers(0, 50, 500)
    words = np.tile(text, 40)
    rules = grammar.re_pair(words, np.arange(0, len(words) + 1, 500))
    assert len(rules.start) < 500 and len(rules.uses) == 40 * 499
    for start, end, offset in zip(
        rules.start.repeat(rules.use_counts),
        rules.end.repeat(rules.use_counts),
        rules.uses,
    ):
        assert np.array_equal(words[start:end], words[offset : offset + end - start])


def test_report_matches_reference_for_repeats_ties_and_edge_cases(spark):
    rows = [
        (
            1,
            f"{generate_text(9, 1)} {f'{generate_text(7, 2)}\n' * 5}{generate_text(4, 3)}",
        ),
        (2, "a a a a a a b c c c c c c"),
        (3, "x y " * 3 + "x"),
        (4, "a a a a a a b " * 4),
        *EDGE_CASE_ROWS,
    ]
    report = periodic.build_run_report(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(
        report, [reference_report(doc_id, words_of(text)) for doc_id, text in rows]
    )


def test_overwrites_existing_columns_and_handles_empty_input(spark):
    docs = create_documents_df(
        spark, [(1, "go on and on and on and on and stop")]
    ).selectExpr("*", "1 AS runs")
    (row,) = periodic.find_runs(docs).collect()
    assert (row.runs, row.collapsed_text) == ([(1, 8, 2)], "go on and stop")
    assert periodic.build_run_report(create_documents_df(spark, [])).count() == 0
