"""All addresses, card numbers and phone numbers in these tests are synthetic."""

import dataclasses
import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quotelab.llm import queries
from quotelab.llm.pii import training
from quotelab.llm.pii.detection import find_personal_data, mask_personal_data
from quotelab.llm.pii.labels import (
    SPANS_SCHEMA,
    bootstrap_labels,
    build_labelled_passage,
)
from quotelab.llm.pii.patterns import PII_KINDS, find_pattern_spans
from quotelab.llm.pii.tagger import (
    STRIDE,
    VOCAB_SIZE,
    TAGGED_KINDS,
    NUM_TAGS,
    encode_texts,
)
from quotelab.llm.tables import read_documents
from quotelab.session import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + pos % 2)) for pos, digit in enumerate(reversed(digits))
        )
        return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def random_tagger(rng):
    return dataclasses.replace(
        training.untrained(rng, np.float64),
        transitions=rng.normal(size=(NUM_TAGS, NUM_TAGS)),
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (doc_id, generate_text(60, doc_id, lang))
        for doc_id in range(200)
        for lang in ("en", "de")
    ] + EDGE_CASE_ROWS
    return training.fit_tagger(
        bootstrap_labels(with_conflicting_columns(create_documents_df(spark, rows)))
    )


def test_patterns_match_reference_on_random_text():
    rng = random.Random(1)
    fragments = [
        *"..@@+- ()é_a1",
        "0",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 555 0100",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 14)))
        assert find_pattern_spans(text) == reference_spans(text), text


def test_patterns_avoid_excessive_backtracking_on_long_runs():
    assert (
        find_pattern_spans(
            "a" * 300_000 + "@ " + "1" * 300_000 + ".1.1.1 " + "2" * 300_000
        )
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = random_tagger(rng)
    windows = rng.integers(VOCAB_SIZE, size=(7, 3))
    tags = rng.integers(NUM_TAGS, size=(7, 3))
    for (name, values), gradient in zip(
        vars(model).items(), training.loss_and_gradient(model, windows, tags)[1]
    ):
        delta = 1e-6 * rng.normal(size=values.shape)
        perturbed_models = (
            dataclasses.replace(model, **{name: values + sign * delta})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            training.loss_and_gradient(perturbed, windows, tags)[0]
            for perturbed in perturbed_models
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(2)
    model = random_tagger(rng)
    emissions = [rng.normal(size=(length, NUM_TAGS)) for length in (2, 4, 1, 3)]

    def score_path(scores, path):
        return (
            scores[range(len(path)), path].sum()
            + model.transitions[(0, *path), (*path, 0)].sum()
        )

    expected_paths = [
        max(
            itertools.product(range(NUM_TAGS), repeat=len(scores)),
            key=lambda path: score_path(scores, path),
        )
        for scores in emissions
    ]
    assert model.best_paths(np.vstack(emissions), np.array([2, 4, 1, 3])).tolist() == [
        tag for path in expected_paths for tag in path
    ]


def test_exact_span_precision_and_recall_on_held_out_data(tagger):
    rng = random.Random(99)
    texts, expected_spans = zip(
        *(build_labelled_passage(generate_text(40, 5000 + i), rng) for i in range(1500))
    )
    predicted_spans = tagger.spans(pa.array(texts))
    true_positives = sum(
        len(set(a) & set(b)) for a, b in zip(predicted_spans, expected_spans)
    )
    assert true_positives > 0.9 * sum(
        map(len, expected_spans)
    ) and true_positives > 0.9 * sum(map(len, predicted_spans))


def test_secrets_are_fully_masked_regardless_of_offset_and_length(spark, tagger):
    value = "3f9a1c07be52d846"
    prefixes = [
        f'{generate_text(200, 1)[:length]} token = "'
        for length in range(STRIDE - 50, STRIDE + 5)
    ]
    cases = [(prefix, value * 2) for prefix in prefixes] + [(prefixes[0], value * 200)]
    texts = [
        f'{prefix}{secret}" and commit {secret} follow' for prefix, secret in cases
    ]
    expected = [
        f'{prefix}[SECRET]" and commit {secret} follow' for prefix, secret in cases
    ]
    masked_df = mask_personal_data(
        create_documents_df(spark, list(enumerate(texts))), tagger
    )
    assert_same_rows(masked_df.select("doc_id", "text"), enumerate(expected))


@pytest.mark.parametrize("kept_windows", [0, 4096])
def test_pruned_decoding_matches_full_viterbi(tagger, monkeypatch, kept_windows):
    monkeypatch.setattr("quotelab.llm.pii.tagger.KEPT_WINDOWS", kept_windows)
    rng = random.Random(5)
    passages = [
        build_labelled_passage(generate_text(40, seed), rng)[0]
        + generate_text(60, seed)
        for seed in range(24)
    ]
    texts = ["".join(passages[count : 2 * count]) for count in range(1, 12)]
    for model in (
        tagger,
        dataclasses.replace(
            tagger,
            transitions=np.random.default_rng(3).normal(0, 3, (NUM_TAGS, NUM_TAGS)),
        ),
    ):
        for text, predicted_spans in zip(texts, model.spans(pa.array(texts))):
            starts = np.arange(0, len(text), STRIDE)
            (scores,) = model.window_scores(
                *encode_texts(pa.array([text])), np.zeros_like(starts), starts
            )
            tags = model.best_paths(
                scores.transpose(2, 0, 1).reshape(-1, NUM_TAGS)[: len(text)],
                np.array([len(text)]),
            )
            expected = [
                (pos, TAGGED_KINDS[(tag - 1) // 2])
                for pos, tag in enumerate(tags)
                if tag
            ]
            assert [
                (pos, kind)
                for kind, start, end in predicted_spans
                for pos in range(start, end)
            ] == expected


def test_each_labelled_span_is_contained_in_a_training_window():
    spans = [dict(kind="ip", start=90, end=101), dict(kind="email", start=140, end=210)]
    (batch,) = training._build_training_windows(
        [pa.record_batch({"text": ["x" * 300], "spans": [spans]})]
    )
    windows = [
        example[training.EXAMPLE_CHARS :] for example in batch["example"].to_pylist()
    ]
    assert all(
        any(tags in window for window in windows)
        for tags in (bytes([3] + [4] * 10), bytes([1] + [2] * 69))
    )


def test_span_crossing_window_boundary_is_not_split(tagger):
    card_number = "1234 5678 9012 3456"
    starts = range(STRIDE - 25, STRIDE + 5)
    texts = [
        f"{generate_text(200, 1)[: start - 1]} {card_number} {generate_text(30, 2)}"
        for start in starts
    ]
    assert tagger.spans(pa.array(texts)) == [
        [("card", start, start + len(card_number))] for start in starts
    ]


def test_tagger_supplements_patterns_and_preserves_rows_without_pii(spark, tagger):
    text = "😀 write to ann.lee@example.com or ring (555) 010-0199 on the 10.0.0.1 line"
    rows = [
        (1, text),
        (2, "under version 4.0. of 2024"),
        (3, "from 1.2.3.4@example.org then"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    detections = find_personal_data(docs_df, tagger).collect()
    assert len(detections) == len(rows)
    assert {
        row.doc_id: [tuple(span) for span in row.spans]
        for row in detections
        if row.spans != []
    } == {
        1: [("email", 11, 30, True), ("ip", 61, 69, True), ("phone", 39, 53, False)],
        3: [("email", 5, 24, True), ("ip", 5, 12, True)],
    }
    masked_texts = {
        1: "😀 write to [EMAIL] or ring [PHONE] on the [IP] line",
        3: "from [EMAIL] then",
    }
    expected = [(doc_id, masked_texts.get(doc_id, text)) for doc_id, text in rows]
    assert_same_rows(
        mask_personal_data(docs_df, tagger).select("doc_id", "text"), expected
    )


def test_handles_malformed_labels_and_empty_input(spark):
    malformed_rows = [
        {"text": None, "spans": [("email", 0, 5)]},
        {"text": "", "spans": [None, ("name", 0, 1), ("ip", None, 2)]},
        {},
    ]
    untrained_tagger = training.fit_tagger(
        create_small_df(spark, malformed_rows, f"text string, spans {SPANS_SCHEMA}")
    )
    assert untrained_tagger.spans(pa.array(["ring (555) 010-0199"])) == [[]]
    assert (
        find_personal_data(create_documents_df(spark, []), untrained_tagger).collect()
        == []
    )


def test_query_reports_pattern_matches_without_flagging_plain_prose(spark, sample_dir):
    spans_df = queries.personal_data_spans(spark, sample_dir)
    for row in spans_df.join(read_documents(spark, sample_dir), "doc_id").collect():
        expected_spans = reference_spans(row.text)
        span_strings = [":".join(map(str, span)) for span in expected_spans]
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in expected_spans) for kind in PII_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", row.text)
