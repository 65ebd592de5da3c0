import base64
import itertools
import math
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from quotelab.llm.pieces.encoding import decode, sample_segmentations
from quotelab.llm.pieces.sampling import Sampler
from quotelab.llm.pieces.vocabulary import DEFAULT_MODEL, Vocabulary
from quotelab.session import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

PIECES = {
    " ": -2.0,
    "a": -1.5,
    "b": -2.5,
    "ab": -3.0,
    " a": -2.2,
    " ab": -4.5,
    "ba": -3.3,
}
TOY_VOCABULARY = Vocabulary.of(
    [*PIECES, *[""] * 256],
    np.array([*PIECES.values(), *[-9.0] * 256]),
    list(range(7, 263)),
)


def segmentations(text):
    if not text:
        yield ()
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from ((piece_id, *rest) for rest in segmentations(text[len(piece) :]))


def probabilities(text, alpha):
    weights = {
        ids: math.exp(alpha * TOY_VOCABULARY.log_probs[list(ids)].sum())
        for ids in segmentations(f" {text}")
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def test_sample_size_above_population_returns_each_segmentation_once(spark):
    exact_probs = probabilities("aba ab", 0.5)
    rows = sorted(
        sample_segmentations(
            create_documents_df(spark, [(1, "aba ab")]), TOY_VOCABULARY, 99
        ).collect(),
        key=lambda row: row.sample,
    )
    assert len(rows) == len(exact_probs) == 6 * 4
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        exact_probs
    )
    assert all(a.perturbed >= b.perturbed for a, b in itertools.pairwise(rows))
    assert {row.log_inclusion for row in rows} == {0}


def test_samples_without_replacement_and_inclusion_weights_are_unbiased(spark):
    exact_probs = probabilities("aba ab", 1.0)
    num_trials = 30_000
    docs = spark.range(num_trials).selectExpr("id AS doc_id", "'aba ab' AS text")
    frequencies = Counter()
    estimated_probs = defaultdict(float)
    for row in (
        sample_segmentations(docs, TOY_VOCABULARY, 4, alpha=1.0).toArrow().to_pylist()
    ):
        frequencies[row["sample"], tuple(row["ids"])] += 1 / num_trials
        estimated_probs[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / num_trials
        )
    expected = Counter()
    for a, b, c in itertools.permutations(exact_probs, 3):
        prob = (
            exact_probs[a]
            * exact_probs[b]
            / (1 - exact_probs[a])
            * exact_probs[c]
            / (1 - exact_probs[a] - exact_probs[b])
        )
        expected.update(dict.fromkeys(enumerate((a, b, c)), prob))
    assert {key: frequencies[key] for key in expected} == pytest.approx(
        dict(expected), abs=0.008
    )
    assert dict(estimated_probs) == pytest.approx(exact_probs, abs=0.006)


def test_edge_case_texts_round_trip(spark, vocabulary):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "  two  spaces ",
        "<s><0x41>",
        "e" * 3000,
    ]
    sampled = sample_segmentations(
        with_conflicting_columns(create_documents_df(spark, list(enumerate(texts)))),
        vocabulary,
    )
    rows = sampled.withColumn("decoded", decode("ids", vocabulary)).collect()
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    for row in rows:
        assert (
            row.decoded
            == reference_tokenizer.decode(row.ids)
            == (texts[row.doc_id] or "")
        )
        assert (
            row.round_trip
            and row.n_tokens == len(row.ids)
            and -math.inf < row.log_inclusion <= 0
        )
    distinct_counts = Counter(
        doc_id for doc_id, _ in {(row.doc_id, tuple(row.ids)) for row in rows}
    )
    assert (
        sum(distinct_counts.values()) == len(rows)
        and distinct_counts[0] == distinct_counts[1] == 1
    )
    assert all(
        distinct_counts[doc_id] == 3
        for doc_id, text in enumerate(texts)
        if len(text or "") > 50
    )


def test_sampling_is_deterministic_per_row_key_and_seed(spark, vocabulary):
    text = generate_text(200, 1)
    rows = [(1, text), (2, text), (None, text)]
    baseline = sample_segmentations(
        create_documents_df(spark, rows, 3), vocabulary
    ).collect()
    with_extra_rows = sample_segmentations(
        create_documents_df(spark, [(9, generate_text(999, 2)), *rows, *rows], 1),
        vocabulary,
    ).collect()
    assert_same_rows([row for row in with_extra_rows if row.doc_id != 9], baseline * 2)
    reseeded = sample_segmentations(
        create_documents_df(spark, rows), vocabulary, seed=1
    ).collect()
    assert len({tuple(row.ids) for row in baseline + reseeded}) == 18


def test_each_copy_index_gets_distinct_samples(spark, vocabulary):
    copies = create_documents_df(spark, [(1, generate_text(200, 1))]).selectExpr(
        "*", "explode(array(0, 1, 1, NULL)) AS nth"
    )
    rows = sample_segmentations(copies, vocabulary, copy="nth").collect()
    assert Counter(row.copy for row in rows) == {0: 3, 1: 6, None: 3}
    assert (
        len({tuple(row.ids) for row in rows})
        == len({(row.copy, tuple(row.ids)) for row in rows})
        == 9
    )


@pytest.mark.parametrize("stretch_bytes", [3, 64, 1000])
def test_chunked_sampling_matches_full_lattice(vocabulary, stretch_bytes):
    texts = [
        generate_text(400, 1),
        "😀" * 500 + generate_text(200, 2, "ru"),
        generate_text(99, 3) + "e" * 1500 + " end",
        "😀" * 400,
        "then",
    ]
    for seed, text in enumerate(texts):
        draw_args = pa.array([text.encode()]), np.array([seed])
        unchunked, chunked = (
            list(Sampler(vocabulary, 5, 0.5, size).draw(*draw_args))
            for size in (2**20, stretch_bytes)
        )
        np.testing.assert_equal(chunked, unchunked)


def test_sampling_long_text_has_low_memory_overhead(vocabulary):
    text = base64.b64encode(random.Random(1).randbytes(1_500_000))
    sampler = Sampler(vocabulary, 3, 0.5, 2**15)
    tracemalloc.start()
    assert all(
        sample.round_trip for sample in sampler.draw(pa.array([text]), np.array([1]))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 20 * len(text)


def test_decode_handles_edge_case_ids(spark):
    cases = [
        (None, None),
        ([], ""),
        ([0, 0, 1], " a"),
        ([1, None, -1, 9999, 2], "ab"),
        ([7 + 0xFF], "�"),
    ]
    df = create_small_df(spark, [{"ids": ids} for ids, _ in cases], "ids array<int>")
    assert [row[0] for row in df.select(decode("ids", TOY_VOCABULARY)).collect()] == [
        text for _, text in cases
    ]


def test_handles_empty_input_and_null_text(spark):
    assert sample_segmentations(
        create_documents_df(spark, []), TOY_VOCABULARY
    ).isEmpty()
    assert_same_rows(
        sample_segmentations(
            create_documents_df(spark, [(1, None)]), TOY_VOCABULARY
        ).select("ids", "log_inclusion"),
        [([], 0.0)],
    )
