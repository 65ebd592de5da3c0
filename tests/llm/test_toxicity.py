"""The toxic sentences in these tests are synthetic."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quotelab.llm import queries
from quotelab.llm.tables import read_labels
from quotelab.llm.toxicity import kernel
from quotelab.llm.toxicity.scoring import score_toxicity
from quotelab.llm.toxicity.training import fit_toxicity, solve_svm
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["idiot", "moron", "worthless", "pathetic"]


def brute_force_kernel(left, right):
    def extract_features(word):
        weights, padded_word = Counter(), f"^{word}$"
        for indices in itertools.combinations(range(len(padded_word)), kernel.ORDER):
            if (gaps := indices[-1] - indices[0] + 1 - kernel.ORDER) <= kernel.MAX_GAPS:
                weights["".join(padded_word[i] for i in indices)] += kernel.DECAY**gaps
        return {
            feature: weight / math.hypot(*weights.values())
            for feature, weight in weights.items()
        }

    right_features = extract_features(right)
    return (
        sum(
            weight * right_features.get(feature, 0)
            for feature, weight in extract_features(left).items()
        )
        ** kernel.DEGREE
    )


def sentence(seed, insult=""):
    return f"{generate_text(4, seed)} {insult} {generate_text(5, -seed)}."


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(sentence(seed), 0) for seed in range(1, 400)]
    rows += [(sentence(seed, INSULTS[seed % 4]), 1) for seed in range(400, 560)]
    return fit_toxicity(
        with_conflicting_columns(
            create_labelled_df(spark, [*rows, (None, 1), ("?!", 1), ("idiot", None)])
        ),
        landmarks=32,
    )


@pytest.mark.parametrize("starts_at_once", [5, 2**16])
def test_subsequence_kernel_matches_brute_force(monkeypatch, starts_at_once):
    monkeypatch.setattr(kernel, "STARTS_AT_ONCE", starts_at_once)
    words = [
        "idiot",
        "idixot",
        "iddiiot",
        "a",
        "",
        "aaaaaaaa",
        "banana",
        "дурак",
        "дуррак",
        "réêou",
    ]
    expected = [
        [brute_force_kernel(word, landmark) for landmark in words] for word in words
    ]
    np.testing.assert_allclose(
        kernel.Landmarks.of(words).kernel(pa.array(words)), expected, atol=1e-12
    )


def test_sentences_are_tokenised_into_normalised_word_sets():
    sentences = kernel.Sentences.of(
        pa.array(["You I.D.I.O.T, you! m o r o n\nÉté", "", "...", "a", "b"])
    )
    sentence_words = [
        sorted(words)
        for words in sentences.words_of(np.arange(len(sentences.text))).to_pylist()
    ]
    assert sentence_words == [
        ["idiot", "you"],
        ["moron"],
        ["été"],
        ["a"],
        ["b"],
    ] and sentences.text.tolist() == [0, 0, 0, 3, 4]


def test_svm_solution_minimises_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 6))
    basis = rng.normal(size=(4, 6))
    kernel_matrix = points @ basis.T
    gram = basis @ basis.T
    labels = np.sign(points[:, 0] + rng.normal(size=200))
    weights, bias = solve_svm(kernel_matrix, labels, 3.0, gram)
    dual_coefs = (
        3.0 * labels * np.maximum(1 - labels * (kernel_matrix @ weights + bias), 0)
    )
    np.testing.assert_allclose(
        np.r_[gram @ weights - kernel_matrix.T @ dual_coefs, dual_coefs.sum()],
        0,
        atol=1e-6,
    )


def test_detects_obfuscated_insults(spark, model):
    rng = random.Random(0)
    insertion_variants = [
        word[:pos] + rng.choice("qxz0") + word[pos:]
        for word in INSULTS
        for pos in range(1, len(word))
    ]
    obfuscated_insults = (
        insertion_variants
        + [separator.join(word) for word in INSULTS for separator in ".* -"]
        + [word.upper() for word in INSULTS]
    )
    rows = [
        (1, sentence(seed, word)) for seed, word in enumerate(obfuscated_insults, 1000)
    ]
    rows += [(0, sentence(seed)) for seed in range(2000, 2200)]
    positive_rates = dict(
        score_toxicity(create_documents_df(spark, rows), model)
        .groupBy("doc_id")
        .avg("predicted")
        .collect()
    )
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(map(sentence, range(3000, 9000))) + " You idiot."),
    ]
    scored_rows = score_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    ).collect()
    assert len(scored_rows) == len(rows)
    assert len({(row.text, row.score) for row in scored_rows}) == len(
        {text for _, text in rows}
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert [
        (row.doc_id, row.toxic_sentences) for row in scored_rows if row.toxic_sentences
    ] == [(1, 1)]
    assert not any(row.predicted for row in scored_rows if row.doc_id != 1)
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [0], [1], [0, 1]], ids=["none", "clean", "toxic", "contradictory"]
)
def test_uninformative_labels_produce_constant_score(spark, labels):
    constant_model = fit_toxicity(
        create_labelled_df(spark, [("same words", label) for label in labels]), passes=1
    )
    (score,) = {
        row.score
        for row in score_toxicity(
            create_documents_df(spark, EDGE_CASE_ROWS[:5]), constant_model
        ).collect()
    }
    assert score == pytest.approx(np.mean(labels or [0]), abs=0.05)


def test_recall_and_specificity_on_held_out_documents(spark, sample_dir):
    scored_df = (
        queries.toxicity_scores(spark, sample_dir)
        .where("held_out")
        .join(read_labels(spark, sample_dir), "doc_id")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_df.collect()
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.8 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert confusion_matrix[0, 0] >= 0.95 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
