from collections import Counter

import numpy as np
import pytest

from quotelab.llm import mixing, queries
from quotelab.llm.examples import sample_by_label
from quotelab.llm.tables import read_documents
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)

LANGS = ["en"] * 7 + ["de"] * 2 + ["ru"]
MONOLINGUAL_ROWS = [
    (i, generate_text(30 + i % 50, i, LANGS[i % 10]), LANGS[i % 10]) for i in range(600)
]
MIXED_LANGUAGE_ROWS = [
    (2000 + i, f"{generate_text(4, i)} {generate_text(4, i, 'de')}") for i in range(200)
]


@pytest.fixture(scope="module")
def model(spark):
    return mixing.fit_domains(
        with_conflicting_columns(
            create_documents_df(
                spark, [*MONOLINGUAL_ROWS, (1, None, "en"), (2, "no label")]
            )
        ),
        "lang",
    )


def test_expected_tokens_match_targets_with_soft_membership(spark, model):
    mixture = mixing.MixtureSettings({"en": 2, "de": 5, "ru": 3}, tokens=30_000)
    rates = mixing.compute_mixing_rates(
        create_documents_df(spark, MONOLINGUAL_ROWS + MIXED_LANGUAGE_ROWS),
        model,
        mixture,
    )
    assert_no_python_udfs(rates)
    rows = rates.collect()
    expected_tokens = [
        sum(row.rate * row.n_tokens * row.posteriors[k] for row in rows)
        for k in range(3)
    ]
    assert model.domains == ["de", "en", "ru"] and expected_tokens == pytest.approx(
        [15_000, 6000, 9000], abs=1
    )
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(max(row.posteriors) < 0.9 for row in rows) > 50
    assert all(
        row.drawn == pytest.approx(row.expected, rel=0.15)
        for row in mixing.compute_domain_totals(rates, model).collect()
    )


def test_posteriors_match_naive_bayes_and_rates_match_closed_form_solution(
    spark, model
):
    rows = MONOLINGUAL_ROWS + MIXED_LANGUAGE_ROWS
    vocabulary = spark.createDataFrame(
        sorted({(word,) for row in rows for word in words_of(row[1])}), "word string"
    )
    bucket_by_word = dict(
        vocabulary.selectExpr("word", "pmod(hash(word), 4096)").collect()
    )
    counts = np.array(
        [
            np.bincount(
                [bucket_by_word[word] for word in words_of(row[1])], minlength=4096
            )
            for row in rows
        ]
    )
    labels = np.array(
        [[row[2] == name for name in model.domains] for row in MONOLINGUAL_ROWS]
    )
    n_tokens = counts.sum(axis=1)
    smoothed_counts = 1 + counts[: len(MONOLINGUAL_ROWS)].T @ labels
    scores = labels.mean(axis=0) * np.exp(
        counts
        @ np.log(smoothed_counts / smoothed_counts.sum(axis=0))
        / np.sqrt(n_tokens)[:, None]
    )
    posteriors = scores / scores.sum(axis=1, keepdims=True)
    residual = np.array([0.3, 0.5, 0.2]) * n_tokens.sum() - n_tokens @ posteriors
    rates = 1 + posteriors @ np.linalg.solve(
        (posteriors.T * n_tokens) @ posteriors, residual
    )
    mixture = mixing.MixtureSettings({"de": 3, "en": 5, "ru": 2})
    actual = sorted(
        mixing.compute_mixing_rates(
            create_documents_df(spark, rows), model, mixture
        ).collect()
    )
    np.testing.assert_allclose(
        [row.posteriors for row in actual], posteriors, atol=1e-3
    )
    np.testing.assert_allclose([row.rate for row in actual], rates, atol=2e-3)


def test_rates_are_uncapped_and_exceeding_max_steps_raises(spark, model, monkeypatch):
    monkeypatch.setattr(mixing, "STEPS_BETWEEN_STORES", 1)
    docs = create_documents_df(spark, MONOLINGUAL_ROWS + MIXED_LANGUAGE_ROWS)
    mixture_kwargs = dict(weights={"de": 1, "en": 1, "ru": 8}, tokens=100_000)
    rates = mixing.compute_mixing_rates(
        docs, model, mixing.MixtureSettings(**mixture_kwargs)
    )
    expected = [("de", 10_000.0), ("en", 10_000.0), ("ru", 80_000.0)]
    assert_same_rows(
        mixing.compute_domain_totals(rates, model).select("domain", "expected"),
        expected,
        tolerance=1,
    )
    assert rates.where("rate > 20").count() == 60
    with pytest.raises(RuntimeError, match="max_steps"):
        mixing.compute_mixing_rates(
            docs, model, mixing.MixtureSettings(**mixture_kwargs, max_steps=1)
        )


def test_ties_break_by_domain_name(spark):
    docs = create_documents_df(
        spark, [(1, "same words", "zu"), (2, "same words", "af")]
    )
    assert {
        row.domain
        for row in mixing.compute_mixing_rates(
            docs, mixing.fit_domains(docs, "lang")
        ).collect()
    } == {"af"}


def test_infeasible_targets_clamp_rates_to_bounds(spark, model, caplog):
    rates = mixing.compute_mixing_rates(
        create_documents_df(spark, MONOLINGUAL_ROWS),
        model,
        mixing.MixtureSettings({"ru": 1}, max_rate=2),
    ).collect()
    assert all(
        row.rate == pytest.approx(2 if row.domain == "ru" else 0, abs=0.05)
        for row in rates
    )
    assert "misses its targets" in caplog.text
    with pytest.raises(ValueError, match="no examples"):
        mixing.MixtureSettings({"xx": 1}).targets(model.domains, [1, 1, 1])


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark, model):
    rows = MONOLINGUAL_ROWS[:100] + EDGE_CASE_ROWS
    rates = mixing.compute_mixing_rates(
        with_conflicting_columns(create_documents_df(spark, rows, 1)), model
    ).collect()
    assert len(rates) == len(rows)
    assert next(row.posteriors for row in rates if row.doc_id == 1000) == pytest.approx(
        [0.2, 0.7, 0.1]
    )
    docs = with_conflicting_columns(create_documents_df(spark, rows, 5))
    mixed = mixing.mix(docs, model)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        r.doc_id for r in rates for _ in range(r.copies)
    )


def test_unlabeled_or_empty_input_is_unchanged(spark, model):
    docs = create_documents_df(spark, [(1, "some words"), (2, None)])
    rates = mixing.compute_mixing_rates(docs, mixing.fit_domains(docs, "lang"))
    assert_same_rows(
        rates.select("doc_id", "rate", "copies", "domain"),
        [(1, 1.0, 1, None), (2, 1.0, 1, None)],
    )
    assert mixing.mix(create_documents_df(spark, []), model).isEmpty()


def test_training_sample_is_capped_per_label(spark):
    labeled_docs = create_documents_df(
        spark, MONOLINGUAL_ROWS + MONOLINGUAL_ROWS[:1] * 300
    ).withColumnRenamed("lang", "label")
    label_counts, sample = sample_by_label(labeled_docs, 70, 3)
    assert label_counts == {"de": 120, "en": 720, "ru": 60}
    assert Counter(
        label for label, _ in {(row.label, row.text) for row in sample.collect()}
    ) == {0: 70, 1: 70, 2: 60}
    with pytest.raises(ValueError, match="more than 2"):
        sample_by_label(labeled_docs, 70, 2)


def test_query_classifies_and_rebalances_languages(spark, sample_dir):
    rows = (
        queries.domain_mixing_rates(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    assert sum(row.domain == row.lang for row in rows) > 0.98 * len(rows)
    assert sum(row.rate * row.n_tokens for row in rows) == pytest.approx(
        sum(row.n_tokens for row in rows), rel=1e-3
    )
    assert all(
        (row.rate < 1) == (row.lang == "en")
        for row in rows
        if row.domain == row.lang and max(row.posteriors) > 0.99
    )


def test_copies_are_numbered_during_or_after_mixing(spark, model):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*MONOLINGUAL_ROWS, (None, None)])
    )
    mixture = mixing.MixtureSettings({"en": 1, "de": 1, "ru": 2})
    rates = mixing.compute_mixing_rates(docs, model, mixture).collect()
    expected = [
        (row.doc_id, copy_index) for row in rates for copy_index in range(row.copies)
    ]
    mixed = mixing.mix(docs, model, mixture, copy="slot")
    assert mixed.columns == docs.columns and {0, 4} <= {row.copies for row in rates}
    assert_same_rows(mixed.select("doc_id", "slot"), expected)
    assert_same_rows(mixing.number_copies(mixed).select("doc_id", "copy"), expected)
