import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quotelab.llm import language, queries
from quotelab.llm.tables import read_documents
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (i, generate_text(10 + i, i, lang), lang) for i in range(40) for lang in SYLLABLES
]


def grams_of(text):
    data = text.lower().encode()
    return {
        data[start : start + size]
        for size in range(1, 5)
        for start in range(len(data) - size + 1)
    }


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "xx"), (2, "123", "yy"), (3, "no language", None)]
    return language.fit_languages(
        with_conflicting_columns(
            create_documents_df(spark, TRAINING_ROWS + invalid_rows)
        ),
        landmarks=30,
    )


def test_kernel_equals_normalized_shared_ngram_count():
    landmarks = ["abcab", "Über", "a", generate_text(2000, 1, "de")]
    texts = ["ABC", "", "über all", "b", generate_text(900, 2, "de")]
    expected = [
        [
            len(x & y) / math.sqrt(max(len(x), 1) * len(y))
            for y in map(grams_of, landmarks)
        ]
        for x in map(grams_of, texts)
    ]
    np.testing.assert_allclose(
        language.Landmarks.of(landmarks).kernel(pa.array(texts)), expected
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    rows = TRAINING_ROWS[:12]
    test_texts = pa.array([generate_text(20, 99, lang) for lang in SYLLABLES])
    fitted = language.fit_languages(create_documents_df(spark, rows), ridge=0.5)
    basis = language.Landmarks.of([text for _, text, _ in rows])
    targets = np.array(
        [[lang == name for name in fitted.languages] for *_, lang in rows], float
    )
    dual_coef = np.linalg.solve(
        basis.kernel(pa.array([text for _, text, _ in rows])) + 0.5 * np.eye(12),
        targets,
    )
    np.testing.assert_allclose(
        fitted.landmarks.kernel(test_texts) @ fitted.weights,
        basis.kernel(test_texts) @ dual_coef,
        atol=1e-6,
    )


def test_classifies_unseen_and_edge_case_texts(spark, model):
    mixed_language_text = f"{generate_text(8, 1)} {generate_text(3000, 1, 'ru')}"
    rows = [
        (1, generate_text(8, 77, "de"), "en"),
        (2, mixed_language_text),
        (3, "12 ?! 😀"),
        *EDGE_CASE_ROWS,
    ]
    predictions = language.identify_languages(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    ).collect()
    lang_by_id = {row.doc_id: row.lang_pred for row in predictions}
    assert model.languages == ["de", "en", "ru"] and len(predictions) == len(rows)
    assert [lang_by_id[doc_id] for doc_id in (1, 2, 3, 1000, 1001, 1002, 1005)] == [
        "de",
        "ru",
        *["und"] * 4,
        "en",
    ]
    assert lang_by_id[1004] in model.languages
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 <= row.score <= 1
        for row in predictions
    )


def test_landmarks_use_full_text_and_ties_break_by_language_name(spark):
    text = f"QQ {generate_text(3000, 1)} ZZ"
    fitted = language.fit_languages(
        create_documents_df(spark, [(1, text, "zu"), (2, text, "af")])
    )
    assert fitted.landmarks.sizes.tolist() == [len(grams_of(text))] * 2
    assert fitted.predict(pa.array([text]))[0]["lang_pred"].as_py() == "af"


def test_empty_tables(spark, model):
    empty_model = language.fit_languages(create_documents_df(spark, []))
    assert_same_rows(
        language.identify_languages(
            create_documents_df(spark, [(1, "words")]), empty_model
        ).select("lang_pred"),
        [("und",)],
    )
    assert (
        language.identify_languages(create_documents_df(spark, []), model).collect()
        == []
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    rows = (
        queries.language_predictions(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
