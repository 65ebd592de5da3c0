"""Train the support vector machine on labelled sentences, using a Nystrom approximation over landmark words.

A label on a longer text indicates whether at least one of its sentences is toxic. As in MI-SVM (Andrews et al., 2002),
training alternates between finding each text's highest-scoring sentence in Spark and refitting the SVM on those
sentences. Only one vector per labelled text and pass is collected to the driver, regardless of text length.
"""

import functools
import math
import zlib
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelab.llm.arrays import map_texts, is_run_start, iter_chunks
from quotelab.llm.columns import uniform
from quotelab.llm.examples import sample_bottom_k, sample_by_label
from quotelab.llm.toxicity.kernel import Landmarks, Sentences
from quotelab.llm.toxicity.scoring import (
    NUM_EVIDENCE_FEATURES,
    CHUNK_BYTES,
    ToxicityModel,
    logistic,
)
from quotelab.session import materialize

EXAMPLES_PER_CLASS = 3000
CANDIDATES_PER_TEXT = 3
NEWTON_STEPS = 50


def _split_sentences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Sentences]]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], CHUNK_BYTES):
            yield batch[chunk].drop_columns("text"), Sentences.of(batch["text"][chunk])


def _distinct_words_per_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs, sentences in _split_sentences(batches):
        pairs = np.sort(sentences.text[sentences.sentence] << 32 | sentences.word)
        pairs = pairs[is_run_start(pairs)]
        yield docs.take(pairs >> 32).append_column(
            "word", sentences.vocabulary.take(pairs & 2**32 - 1)
        )


def _choose_landmarks(
    sample: DataFrame, num_landmarks: int
) -> tuple[list[str], list[str]]:
    """Select words that indicate toxicity, and the words from clean texts most easily confused with them.

    Each toxic text contributes only its top few words by lift, so near-duplicates of one text cannot dominate.
    """
    words = materialize(
        sample.mapInArrow(
            _distinct_words_per_text, "toxic boolean, place int, word string"
        ),
        "labelled-words",
    )
    counts = words.groupBy("word").agg(
        F.expr("count_if(toxic) AS in_toxic"), F.expr("count_if(NOT toxic) AS in_clean")
    )
    counts = materialize(counts, "word-counts")
    class_counts = dict(sample.groupBy("toxic").count().collect())
    lift = (F.col("in_toxic") / class_counts[True]) / (
        (F.col("in_clean") + 0.5) / (class_counts[False] + 0.5)
    )
    lift_window = Window.partitionBy("place").orderBy(F.desc("lift"), "word")
    toxic_candidates = (
        words.where("toxic")
        .join(counts.select("word", lift.alias("lift")).where("lift > 2"), "word")
        .withColumn("rank", F.row_number().over(lift_window))
        .where(F.col("rank") <= CANDIDATES_PER_TEXT)
    )

    def get_top_words(scored: DataFrame, limit: int) -> list[str]:
        return [
            row["word"]
            for row in scored.orderBy(F.desc("merit"), "word").limit(limit).collect()
        ]

    toxic_words = get_top_words(
        toxic_candidates.groupBy("word").agg(F.expr("count(*) * max(lift) AS merit")),
        math.ceil(num_landmarks / 2),
    )
    basis = Landmarks.of(toxic_words)

    def compute_max_similarity(candidates: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    block.max(axis=1, initial=0)
                    for block in basis.kernel_blocks(candidates)
                ]
            )
        )

    score = map_texts("word", compute_max_similarity, "double", CHUNK_BYTES) * F.sqrt(
        "in_clean"
    )
    clean_candidates = counts.where("in_clean > 0").where(
        ~F.col("word").isin(toxic_words)
    )
    return toxic_words, get_top_words(
        clean_candidates.select("word", score.alias("merit")),
        num_landmarks - len(toxic_words),
    )


def _obfuscate_word(word: str) -> str:
    """Insert one letter into the word, choosing the letter and position deterministically from its hash."""
    word_hash = zlib.crc32(word.encode())
    position = 1 + word_hash % max(len(word) - 1, 1)
    return word[:position] + chr(ord("a") + (word_hash >> 16) % 26) + word[position:]


def _sentence_kernel(
    landmarks: Landmarks, words: pa.Array, sentence_ids: np.ndarray, num_sentences: int
) -> pa.Array:
    sums = np.zeros((num_sentences, len(landmarks.words)))
    offset = 0
    for block in landmarks.kernel_blocks(words):
        np.add.at(sums, sentence_ids[offset : offset + len(block)], block)
        offset += len(block)
    return pa.array(list(sums.astype(np.float32)), pa.list_(pa.float32()))


def _top_sentence_kernels(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    """Yield landmark kernels for each text's highest-scoring sentence, plus an obfuscated copy for toxic texts."""
    for docs, sentences in _split_sentences(batches):
        ranked = np.lexsort([-model.margins(sentences), sentences.text])
        top_sentences = ranked[is_run_start(sentences.text[ranked])]
        is_toxic = docs["toxic"].to_numpy(zero_copy_only=False)[
            sentences.text[top_sentences]
        ]
        for obfuscate, selected in (
            (False, top_sentences),
            (True, top_sentences[is_toxic]),
        ):
            word_lists = sentences.words_of(selected)
            words = (
                pa.array(
                    map(_obfuscate_word, word_lists.values.to_pylist()), pa.string()
                )
                if obfuscate
                else word_lists.values
            )
            kernel = _sentence_kernel(
                model.landmarks,
                words,
                word_lists.value_parent_indices().to_numpy(),
                len(selected),
            )
            rows = docs.take(sentences.text[selected]).append_column(
                "disguised", pa.repeat(obfuscate, len(selected))
            )
            yield rows.append_column("kernel", kernel)


def solve_svm(
    kernels: np.ndarray, signs: np.ndarray, cost: float, gram: np.ndarray
) -> tuple[np.ndarray, float]:
    """Find the weights and bias that minimise `w'Gw + cost * sum(hinge^2)`, using Newton's method in the primal.

    The Nystrom map whitens the kernels with the landmarks' Gram matrix `G`, reducing the problem to a linear SVM.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )
    points = signs[:, None] * np.column_stack(
        [kernels @ whitening, np.ones(len(signs))]
    )
    ridge = np.r_[np.ones(whitening.shape[1]), 1e-9]

    def loss(solution: np.ndarray) -> float:
        return ridge @ solution**2 + cost * np.sum(
            np.maximum(1 - points @ solution, 0) ** 2
        )

    solution = np.zeros(len(ridge))
    while True:
        is_support = points @ solution < 1
        weighted = cost * points[is_support].T
        target = np.linalg.solve(
            np.diag(ridge) + weighted @ points[is_support], weighted.sum(axis=1)
        )
        candidate = min(
            (solution + (target - solution) / 2**halvings for halvings in range(12)),
            key=loss,
        )
        if loss(candidate) >= loss(solution) * (1 - 1e-10):
            return whitening @ candidate[:-1], float(candidate[-1])
        solution = candidate


def _fit_calibration(
    sample: DataFrame, model: ToxicityModel, prior_odds: float
) -> tuple[float, ...]:
    """Fit Platt scaling on the evidence features, reweighting the sampled classes to the full data's `prior_odds`."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.evidence(texts)[0]), pa.list_(pa.float64()))

    table = sample.select(
        "toxic",
        map_texts("text", extract_features, "array<double>", CHUNK_BYTES).alias(
            "evidence"
        ),
    ).toArrow()
    is_toxic = table["toxic"].to_numpy()
    features = np.stack(table["evidence"].to_numpy())
    weights = np.where(is_toxic, prior_odds * (~is_toxic).sum() / is_toxic.sum(), 1.0)
    solution = np.zeros(NUM_EVIDENCE_FEATURES)
    ridge = 0.1 * np.eye(NUM_EVIDENCE_FEATURES)
    for _ in range(NEWTON_STEPS):
        probabilities = logistic(features @ solution)
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + ridge
        solution -= np.linalg.solve(
            hessian,
            features.T @ (weights * (probabilities - is_toxic)) + ridge @ solution,
        )
    return tuple(solution)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS
) -> DataFrame:
    """Sample up to `per_class` labelled ids per class and return their texts. Conflicting labels resolve to toxic.

    The ids are sampled by hash first and then broadcast to avoid shuffling the text.
    """
    doc_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") != 0).alias("toxic"))
    )
    candidates = doc_labels.join(docs.select("doc_id").distinct(), "doc_id").withColumn(
        "draw", uniform("doc_id")
    )
    candidates = materialize(candidates, "labels")
    clean, toxic = (
        sample_bottom_k(candidates.where(F.col("toxic") == value), per_class)
        for value in (False, True)
    )
    sampled_labels = clean.union(toxic).drop("draw")
    return materialize(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
        "labelled",
    )


def fit_toxicity(
    labelled: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    landmarks: int = 384,
    cost: float = 10.0,
    passes: int = 3,
) -> ToxicityModel:
    """Fit a model that predicts `toxic` (0 or 1) on up to `examples_per_class` distinct, untruncated texts per class.

    A text may contain one or more sentences. Rows with no label or no alphanumeric characters are dropped. If only one
    class remains, the model gives every text a score near that class. `landmarks` limits the model size, and `cost`
    trades off training error against margin width. The training data is augmented with a copy of each toxic sentence
    that has a letter inserted into every word.
    """
    df = labelled.select(
        (F.col("toxic").cast("int") != 0).alias("label"),
        F.make_valid_utf8("text").alias("text"),
    )
    class_counts, sample = sample_by_label(
        df.where(F.col("text").rlike(r"[\p{L}\p{N}]")), examples_per_class, 2
    )
    if len(class_counts) < 2:
        return ToxicityModel(
            Landmarks.of([]),
            np.zeros(0),
            calibration=(4.0 if "true" in class_counts else -4.0, 0.0, 0.0),
        )
    repartitioned = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism
    )
    sample = materialize(
        repartitioned.selectExpr("label = 1 AS toxic", "place", "text"),
        "labelled-texts",
    )

    toxic_words, clean_words = _choose_landmarks(sample, landmarks)
    basis = Landmarks.of(toxic_words + clean_words)
    model = ToxicityModel(
        basis, np.r_[np.ones(len(toxic_words)), np.zeros(len(clean_words))]
    )
    gram = basis.kernel(pa.array(basis.words, pa.string()))
    hard_negatives = []
    for _ in range(passes):
        mine_examples = functools.partial(_top_sentence_kernels, model=model)
        mined = sample.mapInArrow(
            mine_examples,
            "toxic boolean, place int, disguised boolean, kernel array<float>",
        ).toArrow()
        mined = mined.sort_by(
            [(name, "ascending") for name in ("toxic", "place", "disguised")]
        )
        examples = pa.concat_tables([mined, *hard_negatives])
        hard_negatives.append(mined.filter(~mined["toxic"].to_numpy()))
        signs = np.where(examples["toxic"].to_numpy(), 1.0, -1.0)
        model = ToxicityModel(
            basis,
            *solve_svm(np.stack(examples["kernel"].to_numpy()), signs, cost, gram)
        )
    return replace(
        model,
        calibration=_fit_calibration(
            sample, model, class_counts["true"] / class_counts["false"]
        ),
    )
