"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended spectrum presence kernel: the number of distinct n-grams of one to four bytes shared by two
lower-cased texts, normalised so that self-similarity is 1. The Nystrom method compares each text with only a few
landmark texts, and a one-vs-rest ridge regression per language weights those similarities.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.llm.arrays import (
    flatten_bytes,
    map_texts,
    is_run_start,
    parent_indices,
    iter_chunks,
)
from quotelab.llm.examples import sample_by_label

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_LENGTH = 4
CHUNK_BYTES = 2**19
CHUNK_ROWS = 256
NGRAM_BATCH_SIZE = 2048

# This byte never occurs in UTF-8. It terminates each text and pads the shorter n-grams.
PAD_BYTE = 0xFF


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as parallel arrays of text indices and 32-bit encoded n-grams."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary())
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            lowercased, b"", bytes([PAD_BYTE] * MAX_NGRAM_LENGTH)
        )
    )
    num_windows = len(data) - MAX_NGRAM_LENGTH
    windows = np.ndarray(num_windows, ">u4", data, strides=(1,))
    keys = np.sort(
        (parent_indices(np.diff(offsets))[:num_windows] << 32 | windows)[
            data[:num_windows] != PAD_BYTE
        ]
    )
    keys_by_length = []
    for dropped_bits in range(0, 8 * MAX_NGRAM_LENGTH, 8):
        keys = keys | (1 << dropped_bits) - 1
        keys = keys[is_run_start(keys)]
        keys_by_length.append(keys[keys >> dropped_bits & 0xFF != PAD_BYTE])
    keys = np.concatenate(keys_by_length)
    return keys >> 32, keys.astype(np.uint32)


@dataclass(frozen=True)
class Landmarks:
    """The landmark passages' n-gram vocabulary, bit-packed presence matrix and per-passage n-gram counts."""

    grams: np.ndarray
    presence: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, passages: list[str]) -> "Landmarks":
        passage_idx, ngrams = _extract_ngrams(pa.array(passages))
        ngrams, ngram_idx = np.unique(ngrams, return_inverse=True)
        presence = np.zeros((len(ngrams), (len(passages) + 7) // 8), np.uint8)
        np.bitwise_or.at(
            presence,
            (ngram_idx, passage_idx // 8),
            (128 >> passage_idx % 8).astype(np.uint8),
        )
        return cls(ngrams, presence, np.bincount(passage_idx))

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel between texts and landmarks by multiplying presence matrices over their shared n-grams."""
        text_idx, ngrams = _extract_ngrams(texts)
        ngram_counts = np.bincount(text_idx, minlength=len(texts))
        ngram_idx = pc.index_in(ngrams, pa.array(self.grams)).fill_null(-1).to_numpy()
        text_idx = text_idx[ngram_idx >= 0]
        ngram_idx = ngram_idx[ngram_idx >= 0]
        is_present = np.bincount(ngram_idx, minlength=len(self.grams)) > 0
        landmark_presence = self.presence[is_present]
        text_presence = np.zeros((len(texts), len(landmark_presence)), np.uint8)
        text_presence[text_idx, (np.cumsum(is_present) - 1)[ngram_idx]] = 1
        shared_counts = np.zeros((len(texts), len(self.sizes)))
        for start in range(0, len(landmark_presence), NGRAM_BATCH_SIZE):
            block = slice(start, start + NGRAM_BATCH_SIZE)
            landmarks = np.unpackbits(
                landmark_presence[block], axis=1, count=len(self.sizes)
            )
            shared_counts += text_presence[:, block].astype(
                np.float32
            ) @ landmarks.astype(np.float32)
        return shared_counts / np.sqrt(
            np.maximum(ngram_counts, 1)[:, None] * self.sizes
        )


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with landmark-by-language `weights`. A model without languages has no landmarks or weights."""

    languages: list[str]
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> pa.Array:
        label_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            scores = (self.landmarks.kernel(texts) @ self.weights).round(6)[has_letter]
            label_idx[has_letter], score[has_letter] = scores.argmax(
                axis=1
            ), scores.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch], landmarks: Landmarks, languages: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums of K'K and K'Y, stacked horizontally, where Y holds one-hot language labels."""
    sums = np.zeros((len(landmarks.sizes), len(landmarks.sizes) + languages))
    for batch in batches:
        for chunk in iter_chunks(batch["text"], CHUNK_BYTES, CHUNK_ROWS):
            kernel = landmarks.kernel(batch["text"][chunk])
            sums += kernel.T @ np.hstack(
                [kernel, np.eye(languages)[batch["label"][chunk].to_numpy()]]
            )
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


def fit_languages(
    labelled_docs: DataFrame,
    examples_per_language: int = 2000,
    landmarks: int = 256,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model that predicts `lang`, using at most `examples_per_language` distinct full texts per language.

    Rows with no language or no letters are dropped. The `landmarks` are split evenly across languages, and there must
    be at least one per language. Each landmark is a full training example. Spark aggregates the normal equations,
    which have one row per landmark.
    """
    examples = labelled_docs.select(
        F.col("lang").alias("label"), F.make_valid_utf8("text").alias("text")
    )
    label_counts, sample = sample_by_label(
        examples.where(F.col("text").rlike(LETTER_PATTERN)),
        examples_per_language,
        landmarks,
    )
    if not label_counts:
        return LanguageModel([])
    landmark_rows = sample.where(F.col("place") <= landmarks // len(label_counts))
    passages = sorted(row[0] for row in landmark_rows.select("text").collect())
    basis = Landmarks.of(passages)
    accumulate = functools.partial(
        _accumulate_normal_equations, landmarks=basis, languages=len(label_counts)
    )
    cells = (
        sample.mapInArrow(accumulate, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    sums = (
        cells.toArrow().sort_by("cell")["value"].to_numpy().reshape(len(passages), -1)
    )
    gram_matrix, targets = np.hsplit(sums, [len(passages)])
    weights = np.linalg.lstsq(
        gram_matrix + ridge * basis.kernel(pa.array(passages)), targets, rcond=1e-10
    )[0]
    return LanguageModel(list(label_counts), basis, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` (the regression output clipped to [0, 1]), scoring each full text independently.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model has no languages. Ties are
    broken by language name, and identical texts get identical results. Existing columns with these names are
    overwritten, empty input gives empty output, and no shuffle is needed.
    """
    prediction = map_texts(
        "text",
        model.predict,
        "struct<lang_pred string, score double>",
        CHUNK_BYTES,
        CHUNK_ROWS,
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
