"""Score texts for toxicity by applying a fitted model to every sentence."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.llm.arrays import map_texts
from quotelab.llm.toxicity.kernel import Landmarks, Sentences

CHUNK_BYTES = 2**22
NUM_EVIDENCE_FEATURES = 3


def logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM. A sentence is toxic if its margin, `bias` plus the weighted sum of its landmark kernels, is positive.

    `calibration` maps a text's `evidence` features to the log odds that the text is toxic.
    """

    landmarks: Landmarks
    weights: np.ndarray
    bias: float = -1.0
    calibration: tuple[float, ...] = (0.0, 4.0, 0.0)

    def margins(self, sentences: Sentences) -> np.ndarray:
        """Compute the margin of each sentence, evaluating the kernel only once per distinct word."""
        word_scores = np.concatenate(
            [
                block @ self.weights
                for block in self.landmarks.kernel_blocks(sentences.vocabulary)
            ]
        )
        return (
            self.bias + np.bincount(sentences.sentence, word_scores[sentences.word])
        ).round(9)

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the calibration features and the toxic sentence count for each text.

        The features are an intercept, the maximum margin and the square root of the margin-weighted fraction of toxic
        sentences. Margins are clipped to [-1, 1].
        """
        sentences = Sentences.of(texts)
        margins = self.margins(sentences).clip(-1, 1)
        max_margins = np.full(len(texts), -1.0)
        np.maximum.at(max_margins, sentences.text, margins)
        sentence_counts = np.maximum(
            np.bincount(sentences.text, minlength=len(texts)), 1
        )
        toxic_fraction = (
            np.bincount(sentences.text, margins.clip(0, 1), len(texts))
            / sentence_counts
        )
        toxic_counts = np.bincount(sentences.text[margins > 0], minlength=len(texts))
        return (
            np.column_stack(
                [np.ones(len(texts)), max_margins, np.sqrt(toxic_fraction)]
            ),
            toxic_counts,
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        features, toxic_counts = self.evidence(texts)
        score = logistic(features @ self.calibration).round(6)
        return pa.StructArray.from_arrays(
            [score, toxic_counts], ["score", "toxic_sentences"]
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score` >= 0.5) and the `toxic_sentences` count, using only `text`.

    Existing columns with these names are overwritten. Null or blank text scores the same as text with only non-toxic
    sentences. Every sentence is scored regardless of text length, identical texts get identical scores, and empty input
    produces empty output. No shuffle is required.
    """
    prediction = map_texts(
        "text",
        model.predict,
        "struct<score double, toxic_sentences bigint>",
        CHUNK_BYTES,
    )
    scored = docs.withColumns(
        {"score": prediction["score"], "toxic_sentences": prediction["toxic_sentences"]}
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
