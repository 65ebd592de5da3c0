"""Sample distinct segmentations of each document, and decode piece ids back to text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.llm.arrays import lengths_to_offsets, iter_chunks, release_memory
from quotelab.llm.pieces.sampling import Sampler
from quotelab.llm.pieces.vocabulary import Vocabulary

CHUNK_BYTES = 2**19
CHUNK_ROWS = 2**9

SEGMENTATION_SCHEMA = """sample int, ids array<int>, n_tokens bigint, log_prob double, perturbed double, log_inclusion double,
    round_trip boolean"""


def _segment(
    batches: Iterator[pa.RecordBatch], sampler: Sampler
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in iter_chunks(
                batch["text"], sampler.stretch_bytes, CHUNK_ROWS
            )
        ):
            for sample_index, sample in enumerate(
                sampler.draw(chunk["text"], chunk["seed"].to_numpy())
            ):
                keys = chunk.drop_columns(["text", "seed"]).take(sample.text)
                yield pa.record_batch(
                    {
                        **dict(zip(keys.column_names, keys.columns)),
                        "sample": np.full(len(keys), sample_index, np.int32),
                        "ids": pa.ListArray.from_arrays(
                            sample.offsets.astype(np.int32), sample.pieces
                        ),
                        "n_tokens": np.diff(sample.offsets),
                        "log_prob": sample.log_prob,
                        "perturbed": sample.perturbed,
                        "log_inclusion": sample.log_inclusion,
                        "round_trip": sample.round_trip,
                    }
                )


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    copy: str | None = None,
) -> DataFrame:
    """Sample up to `samples` distinct segmentations of each full text without replacement, one row per sample.

    A segmentation's probability is proportional to the product of its pieces' probabilities to the power `alpha`.
    The output columns are `doc_id`, `sample` (zero-based rank by descending `perturbed` score), the piece `ids`,
    `n_tokens`, `log_prob`, `round_trip` (whether the ids decode back to the text) and `log_inclusion`. Weighting
    samples by exp(log_prob - log_inclusion) gives unbiased estimates over all segmentations.

    Sampling is seeded only by `seed` and `doc_id`, so task retries and duplicate rows produce the same samples; null
    ids share one key. `copy` names an optional copy index column, which is included in the sampling key and the output
    so that each copy is sampled independently. Other columns are ignored. A text with fewer than `samples`
    segmentations yields all of them, a null or empty text yields one row with no ids, and empty input yields no rows.

    No shuffle is needed. In addition to a text and its ids, a task holds the lattice for about 512 KB of input at a
    time, regardless of text length. It needs more only for a longer span with no unit boundary, or a longer prefix
    with only one possible segmentation.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    text = (
        F.when(F.octet_length("text") > 0, F.concat(F.lit(" "), "text"))
        .otherwise("")
        .cast("binary")
    )
    key_cols = [
        F.col("doc_id").cast("bigint"),
        *([F.col(copy).cast("int").alias("copy")] if copy else []),
    ]
    input_df = docs.select(
        *key_cols, F.xxhash64(F.lit(seed), *key_cols).alias("seed"), text.alias("text")
    )
    sampler_args = vocabulary, samples, alpha, CHUNK_BYTES

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _segment(batches, Sampler(*sampler_args))
        release_memory()

    return input_df.mapInArrow(
        segment_partition,
        f"doc_id bigint, {'copy int, ' if copy else ''}{SEGMENTATION_SCHEMA}",
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text and strip the leading space added during encoding. Null input returns null.

    Control pieces, null ids and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode_bytes(rows: pa.Array) -> pa.Array:
        return vocabulary.spell(
            rows.flatten().to_numpy(),
            lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy()),
        )

    valid_ids = F.filter(
        ids, lambda piece: piece.between(0, len(vocabulary.surfaces) - 1)
    )
    return F.when(
        F.isnotnull(ids),
        F.regexp_replace(
            F.make_valid_utf8(decode_bytes(valid_ids).cast("string")), r"\A ", ""
        ),
    )
