"""Near-duplicate detection with SimHash fingerprints.

Texts are read once to compute their fingerprints. Fingerprints are deduplicated before the search, so any number of
exact copies takes a single index entry, and clustering never shuffles the text itself.
"""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotelab.llm.arrays import (
    flatten_bytes,
    flatten_words,
    map_texts,
    parent_indices,
    concat_ranges,
)
from quotelab.llm.columns import id_nulls_last
from quotelab.llm.components import connected_components
from quotelab.llm.gray_index import find_hamming_edges
from quotelab.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
CHUNK_BYTES = 2**20

BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the shingle count for each text."""
    tokens, offsets = flatten_words(pc.ascii_lower(texts))
    token_bytes, word_starts = flatten_bytes(
        pc.binary_join_element_wise(tokens, b"", b" ")
    )
    word_counts = np.diff(offsets)
    widths = np.minimum(word_counts, shingle_words)
    counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    bounds = zip(
        word_starts[starts].data,
        (word_starts[starts + np.repeat(widths, counts)] - 1).data,
    )
    buffer = token_bytes.tobytes()
    return (
        np.fromiter(
            (xxh64_intdigest(buffer[a:b], HASH_SEED) for a, b in bounds),
            "<u8",
            len(starts),
        ),
        counts,
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, counts = _shingle_hashes(texts, shingle_words)
    bin_offsets = parent_indices(counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
        ).view("<i8")
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash by strict bitwise majority over the XXH64 hashes of ASCII-lowercased word shingles.

    A text shorter than `shingle_words` is treated as one shingle. Null or blank text has fingerprint 0.
    """
    return map_texts(
        text,
        functools.partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
        CHUNK_BYTES,
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, member: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `code` with its minimum `member` and the `root` code of its connected component."""
    codes = materialize(
        fingerprints.groupBy("code").agg(F.min(member).alias("member")), "fingerprints"
    )
    roots = connected_components(
        find_hamming_edges(codes, max_distance)
    ).withColumnRenamed("node", "code")
    return codes.join(roots, "code", "left").withColumn(
        "root", F.coalesce("root", "code")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, a hexadecimal `fingerprint` and `component_id` for each input row.

    `component_id` is the smallest id reachable through fingerprints within Hamming distance `max_distance`. Null and
    blank texts are clustered like any other. Rows that share an id are clustered independently by text, and a component
    with only null ids has a null `component_id`. The joins back to the rows read materialized tables so that skewed
    partitions can be split.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("code")),
        "simhash",
    )
    codes = materialize(
        _cluster_fingerprints(fingerprints, F.col("doc_id"), max_distance),
        "fingerprint-groups",
    )
    groups = materialize(
        codes.groupBy("root").agg(F.min("member").alias("component_id")), "groups"
    )
    labels = materialize(
        codes.join(groups, "root").select("code", "component_id"), "fingerprint-labels"
    )
    hex_code = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return fingerprints.join(labels, "code").select(
        "doc_id", hex_code.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id and preserving all columns."""
    key_columns = [id_nulls_last().alias("id"), F.xxhash64("text").alias("digest")]
    fingerprints = docs.select(
        *key_columns, fingerprint("text", shingle_words).alias("code")
    )
    clusters = _cluster_fingerprints(
        fingerprints, F.struct("id", "digest"), max_distance
    )
    canonical_keys = (
        clusters.groupBy("root").agg(F.min("member").alias("member")).select("member.*")
    )
    unique_docs = docs.select(*key_columns, F.struct("*").alias("row")).dropDuplicates(
        ["id", "digest"]
    )
    return unique_docs.join(
        materialize(canonical_keys, "keepers"), ["id", "digest"]
    ).select("row.*")
