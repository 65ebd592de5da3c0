"""FracMinHash sketches of word shingles.

A sketch holds every shingle hash below a fixed fraction of the hash range. Its size grows with the text, so a paragraph
and a book sample the same shingles and the containment of one in the other can be estimated. The sketch of a set of
texts is the union of their sketches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.llm.columns import evaluate_once, map_windows, or_empty, words

SHINGLE_WORDS = 5
SCALE = 8


def _max_hash(scale: int) -> int:
    if scale < 1:
        raise ValueError("the scale must be at least 1")
    return 2**63 // scale - 1


def rescale(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to `scale`. Sketches with different scales must be compared at the larger scale."""
    return F.filter(hashes, lambda value: value <= _max_hash(scale))


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the distinct 63-bit shingle hashes in the lowest `1 / scale` of the hash range, in ascending order.

    A text shorter than `shingle_words` is treated as one shingle. The sketch is empty for null or blank text, and may
    be empty for short text. Sketches are deterministic and never truncated, regardless of text length.
    """

    def hash_shingles(tokens: Column) -> Column:
        hashes = map_windows(
            tokens,
            shingle_words,
            lambda window, _: F.shiftrightunsigned(F.xxhash64(window), 1),
        )
        return F.when(F.size(tokens) > 0, hashes).otherwise(F.array())

    return F.sort_array(
        F.array_distinct(rescale(evaluate_once(words(text), hash_shingles), scale))
    )


def with_sketches(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace the `sketch` column, computed from `text`. Empty input produces empty output."""
    return docs.withColumn("sketch", sketch("text", scale, shingle_words))


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def merge_groups(sketches: DataFrame, key: str) -> DataFrame:
    """Merge sketches by key, including null. Return (`key`, `hash`) rows, as a merged sketch may not fit in one row."""
    return sketches.select(
        F.col(key).alias("key"), F.explode("sketch").alias("hash")
    ).distinct()


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of shingles in `query` that also occur in `reference`.

    Return 0 for an empty sketch, since it provides no evidence of similarity.
    """
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query)),
        F.lit(0.0),
    )


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Return 0 if both sketches are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(0.0))


def text_containment(
    text: str, text_sketch: str, other_text: str, other_sketch: str
) -> Column:
    """Estimate the `containment` of `text` in `other_text`. Identical texts score 1, even with empty sketches."""
    return F.when(or_empty(text) == or_empty(other_text), 1.0).otherwise(
        containment(text_sketch, other_sketch)
    )


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a lowercase hexadecimal string with 16 digits per hash."""
    return F.lower(
        F.concat_ws(
            "", F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
        )
    )
