"""Exact substring deduplication with prefix-partitioned suffix trees.

1. Prune suffixes whose window contains a unique n-gram, since they cannot share a node at the required depth.
2. Partition the remaining suffixes, with their words, by their shortest non-hot prefix. Groups fit in memory and are
   processed in waves, each of which releases its shuffle files before the next starts.
3. Build each group's subtrees, derive maximal repeats from leaves that share a full-depth node, and remove them.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.llm.arrays import is_run_start, iter_chunks, splitmix64
from quotelab.llm.blocks import (
    BLOCK_SCHEMA,
    map_to_blocks,
    apply_to_groups,
    map_batches,
    pack_blocks,
)
from quotelab.llm.columns import evaluate_once, id_nulls_last, or_empty, words
from quotelab.llm.maximal_repeats import (
    DOCUMENT_KEYS,
    POSITION_SORT_KEYS,
    POSITION_SCHEMA,
    SOURCE_COLUMNS,
    find_maximal_repeats,
)
from quotelab.llm.suffix_trees import Subtree, Suffixes
from quotelab.llm.tables import materialise_and_clean_shuffle, get_shuffle_partitions
from quotelab.operators.joins import lookup

MIN_WORDS = 20
SUFFIXES_PER_GROUP = 2**17
SAMPLES_PER_HOT_PREFIX = 32

# Bytes of text a task processes at once. Kept small because paths copy each word once per overlapping window.
CHUNK_BYTES = 2**18

# Bytes of source text per group, for records that carry positions but no text.
GROUP_TEXT_BYTES = 2**23

# Uncompressed path bytes per wave, as a multiple of the corpus size, with a minimum for small corpora.
WAVE_SHARE = 1.5
SMALLEST_WAVE = 2**28

SPAN_SCHEMA = f"{POSITION_SCHEMA}, stop int"


def _iter_suffix_chunks(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[tuple[pa.RecordBatch, Suffixes]]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], CHUNK_BYTES):
            yield batch[chunk].drop_columns("text"), Suffixes(
                batch["text"][chunk], depth
            )


def _with_document_group(records: pa.RecordBatch, groups: int) -> pa.RecordBatch:
    doc_hashes = splitmix64(records["id"].to_numpy() ^ records["variant"].to_numpy())
    return records.append_column("group", pa.array(doc_hashes % groups))


@dataclass(frozen=True)
class _MinimiserFilter:
    """Prefilter for suffixes that may share their first `depth` words: equal windows have equal minimisers."""

    depth: int
    groups: int

    def witnesses(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield runs of suffixes that share a minimiser. Only each key's first run per chunk is partitioned by key."""
        for docs, suffixes in _iter_suffix_chunks(batches, self.depth):
            minimisers, positions = suffixes.minimisers(math.ceil(self.depth / 2))
            run_starts = np.flatnonzero(is_run_start(positions))
            keys, first_indices, inverse, counts = np.unique_all(minimisers[run_starts])
            rows = docs.take(suffixes.text[run_starts])
            start = suffixes.start[run_starts]
            groups = splitmix64(rows["variant"].to_numpy() ^ run_starts) % self.groups
            groups[first_indices] = splitmix64(keys) % self.groups
            stop = start + np.diff(run_starts, append=len(positions)).astype(np.int32)
            run_columns = (
                start,
                stop,
                minimisers[run_starts],
                counts[inverse] > 1,
                groups,
            )
            yield pa.record_batch(
                [*rows.columns, *run_columns],
                [*DOCUMENT_KEYS, "start", "stop", "key", "recurs", "group"],
            )

    def recurring(self, runs: pa.RecordBatch) -> pa.RecordBatch:
        _, inverse, counts = np.unique(
            runs["key"].to_numpy(), return_inverse=True, return_counts=True
        )
        candidates = runs.filter(
            runs["recurs"].to_numpy(zero_copy_only=False) | (counts[inverse] > 1)
        )
        return pack_blocks(
            _with_document_group(
                candidates.drop_columns(["key", "recurs"]), self.groups
            )
        )

    @staticmethod
    def joined(spans: pa.RecordBatch) -> pa.RecordBatch:
        ids, variants, start, stop = (
            column.to_numpy() for column in spans.sort_by(POSITION_SORT_KEYS).columns
        )
        is_span_start = is_run_start(ids, variants) | (start > np.roll(stop, 1))
        columns = [
            ids[is_span_start],
            variants[is_span_start],
            start[is_span_start],
            stop[np.roll(is_span_start, -1)],
        ]
        return pa.record_batch(columns, spans.schema.names)


def _find_candidate_segments(docs: DataFrame, prefilter: _MinimiserFilter) -> DataFrame:
    """Return the text segments that cover every potentially duplicated window."""

    def extract_segments(tokens: Column) -> Column:
        def build_segment(span: Column) -> Column:
            num_leaves = span["stop"] - span["start"]
            text = F.concat_ws(
                " ",
                F.slice(tokens, span["start"] + 1, num_leaves + (prefilter.depth - 1)),
            )
            return F.struct(
                span["start"].alias("offset"),
                num_leaves.alias("leaves"),
                text.alias("text"),
            )

        return F.transform("spans", build_segment)

    candidates = apply_to_groups(
        map_to_blocks(docs, prefilter.witnesses),
        f"{SPAN_SCHEMA}, key bigint, recurs boolean",
        prefilter.recurring,
        BLOCK_SCHEMA,
    )
    spans = apply_to_groups(
        candidates, SPAN_SCHEMA, prefilter.joined, SPAN_SCHEMA
    ).groupBy(*DOCUMENT_KEYS)
    docs_with_spans = docs.join(
        materialise_and_clean_shuffle(
            spans.agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "spans"
        ),
        DOCUMENT_KEYS,
    )
    return materialise_and_clean_shuffle(
        docs_with_spans.select(
            *DOCUMENT_KEYS,
            F.inline_outer(evaluate_once(words("text"), extract_segments)),
        ),
        "stretches",
    )


def _sample_prefixes(
    batches: Iterator[pa.RecordBatch], depth: int, every: int
) -> Iterator[pa.RecordBatch]:
    for segments, suffixes in _iter_suffix_chunks(batches, depth):
        hashes = splitmix64(
            splitmix64(segments["id"].to_numpy())[suffixes.text]
            + suffixes.first.astype(np.uint64)
        )
        starts = suffixes.first[hashes % every == 0]
        yield pa.record_batch(
            {
                "prefix": np.concatenate(
                    [suffixes.fingerprints(starts, n + 1) for n in range(depth)]
                )
            }
        )


def find_hot_prefixes(segments: DataFrame, depth: int, threshold: int) -> np.ndarray:
    """Find prefixes of any length shared by over `threshold` suffixes, estimated by sampling, for load balancing only."""
    every = max(threshold // SAMPLES_PER_HOT_PREFIX, 1)
    sample = map_batches(
        segments,
        functools.partial(_sample_prefixes, depth=depth, every=every),
        "prefix bigint",
    )
    hot_prefixes = (
        sample.groupBy("prefix").count().where(F.col("count") * every > threshold)
    )
    return np.sort(hot_prefixes.toArrow()["prefix"].to_numpy())


@dataclass(frozen=True)
class _SubtreePartitioner:
    """Partitions subtrees by prefix into `waves` of `groups` each, and their duplicate links into `document_groups`."""

    depth: int
    crowded: np.ndarray
    waves: int
    groups: int
    document_groups: int

    def leaves(
        self, wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the leaves assigned to `wave`. Leaves whose full path is hot go to an extra wave after the last."""
        for segments, suffixes in _iter_suffix_chunks(batches, self.depth):
            prefix, is_hot = suffixes.prefixes(self.crowded)
            indices = np.flatnonzero(
                np.where(is_hot, self.waves, prefix // self.groups % self.waves) == wave
            )
            rows = segments.take(suffixes.text[indices])
            paths = suffixes.paths(suffixes.first[indices])
            leaf_columns = (
                rows["offset"].to_numpy() + suffixes.start[indices],
                paths,
                prefix[indices] % self.groups,
            )
            yield pa.record_batch(
                [*rows.select(DOCUMENT_KEYS).columns, *leaf_columns],
                [*DOCUMENT_KEYS, "start", "path", "group"],
            )

    def deep_leaves(self, leaves: pa.RecordBatch) -> pa.RecordBatch:
        """Link each leaf of a full-depth node to the node's earliest leaf. Leaves from duplicate rows count once."""
        leaves = leaves.sort_by([("path", "ascending"), *POSITION_SORT_KEYS])
        source_indices = Subtree.of_sorted(leaves["path"], self.depth).first_leaves(
            self.depth
        )
        positions = leaves.drop_columns("path")
        is_new = is_run_start(*(column.to_numpy() for column in positions.columns))
        duplicates = np.flatnonzero(
            is_new & (source_indices != np.arange(len(source_indices)))
        )
        columns = [
            *positions.take(duplicates).columns,
            *positions.take(source_indices[duplicates]).columns,
        ]
        links = pa.record_batch(
            columns, [*positions.schema.names, *SOURCE_COLUMNS]
        ).sort_by("id")
        return pack_blocks(_with_document_group(links, self.document_groups))


def _find_duplicate_links(
    segments: DataFrame, partitioner: _SubtreePartitioner
) -> Iterator[DataFrame]:
    for wave in range(partitioner.waves):
        leaf_blocks = map_to_blocks(
            segments, functools.partial(partitioner.leaves, wave)
        )
        yield materialise_and_clean_shuffle(
            apply_to_groups(
                leaf_blocks,
                f"{POSITION_SCHEMA}, path binary",
                partitioner.deep_leaves,
                BLOCK_SCHEMA,
            ),
            "links",
        )

    # A hot full path has a single node, so look up its earliest position instead of shuffling its leaves to one group.
    extract_hot_leaves = functools.partial(partitioner.leaves, partitioner.waves)
    hot_leaves = map_batches(
        segments, extract_hot_leaves, f"{POSITION_SCHEMA}, path binary, group bigint"
    )
    earliest = hot_leaves.groupBy("path").agg(
        F.min(F.struct(*DOCUMENT_KEYS, "start")).alias("first")
    )
    earliest = materialise_and_clean_shuffle(
        earliest.select("path", "first.*").toDF("path", *SOURCE_COLUMNS),
        "crowded-nodes",
    )
    if not earliest.isEmpty():
        links = lookup(
            hot_leaves, earliest, ["path"], [*DOCUMENT_KEYS, "start"]
        ).select(*DOCUMENT_KEYS, "start", *SOURCE_COLUMNS)
        duplicates = links.where(
            "id != source_id OR variant != source_variant OR start != source_start"
        )
        yield map_to_blocks(
            duplicates,
            functools.partial(
                map,
                functools.partial(
                    _with_document_group, groups=partitioner.document_groups
                ),
            ),
        )


def _find_repeats(docs: DataFrame, depth: int, group_suffixes: int) -> DataFrame:
    corpus_bytes = docs.selectExpr("sum(octet_length(text))").first()[0] or 0
    num_partitions = get_shuffle_partitions(docs)
    document_groups = max(math.ceil(corpus_bytes / GROUP_TEXT_BYTES), num_partitions)
    segments = _find_candidate_segments(docs, _MinimiserFilter(depth, document_groups))
    path_bytes = f"leaves / (leaves + {depth - 1}) * octet_length(text) * {depth}"
    num_leaves, total_bytes = (
        total or 0
        for total in segments.selectExpr("sum(leaves)", f"sum({path_bytes})").first()
    )
    waves = max(
        math.ceil(total_bytes / max(WAVE_SHARE * corpus_bytes, SMALLEST_WAVE)), 1
    )
    groups = max(math.ceil(num_leaves / waves / group_suffixes), num_partitions)
    hot_prefixes = find_hot_prefixes(
        segments, depth, max(num_leaves // (2 * waves * groups), SAMPLES_PER_HOT_PREFIX)
    )
    links = _find_duplicate_links(
        segments,
        _SubtreePartitioner(depth, hot_prefixes, waves, groups, document_groups),
    )
    return find_maximal_repeats(functools.reduce(DataFrame.union, links), depth)


def _without_repeats(tokens: Column) -> Column:
    gap_starts = F.array_prepend(F.sort_array("repeats.end"), 0)
    gap_ends = F.array_append(F.col("repeats.start"), F.size(tokens))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.slice(
            tokens, start + 1, F.greatest(end - start, F.lit(0))
        ),
    )
    return evaluate_once(
        F.flatten(gaps),
        lambda kept_tokens: F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            (F.size(tokens) - F.size(kept_tokens)).cast("bigint").alias("n_removed"),
            F.concat_ws(" ", kept_tokens).alias("kept_text"),
        ),
    )


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    group_suffixes: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Remove repeated passages, returning `doc_id`, `n_words`, `n_removed`, `kept_text` and `repeats` per input row.

    A word is removed if it lies in a window of `min_words` words that also starts earlier in the input, either in a
    document with a smaller id or in the same document. The remaining words are joined by single spaces. `repeats`
    covers the removed windows. Each entry pairs the first window not yet covered with its earliest occurrence: it spans
    the words [`start`, `end`), also occurs at `source_start` in `source_id`, and cannot be extended at either end.

    Null text has no words, text shorter than a window keeps all its words, and long text is never truncated. Null ids
    sort last. Different texts that share an id are separate documents, ordered by hash. Duplicate rows count as one
    document, and each receives its result. Other columns are ignored, and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("a window has at least one word")
    text = or_empty("text")
    df = docs.select(
        "doc_id",
        id_nulls_last().alias("id"),
        F.xxhash64(text).alias("variant"),
        text.alias("text"),
    )
    df = df.join(
        _find_repeats(df.drop("doc_id"), min_words, group_suffixes),
        DOCUMENT_KEYS,
        "left",
    )
    df = df.withColumn("repeats", F.coalesce("repeats", F.array()))
    return df.select(
        "doc_id",
        F.inline(F.array(evaluate_once(words("text"), _without_repeats))),
        "repeats",
    )
