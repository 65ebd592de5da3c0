"""Derive maximal repeats from the leaves under the deep nodes of a suffix tree.

Each such leaf is linked to its source, the earliest leaf of its node. Consecutive leaves with consecutive sources form
a chain, and adjacent chains form an island. A chain ends where its two passages diverge, but also where the source
itself starts to repeat earlier text. In that case, the passages still match for as long as their leaves share sources.
"""

import bisect
import functools
import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.llm.arrays import binary_array, is_run_start
from quotelab.llm.blocks import apply_to_groups, map_batches
from quotelab.llm.tables import materialise_and_clean_shuffle
from quotelab.session import arrow_schema

DOCUMENT_KEYS = ["id", "variant"]
POSITION_SCHEMA = "id bigint, variant bigint, start int"
POSITION_SORT_KEYS = [(name, "ascending") for name in (*DOCUMENT_KEYS, "start")]
SOURCE_COLUMNS = ["source_id", "source_variant", "source_start"]
LINK_SCHEMA = (
    f"{POSITION_SCHEMA}, source_id bigint, source_variant bigint, source_start int"
)
ISLAND_SCHEMA = f"{POSITION_SCHEMA}, stop int, chains binary, joints array<struct<id bigint, variant bigint, leaf bigint>>"
REPEAT_SCHEMA = f"{POSITION_SCHEMA}, end int, source_id bigint, source_start int"


class Chain(NamedTuple):
    """The leaves in [`start`, `stop`), whose positions in the source document are offset by `shift` words."""

    start: int
    stop: int
    source_id: int
    source_variant: int
    shift: int


def _build_islands(links: pa.RecordBatch) -> pa.RecordBatch:
    """Group links into islands. `joints` holds the source positions of the boundaries between an island's chains."""
    ids, variants, leaves, *source_keys, source_leaves = (
        column.to_numpy() for column in links.sort_by(POSITION_SORT_KEYS).columns
    )
    is_island_start = is_run_start(ids, variants) | (leaves > np.roll(leaves, 1) + 1)
    is_chain_start = is_island_start | is_run_start(
        *source_keys, shifts := source_leaves - leaves
    )
    chains = Chain(
        leaves[is_chain_start],
        leaves[np.roll(is_chain_start, -1)] + 1,
        *(values[is_chain_start] for values in (*source_keys, shifts)),
    )
    island_offsets = np.r_[
        np.flatnonzero(is_island_start[is_chain_start]), is_chain_start.sum()
    ]
    successor_idx = np.flatnonzero(~is_island_start[is_chain_start])
    adjacent_idx = np.column_stack([successor_idx - 1, successor_idx]).ravel()
    positions = (
        chains.source_id[adjacent_idx],
        chains.source_variant[adjacent_idx],
        chains.start[successor_idx].repeat(2),
    )
    source_leaves = (positions[2] + chains.shift[adjacent_idx]).astype(int)
    boundaries = pa.StructArray.from_arrays(
        [*positions[:2], source_leaves], [*DOCUMENT_KEYS, "leaf"]
    )
    chain_matrix = np.column_stack(chains)
    return pa.record_batch(
        {
            "id": ids[is_island_start],
            "variant": variants[is_island_start],
            "start": leaves[is_island_start],
            "stop": chains.stop[island_offsets[1:] - 1],
            "chains": binary_array(
                chain_matrix.ravel(), island_offsets * chain_matrix.strides[0]
            ),
            "joints": pa.ListArray.from_arrays(
                2 * (island_offsets - np.arange(len(island_offsets))), boundaries
            ),
        }
    )


def _decode_chains(encoded_chains: bytes) -> list[Chain]:
    return list(
        map(
            Chain._make,
            itertools.batched(memoryview(encoded_chains).cast("q"), len(Chain._fields)),
        )
    )


def _find_containing_chain(chains: Sequence[Chain], leaf: int) -> Chain | None:
    index = bisect.bisect(chains, (leaf + 1,))
    return chains[index - 1] if index and leaf < chains[index - 1].stop else None


def _find_first_mismatch(
    chain: Chain,
    island_chains: Sequence[Chain],
    source_chains: Sequence[Chain],
    forwards: bool,
) -> int:
    """Return the nearest leaf past one end of a chain that differs from the corresponding leaf in its source."""
    leaf = chain.stop if forwards else chain.start - 1
    while current_chain := _find_containing_chain(island_chains, leaf):
        start, stop, *expected_source = current_chain
        if current_chain[2:] != chain[2:]:
            source_chain = _find_containing_chain(source_chains, leaf + chain.shift)
            if (
                not source_chain
                or [
                    source_chain.source_id,
                    source_chain.source_variant,
                    source_chain.shift + chain.shift,
                ]
                != expected_source
            ):
                break
            start = max(start, source_chain.start - chain.shift)
            stop = min(stop, source_chain.stop - chain.shift)
        leaf = stop if forwards else start - 1
    return leaf


def _extend_chains(
    batches: Iterator[pa.RecordBatch], depth: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Extend each chain not yet covered by a repeat, left to right, so any periodic run yields a single repeat."""
    for batch in batches:
        repeats = []
        for doc_id, variant, encoded_chains, neighbours in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            island_chains = _decode_chains(encoded_chains)
            chains_by_source = defaultdict(list)
            covered_until = 0
            for neighbour in neighbours or ():
                chains_by_source[
                    neighbour["id"], neighbour["variant"]
                ] += _decode_chains(neighbour["chains"])
            for chain in island_chains:
                if chain.stop > covered_until:
                    search_args = (
                        chain,
                        island_chains,
                        chains_by_source[chain.source_id, chain.source_variant],
                    )
                    start = _find_first_mismatch(*search_args, False) + 1
                    covered_until = _find_first_mismatch(*search_args, True)
                    repeats.append(
                        (
                            doc_id,
                            variant,
                            start,
                            covered_until + depth - 1,
                            chain.source_id,
                            start + chain.shift,
                        )
                    )
        yield pa.record_batch(list(zip(*repeats)), schema=schema)


def find_maximal_repeats(links: DataFrame, depth: int) -> DataFrame:
    """Return the sorted `repeats` of each document that has any, given blocks of links grouped by document."""
    islands = materialise_and_clean_shuffle(
        apply_to_groups(links, LINK_SCHEMA, _build_islands, ISLAND_SCHEMA), "islands"
    )
    island_keys = [*DOCUMENT_KEYS, "start"]
    endpoints_sql = ", ".join(
        f"struct(id, variant, bigint({name}) AS leaf)" for name in ("start", "stop")
    )
    endpoints = islands.select(
        F.expr(f"explode(array({endpoints_sql})) AS joint"),
        F.struct(*island_keys, "chains").alias("island"),
    )
    boundaries = islands.select(
        *island_keys, F.explode("joints").alias("joint")
    ).distinct()
    grouped_matches = (
        boundaries.join(endpoints, "joint")
        .select(*island_keys, "island")
        .distinct()
        .groupBy(*island_keys)
    )
    neighbours = grouped_matches.agg(
        F.sort_array(F.collect_list("island")).alias("neighbours")
    )
    extend_chains = functools.partial(
        _extend_chains, depth=depth, schema=arrow_schema(REPEAT_SCHEMA)
    )
    with_neighbours = islands.join(neighbours, island_keys, "left").select(
        *DOCUMENT_KEYS, "chains", "neighbours"
    )
    repeats = map_batches(with_neighbours, extend_chains, REPEAT_SCHEMA)
    sorted_repeats = F.sort_array(
        F.collect_list(F.struct(*repeats.columns[len(DOCUMENT_KEYS) :]))
    )
    return materialise_and_clean_shuffle(
        repeats.groupBy(*DOCUMENT_KEYS).agg(sorted_repeats.alias("repeats")), "repeats"
    )
