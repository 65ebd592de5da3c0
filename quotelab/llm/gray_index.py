"""Hamming-distance self-join on 64-bit codes using a Gray-order hierarchical index (Tang et al., 2015).

When sorted by Gray rank, adjacent codes share most of their bits. Each index node covers a contiguous run of codes and
stores a mask of their shared bits and the pattern of those bits. Descending only adds bits to the masks, so the
distance between two nodes never decreases, and a pair is pruned with its descendants once it exceeds the radius.

Two codes within the radius match on at least one of `radius + 1` bit blocks. The codes are indexed once per block, with
that block rotated to the front, and only nodes that match on it are traversed. These nodes are contiguous, so each task
indexes its own chunk of the sorted codes, and only runs at chunk boundaries need to be compared across chunks.
"""

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.llm.tables import get_shuffle_partitions
from quotelab.session import materialize

CODES_PER_CHUNK = 2**20
PAIR_BATCH_SIZE = 2**18

Level = tuple[np.ndarray, np.ndarray]

EDGES_SCHEMA = "a array<bigint>, b array<bigint>"
CHUNK_RESULT_SCHEMA = f"{EDGES_SCHEMA}, ends array<struct<turn int, block bigint, mask bigint, pattern bigint, codes binary>>"
BOUNDARY_TYPE = pa.struct(
    {
        "turn": pa.int32(),
        "block": pa.int64(),
        "mask": pa.int64(),
        "pattern": pa.int64(),
        "codes": pa.binary(),
    }
)


def gray_rank(code: Column) -> Column:
    """Return the position of a code in the reflected binary Gray sequence."""
    shifts = F.lit([1, 2, 4, 8, 16, 32])
    return F.aggregate(
        shifts,
        code,
        lambda rank, shift: rank.bitwiseXOR(
            F.call_function("shiftrightunsigned", rank, shift)
        ),
    )


def _block_bits(radius: int) -> int:
    return 64 // (radius + 1)


def build_index(codes: np.ndarray) -> list[Level]:
    """Build a binary tree over the codes and return each level's masks and patterns, from the leaves to the root."""
    levels = [(np.full(len(codes), -1, np.int64), codes)]
    while len(levels[-1][0]) > 1:
        masks, patterns = (
            np.pad(values, (0, len(values) % 2), "edge") for values in levels[-1]
        )
        levels.append(
            (
                masks[::2] & masks[1::2] & ~(patterns[::2] ^ patterns[1::2]),
                patterns[::2],
            )
        )
    return levels


def _find_near_leaf_pairs(
    left_index: list[Level], right_index: list[Level], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two indexes together, depth first, and yield the matching leaf pairs in bounded batches."""
    root = np.zeros(1, np.int64)
    stack = [(max(len(left_index), len(right_index)) - 1, root, root)]
    while stack:
        height, left, right = stack.pop()
        left_masks, left_patterns = left_index[min(height, len(left_index) - 1)]
        right_masks, right_patterns = right_index[min(height, len(right_index) - 1)]
        is_valid = (
            (left < len(left_masks))
            & (right < len(right_masks))
            & ((left <= right) | (left_index is not right_index))
        )
        left, right = left[is_valid], right[is_valid]
        diff_bits = (
            (left_patterns[left] ^ right_patterns[right])
            & left_masks[left]
            & right_masks[right]
        ).view("u8")
        is_near = (np.bitwise_count(diff_bits) <= radius) & (
            diff_bits >> 64 - _block_bits(radius) == 0
        )
        left, right = left[is_near], right[is_near]
        if not height:
            yield left, right
            continue
        left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
        right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(left), PAIR_BATCH_SIZE):
            stack.append(
                (
                    height - 1,
                    left[start : start + PAIR_BATCH_SIZE],
                    right[start : start + PAIR_BATCH_SIZE],
                )
            )


def _find_roots(
    size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest member of each item's connected component, using vectorised union-find."""
    roots = np.arange(size)
    for left, right in pairs:
        while (disjoint := roots[left] != roots[right]).any():
            left = roots[left[disjoint]]
            right = roots[right[disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def _build_spanning_edges(
    runs: list[np.ndarray], rotation: int, radius: int
) -> dict[str, pa.Array]:
    """Link each code to the smallest code in its component, within one run or across two, undoing the rotation."""
    indexes = [build_index(run) for run in runs]
    rotated = np.concatenate(runs).view(np.uint64)
    codes, code_ids = np.unique(
        (rotated >> rotation | rotated << -rotation % 64).view(np.int64),
        return_inverse=True,
    )
    right_offset = len(rotated) - len(runs[-1])
    pairs = _find_near_leaf_pairs(indexes[0], indexes[-1], radius)
    roots = _find_roots(
        len(codes),
        ((code_ids[left], code_ids[right + right_offset]) for left, right in pairs),
    )
    non_root = roots != np.arange(len(roots))
    return {"a": pa.array([codes[non_root]]), "b": pa.array([codes[roots[non_root]]])}


def _iter_code_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a partition's sorted codes in chunks of at most `size` codes with the same rotation."""
    current_rotation = 0
    buffer = np.zeros(0, np.int64)
    for batch in batches:
        rotations = batch["turn"].to_numpy()
        codes = batch["code"].to_numpy()
        for rotation in np.unique(rotations).tolist():
            if rotation != current_rotation and len(buffer):
                yield current_rotation, buffer
                buffer = buffer[:0]
            current_rotation = rotation
            buffer = np.concatenate([buffer, codes[rotations == rotation]])
            while len(buffer) >= size:
                yield current_rotation, buffer[:size]
                buffer = buffer[size:]
    if len(buffer):
        yield current_rotation, buffer


def _search_within_chunks(
    batches: Iterator[pa.RecordBatch], radius: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's edges and the root nodes of its first and last blocks, which may extend into other chunks."""
    for rotation, codes in _iter_code_chunks(batches, size):
        blocks = codes >> 64 - _block_bits(radius)
        boundaries = []
        for block in {blocks[0], blocks[-1]}:
            run = codes[blocks == block]
            (mask,), (pattern,) = build_index(run)[-1]
            boundaries.append((rotation, block, mask, pattern, run.tobytes()))
        yield pa.record_batch(
            {
                **_build_spanning_edges([codes], rotation, radius),
                "ends": pa.array([boundaries], pa.list_(BOUNDARY_TYPE)),
            }
        )


def _search_across_chunks(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rotation, *runs in zip(batch["turn"], batch["codes"], batch["other_codes"]):
            codes = [np.frombuffer(run.as_py(), np.int64) for run in runs]
            yield pa.record_batch(
                _build_spanning_edges(codes, rotation.as_py(), radius)
            )


def _find_near_boundary_pairs(boundaries: DataFrame, radius: int) -> DataFrame:
    """Return pairs of boundary runs whose shared bits are within the radius, along with their codes.

    This is the top level of the index. A run's pattern is its first code, so it identifies the run in joins.
    """
    other_boundaries = boundaries.toDF(
        "turn", "block", "other_mask", "other_pattern", "other_codes"
    )
    pairs = boundaries.drop("codes").join(
        other_boundaries.drop("other_codes"), ["turn", "block"]
    )
    pairs = pairs.where(
        f"pattern < other_pattern AND bit_count((pattern ^ other_pattern) & mask & other_mask) <= {radius}"
    )
    pairs = pairs.join(
        boundaries.select("turn", "pattern", "codes"), ["turn", "pattern"]
    )
    return pairs.join(
        other_boundaries.select("turn", "other_pattern", "other_codes"),
        ["turn", "other_pattern"],
    )


def find_hamming_edges(
    codes: DataFrame, radius: int, codes_per_chunk: int = CODES_PER_CHUNK
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs that differ in at most `radius` bits.

    `codes` must be unique on `code`. A task indexes at most two runs of `codes_per_chunk` codes at a time, however
    many codes share a block, and emits a spanning forest instead of every pair.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must lie between 0 and 63")
    rotations = F.explode(
        F.lit([block * _block_bits(radius) for block in range(radius + 1)])
    )
    rotated = codes.select("code", rotations.alias("turn")).selectExpr(
        "turn", "code << turn | code >>> -turn AS code"
    )
    ranked = rotated.withColumn("rank", gray_rank(F.col("code")))
    ordered = ranked.repartitionByRange(
        get_shuffle_partitions(codes), "turn", "rank"
    ).sortWithinPartitions("turn", "rank")
    search = functools.partial(
        _search_within_chunks, radius=radius, size=codes_per_chunk
    )
    chunk_results = materialize(
        ordered.drop("rank").mapInArrow(search, CHUNK_RESULT_SCHEMA), "gray-index"
    )
    boundary_pairs = _find_near_boundary_pairs(
        chunk_results.select(F.inline("ends")), radius
    )
    cross_chunk_edges = boundary_pairs.mapInArrow(
        functools.partial(_search_across_chunks, radius=radius), EDGES_SCHEMA
    )
    return (
        chunk_results.select("a", "b")
        .union(cross_chunk_edges)
        .select(F.inline(F.arrays_zip("a", "b")))
    )
