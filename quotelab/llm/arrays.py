"""Array helpers for vectorised processing of text batches.

Ragged data is stored as one flat array with `offsets`: row `i` holds the items from `offsets[i]` up to `offsets[i + 1]`.
"""

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelab.llm.columns import or_empty


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each item in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the items that differ from the previous item in any key. The first item is always true."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values with the SplitMix64 output function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat byte array and row offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words as bytes, with row offsets. `texts` must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.greater(pc.binary_length(tokens.values), 0)
    offsets = lengths_to_offsets(is_non_empty.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]
    return tokens.values.filter(is_non_empty).cast(pa.binary()), offsets


def iter_chunks(
    texts: pa.Array, max_bytes: int, max_rows: int = 2**16
) -> Iterator[slice]:
    """Yield consecutive slices within both limits. A text over `max_bytes` gets its own slice and is never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def reuse_freed_memory() -> None:
    """Make the allocator reuse temporaries of a few MB, so that loops don't spend half their time on page faults.

    glibc malloc only retains freed blocks up to the size of the largest block freed so far.
    """
    np.empty(30 * 2**20, np.uint8)


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks and would otherwise stay at peak memory usage."""
    gc.collect()
    trim_allocators()


def trim_allocators() -> None:
    """Release unused allocator memory. Cheaper than `release_memory`, and enough if there are no reference cycles."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int,
    max_rows: int = 2**16,
) -> Column:
    """Apply `func` to a text column in chunks. Nulls become empty strings and invalid UTF-8 is replaced first."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    func(texts[chunk])
                    for chunk in iter_chunks(texts, max_bytes, max_rows)
                ]
            )
            del texts
        release_memory()

    return apply_in_chunks(F.make_valid_utf8(or_empty(text)))
