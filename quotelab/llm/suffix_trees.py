"""Word-level suffix trees, truncated at the minimum repeat length and partitioned by variable-length prefixes.

The tree of a corpus is too large for one machine, but each prefix's subtree can be built independently (Mansour et al.,
2011). A prefix is extended until few enough suffixes share it. A subtree is represented by its sorted suffixes and
their longest common prefix (LCP) array. Fingerprints are used only for partitioning; depths are computed from the words
themselves.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quotelab.llm.arrays import (
    flatten_bytes,
    flatten_words,
    parent_indices,
    concat_ranges,
    splitmix64,
)

HASH_BASE = 0x9E3779B97F4A7C15
SPACE = ord(" ")


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Suffixes:
    """All suffixes of at least `depth` words in a batch of texts. `first` indexes into the flattened token array."""

    def __init__(self, texts: pa.Array, depth: int):
        self.depth, (self._tokens, offsets) = depth, flatten_words(texts)
        counts = np.maximum(np.diff(offsets) - depth + 1, 0)
        self.text = parent_indices(counts)
        self.first = concat_ranges(offsets[:-1], counts)
        self.start = (self.first - offsets[self.text]).astype(np.int32)
        encoded = self._tokens.dictionary_encode()
        num_tokens = len(self._tokens)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        self._sums = np.zeros(num_tokens + 1, np.uint64)
        self._unshift = _powers(pow(HASH_BASE, -1, 2**64), num_tokens)
        np.cumsum(
            word_hashes[encoded.indices.to_numpy()] * _powers(HASH_BASE, num_tokens),
            out=self._sums[1:],
        )

    def fingerprints(self, starts: np.ndarray, num_words: int) -> np.ndarray:
        """Compute the Karp-Rabin fingerprint of the `num_words` words at each start index."""
        return splitmix64(
            (self._sums[starts + num_words] - self._sums[starts])
            * self._unshift[starts]
        ).view(np.int64)

    def minimisers(self, num_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum n-gram fingerprint in each suffix's first `depth` words, and its leftmost position."""
        positions = np.arange(len(self._tokens) - num_words + 1)
        min_hashes = self.fingerprints(positions, num_words)
        covered = 1
        num_ngrams = self.depth - num_words + 1
        while step := min(covered, num_ngrams - covered):
            positions = np.where(
                min_hashes[step:] < min_hashes[:-step],
                positions[step:],
                positions[:-step],
            )
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return min_hashes[self.first], positions[self.first]

    def paths(self, starts: np.ndarray) -> pa.Array:
        """Return the root-to-leaf path of each given suffix: its first `depth` words, each followed by a space."""
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(self._tokens, b"", b" ")
        )
        spans = map(
            slice, offsets[starts].tolist(), offsets[starts + self.depth].tolist()
        )
        return pa.array(list(map(data.tobytes().__getitem__, spans)), pa.binary())

    def prefixes(self, hot_prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint of each suffix's shortest non-hot prefix, and whether even its full path is hot."""
        prefix_hashes = np.zeros(len(self.first), np.int64)
        active = np.arange(len(self.first))
        for num_words in range(1, self.depth + 1):
            prefix_hashes[active] = hashes = self.fingerprints(
                self.first[active], num_words
            )
            active = active[
                np.searchsorted(hot_prefixes, hashes)
                < np.searchsorted(hot_prefixes, hashes, "right")
            ]
        return prefix_hashes, np.bincount(active, minlength=len(prefix_hashes)) > 0


def common_prefix_lengths(left: pa.Array, right: pa.Array, depth: int) -> np.ndarray:
    """Return the longest common prefix length, in words, for each pair of paths."""
    depths = np.where(pc.equal(left, right).to_numpy(zero_copy_only=False), depth, 0)
    (left_bytes, left_offsets), (right_bytes, right_offsets) = flatten_bytes(
        left
    ), flatten_bytes(right)
    active = np.flatnonzero(depths == 0)
    bytes_compared = 0
    while len(active):
        columns = np.arange(bytes_compared, bytes_compared := 2 * bytes_compared + 8)
        chunk = left_bytes.take(left_offsets[active, None] + columns, mode="clip")
        matches = np.logical_and.accumulate(
            chunk
            == right_bytes.take(right_offsets[active, None] + columns, mode="clip"),
            1,
        )
        depths[active] += np.count_nonzero(matches & (chunk == SPACE), axis=1)
        active = active[matches[:, -1]]
    return depths


@dataclass(frozen=True)
class Subtree:
    """An LCP array: `depths[i]` is the depth, in words, of the lowest common ancestor of leaves `i - 1` and `i`."""

    depths: np.ndarray

    @classmethod
    def of_sorted(cls, paths: pa.Array, depth: int) -> "Subtree":
        return cls(np.r_[0, common_prefix_lengths(paths[:-1], paths[1:], depth)])

    def first_leaves(self, depth: int) -> np.ndarray:
        """Map each leaf to the first leaf that shares at least `depth` leading words with it, which may be itself."""
        return np.maximum.accumulate(
            np.where(self.depths < depth, np.arange(len(self.depths)), 0)
        )
