"""Sample segmentations for a batch of texts, or for one text that is too long for a single lattice.

The search only branches near the start of a text, and later units are sampled independently. A long text is therefore
searched on a prefix, and each path is then completed one chunk at a time. The samples are identical to those from the
full lattice.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelab.llm.arrays import binary_array, flatten_bytes
from quotelab.llm.pieces.lattice import (
    FIXED_POINT_SCALE,
    Lattice,
    split_units,
    is_unit_boundary,
)
from quotelab.llm.pieces.search import Search, log_inclusion, top_k, unit_seeds
from quotelab.llm.pieces.vocabulary import Vocabulary


class Sample(NamedTuple):
    """One sampled segmentation for each text index in `text`."""

    text: np.ndarray
    pieces: np.ndarray
    offsets: np.ndarray
    log_prob: np.ndarray
    perturbed: np.ndarray
    threshold: np.ndarray
    round_trip: np.ndarray

    @property
    def log_inclusion(self) -> np.ndarray:
        return log_inclusion(self.log_prob - self.threshold)


class Sampler:
    """Samples `count` segmentations per text, building lattices over about `chunk_bytes` of input at a time."""

    def __init__(
        self, vocabulary: Vocabulary, count: int, alpha: float, chunk_bytes: int
    ):
        self.vocabulary = vocabulary
        self.trie = vocabulary.trie()
        self.count = count
        self.alpha = alpha
        self.stretch_bytes = chunk_bytes

    def draw(self, texts: pa.Array, seeds: np.ndarray) -> Iterator[Sample]:
        """Return samples in rank order: the first sample of every text, then the second, and so on."""
        data, _ = flatten_bytes(texts)
        if len(texts) > 1 or len(data) <= self.stretch_bytes:
            return iter(self._search(texts, seeds)[1])
        chunk_ends = self._borders(data)
        for exponent in itertools.count():
            suffix_offsets = chunk_ends[min(2**exponent, len(chunk_ends)) - 1 :]
            search, prefixes = self._search(
                binary_array(data, np.array([0, suffix_offsets[0]])), seeds
            )
            if len(suffix_offsets) == 1 or not search.met_an_end:
                return self._completed(
                    search, prefixes, binary_array(data, suffix_offsets)
                )

    def _lattice(self, texts: pa.Array) -> tuple[Lattice, np.ndarray, np.ndarray]:
        units, unit_offsets = split_units(texts, self.vocabulary)
        lattice = Lattice.of(units.dictionary, self.vocabulary, self.trie, self.alpha)
        return lattice, units.indices.to_numpy(), unit_offsets

    def _spells(
        self, pieces: np.ndarray, offsets: np.ndarray, texts: pa.Array
    ) -> np.ndarray:
        return pc.equal(self.vocabulary.spell(pieces, offsets), texts).to_numpy(
            zero_copy_only=False
        )

    def _search(
        self, texts: pa.Array, seeds: np.ndarray
    ) -> tuple[Search, list[Sample]]:
        search = Search(*self._lattice(texts), seeds)
        samples = []
        for paths, log_prob, threshold in top_k(search, self.count):
            pieces = search.lattice.piece.take(paths.edges)
            round_trip = self._spells(pieces, paths.offsets, texts.take(paths.text))
            samples.append(
                Sample(
                    paths.text,
                    pieces,
                    paths.offsets,
                    log_prob,
                    paths.priority,
                    threshold,
                    round_trip,
                )
            )
        return search, samples

    def _borders(self, data: np.ndarray) -> np.ndarray:
        """Return chunk end offsets, splitting at the first unit boundary (if any) in each block after the first."""
        boundaries = []
        for start in range(self.stretch_bytes, len(data), self.stretch_bytes):
            is_boundary = is_unit_boundary(
                data[start - 1 : start + self.stretch_bytes], self.vocabulary
            )
            boundaries += [start + is_boundary.argmax()] if is_boundary.any() else []
        return np.array([*boundaries, len(data)])

    def _completed(
        self, search: Search, prefixes: list[Sample], chunks: pa.Array
    ) -> Iterator[Sample]:
        pieces_by_sample = [[prefix.pieces] for prefix in prefixes]
        unit_offset = len(search.entries)
        costs = np.zeros(len(prefixes), np.int64)
        round_trips = np.ones(len(prefixes), bool)
        for chunk_index in range(len(chunks)):
            lattice, units, _ = self._lattice(
                chunk := chunks[chunk_index : chunk_index + 1]
            )
            positions = unit_offset + np.arange(len(units))
            for rank, pieces in enumerate(pieces_by_sample):
                edges, _ = lattice.sample(
                    lattice.entry_of_unit[units],
                    unit_seeds(search.dive_seeds[rank], positions),
                )
                pieces.append(lattice.piece.take(edges))
                costs[rank] += lattice.cost.take(edges).sum()
                round_trips[rank] &= self._spells(
                    pieces[-1], np.array([0, len(edges)]), chunk
                )[0]
            unit_offset += len(units)
        for prefix, cost, round_trip in zip(prefixes, costs, round_trips):
            pieces = np.concatenate(pieces_by_sample.pop(0))
            sample = prefix._replace(pieces=pieces, offsets=np.array([0, len(pieces)]))
            yield sample._replace(
                log_prob=prefix.log_prob - cost / FIXED_POINT_SCALE,
                round_trip=prefix.round_trip & round_trip,
            )
