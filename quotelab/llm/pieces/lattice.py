"""Segmentation lattice for a batch of texts.

No piece spans two bytes that are never adjacent inside a piece, so a text splits into independent units, roughly one
per word, and its lattice is a chain of unit lattices. Each distinct unit is built once and shared by all occurrences.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotelab.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets
from quotelab.llm.pieces.vocabulary import Vocabulary

# Probabilities and log probabilities are fixed-point integers, so sums don't depend on the other texts in the batch.
FIXED_POINT_SCALE = 2**32

# Knuth's 64-bit linear congruential generator.
MULTIPLIER = np.uint64(6364136223846793005)
INCREMENT = np.uint64(1442695040888963407)


def is_unit_boundary(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return whether there is a unit boundary between each byte and the next."""
    return ~vocabulary.adjacent.take(data[:-1].astype(np.uint16) << 8 | data[1:])


def split_units(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into units, returning the dictionary-encoded units in order and each text's offsets into them."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_unit_boundary(data, vocabulary)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _match_pieces(
    data: np.ndarray,
    positions: np.ndarray,
    remaining_bytes: np.ndarray,
    vocabulary: Vocabulary,
    trie: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each node with the pieces starting there, longest first. Characters without a piece use byte fallback."""
    matches = []
    nodes = np.arange(len(positions))
    states = np.zeros(len(positions), np.int32)
    width = 0
    while not width or len(nodes):
        states = trie.take(256 * states + data.take(positions.take(nodes) + width))
        pieces = vocabulary.piece_of_state.take(states)
        width = width + 1
        hits = np.flatnonzero(pieces >= 0)
        active = np.flatnonzero((states > 0) & (remaining_bytes.take(nodes) > width))
        matches.append((nodes.take(hits), pieces.take(hits)))
        nodes = nodes.take(active)
        states = states.take(active)
    nodes, pieces = (np.concatenate(parts) for parts in zip(*reversed(matches)))
    fallback_nodes = np.flatnonzero(
        np.bincount(
            nodes[vocabulary.is_character.take(pieces)], minlength=len(positions)
        )
        == 0
    )
    nodes = np.append(nodes, fallback_nodes)
    pieces = np.append(pieces, vocabulary.byte_pieces[data[positions[fallback_nodes]]])
    order = np.argsort(nodes, kind="stable")
    return nodes.take(order), pieces.take(order)


@dataclass(frozen=True)
class Lattice:
    """Lattice edges grouped by source node, where a node is a byte position in a unit.

    `cost` is an edge's negative log probability given its source node, marginalised over all continuations, and
    `upper` is the cumulative probability over that node's edges. `onward` is the target node's first edge, or -1 at
    the end of the unit.
    """

    entry_of_unit: np.ndarray
    edges_of_node: np.ndarray
    node: np.ndarray
    piece: np.ndarray
    onward: np.ndarray
    cost: np.ndarray
    upper: np.ndarray

    @classmethod
    def of(
        cls, units: pa.Array, vocabulary: Vocabulary, trie: np.ndarray, alpha: float
    ) -> "Lattice":
        data, offsets = flatten_bytes(units)
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        # Number nodes by distance from the end of their unit, so that each step of the backward pass is one slice.
        positions = np.argsort(
            remaining_bytes.astype(np.min_scalar_type(remaining_bytes.max(initial=0))),
            kind="stable",
        )
        remaining_bytes = remaining_bytes[positions]
        end_node = len(positions)
        node_by_position = np.full(end_node + 1, end_node)
        node_by_position[positions] = np.arange(end_node)

        node, piece = _match_pieces(data, positions, remaining_bytes, vocabulary, trie)
        width = vocabulary.widths.take(piece)
        score = alpha * vocabulary.log_probs.take(piece)
        target = np.where(
            width < remaining_bytes[node],
            node_by_position[positions[node] + width],
            end_node,
        )
        edge_offsets = lengths_to_offsets(np.bincount(node, minlength=end_node))

        log_beta = np.zeros(end_node + 1)
        for low, high in itertools.pairwise(
            np.cumsum(np.bincount(remaining_bytes)).tolist()
        ):
            edges = slice(edge_offsets[low], edge_offsets[high])
            log_beta[low:high] = np.logaddexp.reduceat(
                score[edges] + log_beta[target[edges]],
                edge_offsets[low:high] - edge_offsets[low],
            )
        log_prob = np.minimum(score + log_beta[target] - log_beta[node], 0)

        cum_probs = lengths_to_offsets(
            np.rint(np.exp(log_prob) * FIXED_POINT_SCALE).astype(np.int64)
        )
        cdf = np.minimum(
            cum_probs[1:] - cum_probs[edge_offsets[node]], FIXED_POINT_SCALE - 1
        ).astype(np.uint32)
        cdf[edge_offsets[1:] - 1] = FIXED_POINT_SCALE - 1
        next_edges = np.where(target < end_node, edge_offsets[target], -1).astype(
            np.int32
        )
        cost = np.rint(-log_prob * FIXED_POINT_SCALE).astype(np.int64)
        return cls(
            edge_offsets[node_by_position[offsets[:-1]]],
            edge_offsets,
            node,
            piece,
            next_edges,
            cost,
            cdf,
        )

    def sample(
        self, entry_edges: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each entry edge (a node's first edge) to the end of its unit; return edges and offsets."""
        path_ids = np.arange(len(entry_edges))
        edges = entry_edges.copy()
        steps = []
        lengths = np.zeros(len(entry_edges), np.int32)
        while len(path_ids):
            seeds = seeds * MULTIPLIER + INCREMENT
            draws = (seeds >> 32).astype(np.uint32)
            pending = np.flatnonzero(draws > self.upper.take(edges))
            while len(pending):
                edges[pending] = candidate_edges = edges.take(pending) + 1
                pending = pending.compress(
                    draws.take(pending) > self.upper.take(candidate_edges)
                )
            steps.append((path_ids, edges))
            lengths[path_ids] = len(steps)
            edges = self.onward.take(edges)
            active = np.flatnonzero(edges >= 0)
            path_ids = path_ids.take(active)
            edges = edges.take(active).astype(np.int64)
            seeds = seeds.take(active)
        offsets = lengths_to_offsets(lengths)
        path_edges = np.empty(offsets[-1], np.int64)
        for step, (path_ids, edges) in enumerate(steps):
            path_edges[offsets.take(path_ids) + step] = edges
        return path_edges, offsets
