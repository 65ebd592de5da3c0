"""Gumbel top-k sampling of segmentations by perturbed A* search (Maddison et al., 2014; Kool et al., 2019).

Adding Gumbel noise to each segmentation's log probability and keeping the top k is equivalent to sampling without
replacement. A hypothesis is a path prefix, and its priority is the best perturbed score among its completions, which
can be sampled without enumerating them. One child inherits that priority and is popped next, so the search descends
directly to a complete path (a "dive"). The other children are pushed onto the agenda, with Gumbel priorities truncated
at their parent's.

All texts in a batch are searched in lockstep, one dive at a time.
"""

from typing import NamedTuple

import numpy as np

from quotelab.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from quotelab.llm.pieces.lattice import FIXED_POINT_SCALE, Lattice

# Gumbel noise from 52-bit draws spans 41 nats, so a hypothesis this far below the start of its dive is safe to prune.
SEARCH_HORIZON = 60 * FIXED_POINT_SCALE


class Hypotheses(NamedTuple):
    """Path prefixes, each made of edges `start` to `stop` of the previously found paths, followed by `edge`."""

    text: np.ndarray
    priority: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    edge: np.ndarray


class Paths(NamedTuple):
    """At most one complete or partial path per text, with its perturbed log probability."""

    text: np.ndarray
    priority: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray


def _sample_gumbel(seeds: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(((splitmix64(seeds) >> 12) + 0.5) / 2**52))


def unit_seeds(dive_seeds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Derive each unit's sampling seed from the dive seed and the unit's position in its text."""
    return splitmix64(dive_seeds.view(np.int64) + positions + 1)


class Search:
    """Search state with an agenda and a seed per text. `units` holds the lattice's unit indices in text order.

    `met_an_end` is set if a dive reaches the end of its text within the search horizon. Otherwise, extending the text
    would not change the agenda.
    """

    def __init__(
        self,
        lattice: Lattice,
        units: np.ndarray,
        unit_offsets: np.ndarray,
        seeds: np.ndarray,
    ):
        self.lattice = lattice
        self.unit_offsets = unit_offsets
        self.seeds = splitmix64(seeds)
        self.entries = lattice.entry_of_unit.take(units)
        empty = np.zeros(0, np.int64)
        self.agenda = Hypotheses(empty, np.zeros(0), empty, empty, empty)
        self.found = empty
        self.dive_seeds, self.met_an_end = [], False

    def roots(self) -> Paths:
        n_texts = len(self.seeds)
        return Paths(
            np.arange(n_texts),
            _sample_gumbel(~self.seeds),
            np.zeros(0, np.int64),
            np.zeros(n_texts + 1, np.int64),
        )

    def dive(self, prefixes: Paths) -> tuple[Paths, np.ndarray]:
        """Complete the prefixes, push unexplored children onto the agenda, and return paths and log probabilities."""
        self.seeds = splitmix64(self.seeds)
        self.dive_seeds.append(self.seeds)
        paths = self._complete(prefixes)
        cum_costs = lengths_to_offsets(self.lattice.cost.take(paths.edges))
        self._push(paths, paths.offsets[:-1] + np.diff(prefixes.offsets), cum_costs)
        return paths, -np.diff(cum_costs[paths.offsets]) / FIXED_POINT_SCALE

    def pop(self) -> Paths:
        """Pop the highest-priority hypothesis for each text that still has one on the agenda."""
        max_priority = np.full(len(self.seeds), -np.inf)
        np.maximum.at(max_priority, self.agenda.text, self.agenda.priority)
        best_indices = np.flatnonzero(
            self.agenda.priority == max_priority[self.agenda.text]
        )
        best_indices = best_indices[
            np.unique(self.agenda.text[best_indices], return_index=True)[1]
        ]
        popped = Hypotheses(*(column[best_indices] for column in self.agenda))
        self.agenda = Hypotheses(
            *(np.delete(column, best_indices) for column in self.agenda)
        )
        lengths = popped.stop - popped.start + 1
        edges = self.found[concat_ranges(popped.start, lengths)]
        offsets = lengths_to_offsets(lengths)
        edges[offsets[1:] - 1] = popped.edge
        return Paths(popped.text, popped.priority, edges, offsets)

    def _complete(self, prefixes: Paths) -> Paths:
        next_edges = self.lattice.onward[prefixes.edges]
        n_completed_units = np.diff(
            lengths_to_offsets(next_edges < 0)[prefixes.offsets]
        )
        resume_units = self.unit_offsets[prefixes.text] + n_completed_units
        counts = self.unit_offsets[prefixes.text + 1] - resume_units
        units = concat_ranges(resume_units, counts)
        suffix_offsets = lengths_to_offsets(counts)
        entry_edges = self.entries.take(units)
        if len(next_edges):
            resume_edges = next_edges[prefixes.offsets[1:] - 1]
            entry_edges[suffix_offsets[:-1][resume_edges >= 0]] = resume_edges[
                resume_edges >= 0
            ]
        seeds = unit_seeds(
            np.repeat(self.seeds[prefixes.text], counts),
            concat_ranges(n_completed_units, counts),
        )
        edges, unit_offsets = self.lattice.sample(entry_edges, seeds)
        offsets = unit_offsets[suffix_offsets]
        edges = np.insert(
            edges, np.repeat(offsets[:-1], np.diff(prefixes.offsets)), prefixes.edges
        )
        return Paths(
            prefixes.text, prefixes.priority, edges, offsets + prefixes.offsets
        )

    def _push(
        self, paths: Paths, dive_starts: np.ndarray, cum_costs: np.ndarray
    ) -> None:
        lattice, starts = self.lattice, paths.offsets[:-1]
        stops = np.minimum(
            np.searchsorted(cum_costs, cum_costs[dive_starts] + SEARCH_HORIZON),
            paths.offsets[1:],
        )
        self.met_an_end |= bool((stops == paths.offsets[1:]).any())
        steps = concat_ranges(dive_starts, stops - dive_starts)
        path_ids = parent_indices(stops - dive_starts)
        nodes = lattice.node[paths.edges[steps]]
        out_degrees = lattice.edges_of_node[nodes + 1] - lattice.edges_of_node[nodes]
        edges = concat_ranges(lattice.edges_of_node[nodes], out_degrees)
        steps = steps.repeat(out_degrees)
        path_ids = path_ids.repeat(out_degrees)
        unexplored = np.flatnonzero(edges != paths.edges[steps])
        edges = edges[unexplored]
        steps = steps[unexplored]
        path_ids = path_ids[unexplored]

        text_ids = paths.text[path_ids]
        depth = steps - starts[path_ids]
        log_prob = (
            -(cum_costs[steps] - cum_costs[starts][path_ids] + lattice.cost[edges])
            / FIXED_POINT_SCALE
        )
        noise = _sample_gumbel(
            self.seeds[text_ids] ^ splitmix64(depth << 32 | lattice.piece[edges])
        )
        priority = -np.logaddexp(-paths.priority[path_ids], -(log_prob + noise))
        prefix_starts = (len(self.found) + lengths_to_offsets(stops - starts))[path_ids]
        self.found = np.append(
            self.found, paths.edges[concat_ranges(starts, stops - starts)]
        )
        self.agenda = Hypotheses(
            *map(
                np.append,
                self.agenda,
                (text_ids, priority, prefix_starts, prefix_starts + depth, edges),
            )
        )


def top_k(search: Search, k: int) -> list[tuple[Paths, np.ndarray, np.ndarray]]:
    """Return the top `k` paths of each text in rank order, with their log probabilities and inclusion thresholds.

    A path is included if its perturbed score exceeds the threshold, the score of the best excluded path (if any).
    """
    prefixes, dives = search.roots(), []
    while len(dives) < k and len(prefixes.text):
        dives.append(search.dive(prefixes))
        prefixes = search.pop()
    thresholds = np.full(len(search.seeds), -np.inf)
    thresholds[prefixes.text] = prefixes.priority
    return [(paths, log_prob, thresholds[paths.text]) for paths, log_prob in dives]


def log_inclusion(margin: np.ndarray) -> np.ndarray:
    """Return the log inclusion probability log(1 - exp(-exp(margin))), approximated by `margin` when very negative."""
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
    )
