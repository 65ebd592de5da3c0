"""Build Re-Pair grammars over word ids and use them to find periodic runs.

Re-Pair (Larsson and Moffat, 1999) replaces the most frequent symbol pairs with new symbols until no pair repeats. Every
run crosses the boundary between the two halves of the lowest rule that fully contains it. Each rule's boundary is
therefore checked once, however often the rule is used, and the results are copied to all its occurrences.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quotelab.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
    splitmix64,
)

PRIME = 2**31 - 1
PERIOD_BATCH_SIZE = 2**19


class Grammar(NamedTuple):
    """The word span of one occurrence of each rule, and the start positions of all occurrences, grouped by rule."""

    start: np.ndarray
    boundary: np.ndarray
    end: np.ndarray
    use_counts: np.ndarray
    uses: np.ndarray


class Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def _select_non_overlapping(left: np.ndarray, priority: np.ndarray) -> np.ndarray:
    """Return a mask of non-overlapping pairs, chosen greedily by priority. In `aaaa`, every other pair is selected."""
    index = np.arange(len(left))
    run_start = np.maximum.accumulate(
        np.where(is_run_start(left - index, priority), index, 0)
    )
    pending = index[(index - run_start) % 2 == 0]
    selected = np.zeros(len(left), bool)
    while len(pending):
        overlap = np.diff(left[pending]) == 1
        next_is_higher = np.diff(priority[pending]) > 0
        local_max = ~(
            np.r_[overlap & next_is_higher, False]
            | np.r_[False, overlap & ~next_is_higher]
        )
        selected[pending[local_max]] = True
        pending = pending[
            ~(
                local_max
                | np.r_[overlap & local_max[1:], False]
                | np.r_[False, overlap & local_max[:-1]]
            )
        ]
    return selected


def re_pair(words: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Build one grammar for all texts, so that a shared passage maps to a single rule. No rule spans two texts.

    Pairs are counted once per round, then replaced in order of frequency. A pair that occurs once can never become
    part of a rule, so it is not counted again. The remaining symbols of each text are combined into a balanced tree.
    """
    symbols, bounds, alphabet_size = (
        words.astype(np.int64),
        np.arange(len(words) + 1),
        len(words),
    )
    mergeable = np.ones(len(words), bool)
    mergeable[offsets[offsets > 0] - 1] = False
    rounds = []
    while len(left := np.flatnonzero(mergeable)):
        pairs = symbols[left] * alphabet_size + symbols[left + 1]
        pairs, pair_ids, counts = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        mergeable[left] = repeated = counts[pair_ids] > 1
        left, pair_ids = left[repeated], pair_ids[repeated]
        selected = _select_non_overlapping(
            left, (counts << 31 | (splitmix64(pairs) >> 33).astype(np.int64))[pair_ids]
        )
        selected &= np.bincount(pair_ids[selected], minlength=len(pairs))[pair_ids] > 1
        if not selected.any():
            break
        left = left[selected][np.argsort(pair_ids[selected])]
        use_counts = np.unique_counts(pair_ids[selected]).counts
        first = left[lengths_to_offsets(use_counts)[:-1]]
        rounds.append(
            Grammar(
                bounds[first],
                bounds[first + 1],
                bounds[first + 2],
                use_counts,
                bounds[left],
            )
        )
        symbols[left], mergeable[left] = (
            alphabet_size + parent_indices(use_counts),
            mergeable[left + 1],
        )
        symbols, bounds, mergeable = (
            np.delete(values, left + 1) for values in (symbols, bounds, mergeable)
        )
        alphabet_size += len(use_counts)
    return Grammar(
        *map(np.concatenate, zip(*rounds, _build_start_rules(bounds, offsets)))
    )


def _build_start_rules(bounds: np.ndarray, offsets: np.ndarray) -> Grammar:
    text_starts = np.searchsorted(bounds, offsets)
    split_counts = np.maximum(np.diff(text_starts) - 1, 0)
    text_idx = parent_indices(split_counts)
    local_split = concat_ranges(np.ones_like(split_counts), split_counts)
    split = text_starts[text_idx] + local_split
    half_width = local_split & -local_split
    start = bounds[split - half_width]
    return Grammar(
        start,
        bounds[split],
        bounds[np.minimum(split + half_width, text_starts[text_idx + 1])],
        np.ones_like(start),
        start,
    )


class _Fingerprints:
    """Karp-Rabin fingerprints of all word spans. Comparisons may give false positives, but never false negatives."""

    def __init__(self, words: np.ndarray, seed: int):
        base = int(np.random.default_rng(seed).integers(2, PRIME))
        self.powers = np.ones(1, np.int64)
        while len(self.powers) < len(words):
            self.powers = np.r_[
                self.powers, self.powers * pow(base, len(self.powers), PRIME) % PRIME
            ]
        word_hashes = (splitmix64(words.astype(np.int64) + (seed << 32)) >> 33).astype(
            np.int64
        )
        self.sums = lengths_to_offsets(word_hashes * self.powers[: len(words)] % PRIME)

    def reach(
        self,
        position: np.ndarray,
        period: np.ndarray,
        limit: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return the longest common extension of `position` and `position + period` in `direction`, up to `limit`."""
        low, high = np.zeros_like(limit), limit.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active] + 1) // 2
            anchor = position[active]
            shift = period[active]
            probe = anchor + direction * mid
            shifted_hash = (
                (self.sums[probe] - self.sums[anchor]) % PRIME * self.powers[shift]
            )
            equal = (
                shifted_hash - self.sums[probe + shift] + self.sums[anchor + shift]
            ) % PRIME == 0
            low[active[equal]], high[active[~equal]] = mid[equal], mid[~equal] - 1
        return low


def _iter_candidates(
    words: np.ndarray, grammar: Grammar, max_periods: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the rules and periods at which the bigram across the boundary recurs, with the earlier position."""
    batch_starts = np.flatnonzero(
        is_run_start(np.cumsum(max_periods) // PERIOD_BATCH_SIZE)
    )
    for rules in np.split(np.arange(len(max_periods)), batch_starts[1:]):
        rule = rules.repeat(max_periods[rules])
        period = concat_ranges(np.ones_like(rules), max_periods[rules])
        boundary = grammar.boundary[rule]
        for pos in (boundary, boundary - period):
            matches = np.flatnonzero(
                words.take(pos, mode="clip") == words.take(pos + period, mode="clip")
            )
            matches = matches[
                (pos[matches] > grammar.start[rule[matches]])
                & (pos[matches] + period[matches] < grammar.end[rule[matches]])
            ]
            matches = matches[
                words[pos[matches] - 1] == words[pos[matches] + period[matches] - 1]
            ]
            yield rule[matches], period[matches], pos[matches]


def _find_crossing_runs(
    words: np.ndarray,
    grammar: Grammar,
    fingerprints: _Fingerprints,
    min_words: int,
    min_exponent: int,
) -> tuple[np.ndarray, Runs]:
    """Find the runs that cross each rule's boundary, clipped to the rule and with positions relative to its start."""
    lengths = grammar.end - grammar.start
    span_batches = []
    for rule, period, pos in _iter_candidates(
        words, grammar, np.where(lengths >= min_words, lengths // min_exponent, 0)
    ):
        start = pos - fingerprints.reach(pos, period, pos - grammar.start[rule], -1)
        end = (
            pos
            + period
            + fingerprints.reach(pos, period, grammar.end[rule] - pos - period, 1)
        )
        spans = np.stack(
            [rule, start - grammar.start[rule], end - grammar.start[rule], period]
        )
        span_batches.append(
            spans[:, end - start >= np.maximum(min_words, min_exponent * period)]
        )
    spans = np.hstack(span_batches)
    spans = spans[:, np.lexsort(spans[::-1])]
    # Multiples of a period match the same span, so deduplicate and keep the smallest period.
    rule, *runs = spans[:, is_run_start(*spans[:3])]
    return rule, Runs(*runs)


def _expand_to_occurrences(grammar: Grammar, rule: np.ndarray, runs: Runs) -> Runs:
    counts = grammar.use_counts[rule]
    run_idx = parent_indices(counts)
    rule_start = grammar.uses[
        concat_ranges(lengths_to_offsets(grammar.use_counts)[rule], counts)
    ]
    return Runs(
        rule_start + runs.start[run_idx],
        rule_start + runs.end[run_idx],
        runs.period[run_idx],
    )


def _merge_runs(partial_runs: Runs) -> Runs:
    """Merge partial runs that have the same period and overlap by at least one full period."""
    start, end, period = np.stack(partial_runs)[
        :, np.lexsort([partial_runs.start, partial_runs.period])
    ]
    max_end = np.maximum.accumulate(period << 32 | end) & 2**32 - 1
    is_new_run = is_run_start(period) | (start + period > np.roll(max_end, 1))
    runs = np.stack(
        [start[is_new_run], max_end[np.roll(is_new_run, -1)], period[is_new_run]]
    )
    return Runs(*runs[:, np.lexsort([runs[2], runs[0]])])


def find_maximal_runs(
    words: np.ndarray, offsets: np.ndarray, min_words: int, min_exponent: int
) -> Runs:
    """Return the maximal runs of all texts as positions in `words`, sorted by start and then period.

    Runs are verified word by word. On a fingerprint collision, the search is retried with a new seed.
    """
    grammar = re_pair(words, offsets)
    for seed in itertools.count():
        crossing_runs = _find_crossing_runs(
            words, grammar, _Fingerprints(words, seed), min_words, min_exponent
        )
        runs = _merge_runs(_expand_to_occurrences(grammar, *crossing_runs))
        match_lengths = runs.end - runs.start - runs.period
        positions = concat_ranges(runs.start, match_lengths)
        if np.array_equal(
            words[positions], words[positions + runs.period.repeat(match_lengths)]
        ):
            return runs
