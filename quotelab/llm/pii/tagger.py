"""A character-level bidirectional LSTM with CRF transitions, applied to whole texts in overlapping windows.

The network scores every character. Where windows overlap, a character's tag scores come from the window in which it
has context on both sides. Viterbi decoding then finds a single path for the whole text, so spans that cross a window
boundary are not split. Arrays have shape (step, feature, window).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotelab.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    concat_ranges,
    reuse_freed_memory,
)
from quotelab.llm.pii.patterns import PII_KINDS, Span

# Keys, tokens and passwords have no standard format, so only the tagger detects them.
TAGGED_KINDS = (*PII_KINDS, "secret")

# BIO encoding: tag 0 is outside any span, 2k + 1 begins a span of the k-th kind, and 2k + 2 continues it.
OUTSIDE_TAG = 0
NUM_TAGS = 1 + 2 * len(TAGGED_KINDS)

STRIDE = 256
CONTEXT_CHARS = 24
WINDOWS_PER_BATCH = 768
KEPT_WINDOWS = 4096
ROUNDING_TOLERANCE = 1e-3

# Character vocabulary. Letters are lowercased, digits map to 0, and out-of-vocabulary characters share one ID.
ALPHABET = " \n0" + string.ascii_lowercase + string.punctuation
VOCAB_SIZE = len(ALPHABET) + 1
SPACE_ID = ALPHABET.index(" ")


def _byte_to_char_id(byte: int) -> int:
    character = chr(byte).lower()
    character = (
        "0"
        if character in string.digits
        else " " if character in "\t\v\f\r" else character
    )
    return ALPHABET.index(character) if character in ALPHABET else len(ALPHABET)


BYTE_TO_CHAR_ID = np.array([_byte_to_char_id(byte) for byte in range(256)], np.uint8)


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array with one character ID per code point, and the offsets of the texts within it."""
    data, offsets = flatten_bytes(texts)
    is_continuation = data & 0xC0 == 0x80
    return BYTE_TO_CHAR_ID.take(data[~is_continuation]), offsets - np.searchsorted(
        np.flatnonzero(is_continuation), offsets
    )


def isru(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Apply the inverse square root unit, x / sqrt(1 + x^2), a much cheaper alternative to tanh.

    Rescaled to (0, 1), it is also used as the gate activation.
    """
    np.square(values, out=out)
    out += 1
    return np.divide(values, np.sqrt(out, out=out), out=out)


def isru_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of `isru` from its output values."""
    complement = np.abs(1 - activations * activations)
    return complement * np.sqrt(complement)


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF tagger. `cells` maps [hidden, input, 1] to the forget, output and candidate gates of each direction.

    The input gate is coupled to the forget gate (Greff et al., 2017): input = 1 - forget.
    """

    embedding: np.ndarray
    cells: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def run(
        self, windows: np.ndarray, tape: list | None = None, margin: int = 0
    ) -> np.ndarray:
        """Compute tag scores for (step, window) character IDs, excluding `margin` steps at each end.

        If given, `tape` records each step's gates, cell state, cell input and hidden state for backpropagation.
        """
        (num_steps, batch_size), hidden_size = windows.shape, self.readout.shape[2]
        state = np.zeros((2, self.cells.shape[2], batch_size), self.cells.dtype)
        hidden, inputs, state[:, -1] = (
            state[:, :hidden_size],
            state[:, hidden_size:-1],
            1,
        )
        preactivations, gates = np.empty(
            (2, 2, 3 * hidden_size, batch_size), state.dtype
        )
        forget_gate, output_gate, candidate = np.split(gates, 3, axis=1)
        sigmoid_gates, (cell_state, scratch) = gates[:, : 2 * hidden_size], np.zeros(
            (2, 2, hidden_size, batch_size), state.dtype
        )
        scores = np.full(
            (num_steps - 2 * margin, NUM_TAGS, batch_size), self.bias[:, None]
        )
        for step in range(num_steps - margin):
            self.embedding.take(windows[step], axis=1, out=inputs[0], mode="clip")
            self.embedding.take(windows[~step], axis=1, out=inputs[1], mode="clip")
            cell_input = state if tape is None else state.copy()
            isru(np.matmul(self.cells, cell_input, out=preactivations), out=gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            cell_state -= candidate
            cell_state *= forget_gate
            cell_state += candidate
            np.multiply(output_gate, isru(cell_state, out=scratch), out=hidden)
            if step >= margin:
                forward, backward = self.readout @ hidden
                scores[step - margin] += forward
                scores[~(step - margin)] += backward
            if tape is not None:
                tape.append(
                    (gates.copy(), cell_state.copy(), cell_input, hidden.copy())
                )
        return scores

    def window_scores(
        self,
        char_ids: np.ndarray,
        offsets: np.ndarray,
        text_indices: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield batches of (step, tag, window) scores for the `STRIDE` characters at each (text index, start) pair."""
        padded = np.pad(char_ids, (CONTEXT_CHARS, STRIDE + CONTEXT_CHARS))
        all_windows = np.lib.stride_tricks.sliding_window_view(
            padded, STRIDE + 2 * CONTEXT_CHARS
        )
        steps = np.arange(-CONTEXT_CHARS, STRIDE + CONTEXT_CHARS)[:, None]
        text_lengths = np.diff(offsets)
        for i in range(0, len(text_indices), WINDOWS_PER_BATCH):
            batch_indices = text_indices[i : i + WINDOWS_PER_BATCH]
            batch_starts = starts[i : i + WINDOWS_PER_BATCH]
            in_bounds = (steps >= -batch_starts) & (
                steps < text_lengths[batch_indices] - batch_starts
            )
            yield self.run(
                np.where(
                    in_bounds,
                    all_windows[offsets[batch_indices] + batch_starts].T,
                    SPACE_ID,
                ),
                margin=CONTEXT_CHARS,
            )

    def _doubtful(
        self, char_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and scores of each character that could be in a span on the best path.

        The best path leaves the outside tag only for a segment with a net score gain. The first character incurs the
        transition from outside, and each later one gains at most the score of the best tag and transition. Prefix sums
        therefore give an upper bound on the gain of every segment at once. If there are too many scores to cache, the
        few candidate windows are scored again.
        """
        relative_transitions = (
            self.transitions - self.transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        )
        text_lengths = np.diff(offsets)
        max_incoming = relative_transitions[:, 1:].max(axis=0)[:, None]
        max_exit = relative_transitions[1:, OUTSIDE_TAG].max()
        window_counts = -(-text_lengths // STRIDE)
        text_indices = parent_indices(window_counts)
        starts = STRIDE * concat_ranges(np.zeros_like(window_counts), window_counts)
        continuation_gains, entry_gains = [], []
        cached_scores = (
            list(self.window_scores(char_ids, offsets, text_indices, starts))
            if len(text_indices) <= KEPT_WINDOWS
            else []
        )
        for scores in cached_scores or self.window_scores(
            char_ids, offsets, text_indices, starts
        ):
            for gains, transition in (
                (continuation_gains, max_incoming),
                (entry_gains, relative_transitions[OUTSIDE_TAG, 1:, None]),
            ):
                gains.append(
                    (
                        (scores[:, 1:] + transition).max(axis=1)
                        - scores[:, OUTSIDE_TAG]
                    ).T
                )
        prefix_sums = np.concatenate(
            continuation_gains, axis=None, dtype=float
        ).cumsum()
        gain_bounds = np.maximum.accumulate(prefix_sums[::-1])[::-1]
        gain_bounds -= np.minimum.accumulate(
            prefix_sums - np.concatenate(entry_gains, axis=None)
        )
        is_candidate = (gain_bounds >= -max_exit - ROUNDING_TOLERANCE).reshape(
            -1, STRIDE
        )
        selected_windows = (
            np.arange(len(text_indices))
            if cached_scores
            else np.flatnonzero(is_candidate.any(axis=1))
        )
        text_indices = text_indices[selected_windows]
        starts = starts[selected_windows]
        is_candidate = is_candidate[selected_windows] & (
            np.arange(STRIDE) < (text_lengths[text_indices] - starts)[:, None]
        )
        masks = np.split(
            is_candidate,
            range(WINDOWS_PER_BATCH, len(selected_windows), WINDOWS_PER_BATCH),
        )
        batches = zip(
            cached_scores
            or self.window_scores(char_ids, offsets, text_indices, starts),
            masks,
        )
        candidate_scores = np.vstack(
            [
                np.zeros((0, NUM_TAGS)),
                *(scores.transpose(2, 0, 1)[mask] for scores, mask in batches),
            ]
        )
        window, step = np.nonzero(is_candidate)
        return text_indices[window], starts[window] + step, candidate_scores

    def best_paths(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run batched Viterbi decoding on concatenated segments, assuming the outside tag before and after each."""
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        lengths = lengths[order]
        active_counts = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0))
        ).tolist()
        best_scores = np.full((len(starts), NUM_TAGS), -np.inf)
        best_scores[:, OUTSIDE_TAG] = 0
        backpointers = np.empty(scores.shape, np.uint8)
        tags = np.empty(len(scores), np.int64)
        for step, count in enumerate(active_counts):
            path_scores = best_scores[:count, None, :] + self.transitions.T
            positions = starts[:count] + step
            backpointers[positions], best_scores[:count] = (
                path_scores.argmax(axis=2),
                path_scores.max(axis=2) + scores[positions],
            )
        current_tags = (best_scores + self.transitions[:, OUTSIDE_TAG]).argmax(axis=1)
        for step, count in reversed(list(enumerate(active_counts))):
            positions = starts[:count] + step
            tags[positions] = current_tags[:count]
            current_tags[:count] = backpointers[positions, tags[positions]]
        return tags

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans on each text's Viterbi path."""
        char_ids, offsets = encode_texts(texts)
        spans_by_text = [[] for _ in range(len(texts))]
        if not len(char_ids):
            return spans_by_text
        reuse_freed_memory()
        text_indices, positions, scores = self._doubtful(char_ids, offsets)
        is_segment_start = is_run_start(
            text_indices, positions - np.arange(len(positions))
        )
        tags = self.best_paths(
            scores,
            np.diff(np.flatnonzero(is_segment_start), append=len(is_segment_start)),
        )
        kinds = (tags - 1) // 2
        span_starts = np.flatnonzero(
            is_segment_start | is_run_start(kinds) | (tags % 2 == 1)
        )
        span_columns = (
            text_indices[span_starts],
            kinds[span_starts],
            positions[span_starts],
            np.diff(span_starts, append=len(tags)),
        )
        for text_index, kind, start, length in zip(
            *(column[kinds[span_starts] >= 0].tolist() for column in span_columns)
        ):
            spans_by_text[text_index].append(
                Span(TAGGED_KINDS[kind], start, start + length)
            )
        return spans_by_text
