"""Train the tagger on labelled spans using the CRF likelihood, backpropagation through time, and Adam."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.llm.arrays import flatten_bytes, reuse_freed_memory
from quotelab.llm.columns import or_empty, uniform
from quotelab.llm.examples import sample_bottom_k
from quotelab.llm.pii.tagger import (
    SPACE_ID,
    OUTSIDE_TAG,
    VOCAB_SIZE,
    TAGGED_KINDS,
    NUM_TAGS,
    Tagger,
    isru_derivative,
    isru,
    encode_texts,
)

EXAMPLE_CHARS = 96
EXAMPLES_PER_STEP = 48
HIDDEN_SIZE = 14
EMBEDDING_SIZE = 9
LEARNING_RATE = 0.03
LOCAL_LOSS_WEIGHT = 0.2


def untrained(rng: np.random.Generator, dtype: type = np.float32) -> Tagger:
    """Return a randomly initialised tagger with a positive forget gate bias. It tags every character as outside."""
    cells = rng.normal(0, 0.15, (2, 3 * HIDDEN_SIZE, HIDDEN_SIZE + EMBEDDING_SIZE + 1))
    cells[:, :HIDDEN_SIZE, -1] = 0.75
    embedding = rng.normal(0, 0.5, (EMBEDDING_SIZE, VOCAB_SIZE))
    readout = rng.normal(0, 0.1, (2, NUM_TAGS, HIDDEN_SIZE))
    weights = (
        embedding,
        cells,
        readout,
        3 * np.eye(NUM_TAGS)[OUTSIDE_TAG],
        np.zeros((NUM_TAGS, NUM_TAGS)),
    )
    return Tagger(*(weight.astype(dtype) for weight in weights))


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the tags' negative log-likelihood and its score and transition gradients using forward-backward."""
    scores = scores - scores.max(axis=1, keepdims=True)
    emissions = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    norms = np.empty_like(emissions[:, :1])
    for step in range(len(emissions)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        norms[step] = forward[step].sum(axis=0)
        forward[step] /= norms[step]
    emissions /= norms
    for step in range(len(emissions) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (emissions[step] * backward[step])
    one_hot = (tags[:, None] == np.arange(NUM_TAGS)[:, None]).astype(scores.dtype)
    observed_transitions = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (emissions * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(norms).sum()
        - (scores * one_hot).sum()
        - (transitions * observed_transitions).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot,
        expected_transitions - observed_transitions,
    )


def _local_loss(scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray]:
    """Compute the per-character cross-entropy loss and its gradient.

    Without this term, the model may rely on transitions alone to keep plain text out of spans, and the decoder could
    then prune none of that text.
    """
    scores = scores - scores.max(axis=1, keepdims=True)
    one_hot = tags[:, None] == np.arange(NUM_TAGS)[:, None]
    log_probs = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return -float(log_probs[one_hot].sum()), np.exp(log_probs) - one_hot


def loss_and_gradient(
    tagger: Tagger, windows: np.ndarray, tags: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Compute the loss on (step, window) character IDs and tags, and its gradient for each of the tagger's fields."""
    tape, hidden_size = [], tagger.readout.shape[2]
    scores = tagger.run(windows, tape)
    loss, d_scores, d_transitions = _crf_loss(scores, tagger.transitions, tags)
    local_loss, d_local = _local_loss(scores, tags)
    loss = loss + LOCAL_LOSS_WEIGHT * local_loss
    d_scores = d_scores + LOCAL_LOSS_WEIGHT * d_local
    d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_hidden = tagger.readout.mT @ d_outputs

    gates, cell_states, cell_inputs, hidden = (
        np.stack(step_values) for step_values in zip(*tape)
    )
    forget_gate, output_gate, candidate = np.split(gates, 3, axis=2)
    cell_activations = isru(cell_states, np.empty_like(cell_states))
    prev_cell_states = np.concatenate(
        [np.zeros_like(cell_states[:1]), cell_states[:-1]]
    )
    gate_derivatives = [
        isru_derivative(2 * forget_gate - 1) / 2 * (prev_cell_states - candidate),
        isru_derivative(2 * output_gate - 1) / 2 * cell_activations,
        isru_derivative(candidate) * (1 - forget_gate),
    ]
    d_gates = np.concatenate(gate_derivatives, axis=2)
    d_hidden_d_cell = output_gate * isru_derivative(cell_activations)
    d_cell_inputs = np.zeros(
        (len(cell_inputs) + 1, *cell_inputs.shape[1:]), cell_inputs.dtype
    )
    d_cell_state = np.zeros_like(cell_states[0])
    for step in reversed(range(len(windows))):
        d_output = d_hidden[step] + d_cell_inputs[step + 1, :, :hidden_size]
        d_cell_state += d_output * d_hidden_d_cell[step]
        d_gates[step] *= np.concatenate([d_cell_state, d_output, d_cell_state], axis=1)
        np.matmul(tagger.cells.mT, d_gates[step], out=d_cell_inputs[step])
        d_cell_state *= forget_gate[step]

    d_inputs = (
        d_cell_inputs[:-1, 0, hidden_size:-1] + d_cell_inputs[-2::-1, 1, hidden_size:-1]
    )
    d_embedding = np.stack(
        [
            np.bincount(windows.ravel(), row.ravel(), VOCAB_SIZE)
            for row in d_inputs.swapaxes(0, 1)
        ]
    )
    d_cells = (d_gates @ cell_inputs.mT).sum(axis=0)
    d_readout = (d_outputs @ hidden.mT).sum(axis=0)
    return loss, [
        d_embedding,
        d_cells,
        d_readout,
        d_scores.sum(axis=(0, 2)),
        d_transitions,
    ]


def train(windows: np.ndarray, tags: np.ndarray, steps: int, seed: int) -> Tagger:
    """Train with Adam, learning rate decay and gradients scaled to unit norm. Each row of the arrays is one example."""
    reuse_freed_memory()
    rng = np.random.default_rng(seed)
    tagger = untrained(rng)
    weights = list(vars(tagger).values())
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(windows) else 0):
        batch_indices = rng.integers(len(windows), size=EXAMPLES_PER_STEP)
        _, grads = loss_and_gradient(
            tagger, windows[batch_indices].T, tags[batch_indices].T
        )
        grad_norm = np.sqrt(sum((grad**2).sum() for grad in grads)) + 1e-6
        step_size = (
            LEARNING_RATE
            * min(1, 2.05 - 2 * step / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weight, first_moment, second_moment, grad in zip(
            weights, first_moments, second_moments, grads
        ):
            first_moment += 0.1 * (grad / grad_norm - first_moment)
            second_moment += 0.01 * ((grad / grad_norm) ** 2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return tagger


def _build_training_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split labelled texts into windows, each serialised as its character IDs followed by its tags.

    Windows overlap by half. A span that would still be truncated gets an extra window beginning at its start.
    """
    for batch in batches:
        char_ids, offsets = encode_texts(batch["text"])
        examples = []
        for text, spans in zip(
            np.split(char_ids, offsets[1:-1]), batch["spans"].to_pylist()
        ):
            tags = np.full_like(text, OUTSIDE_TAG)
            stride = EXAMPLE_CHARS // 2
            starts = list(range(0, max(len(text) - stride, min(len(text), 1)), stride))
            for span in spans or []:
                span_tags = tags[span["start"] : span["end"]]
                span_tags[:] = 2 * TAGGED_KINDS.index(span["kind"]) + 2
                span_tags[:1] -= 1
                if (
                    span["start"] // stride * stride + EXAMPLE_CHARS
                    < span["end"]
                    <= len(text)
                ):
                    starts.append(span["start"])
            padded_text = text.tobytes() + bytes([SPACE_ID] * EXAMPLE_CHARS)
            padded_tags = tags.tobytes() + bytes([OUTSIDE_TAG] * EXAMPLE_CHARS)
            window_slices = [slice(start, start + EXAMPLE_CHARS) for start in starts]
            examples += [
                padded_text[window] + padded_tags[window] for window in window_slices
            ]
        yield pa.record_batch({"example": pa.array(examples, pa.binary())})


def fit_tagger(
    labelled_docs: DataFrame,
    max_examples: int = 20_000,
    steps: int = 800,
    seed: int = 0,
) -> Tagger:
    """Train on a DataFrame of `text` and `spans`, where each span has a `kind` and code point offsets `start` and `end`.

    Spark splits the texts into overlapping 96-character windows and samples at most `max_examples` of them by hash, so
    the result is independent of partitioning. Null texts and spans are treated as empty; incomplete spans and unknown
    kinds are ignored. If there is no text, the tagger stays untrained and detects nothing.
    """
    valid_spans = F.filter(
        "spans",
        lambda span: span["kind"].isin(*TAGGED_KINDS)
        & span["start"].between(0, span["end"]),
    )
    cleaned_docs = labelled_docs.select(
        F.make_valid_utf8(or_empty("text")).alias("text"), valid_spans.alias("spans")
    )
    examples = cleaned_docs.mapInArrow(
        _build_training_windows, "example binary"
    ).withColumn("draw", uniform("example"))
    data, _ = flatten_bytes(
        sample_bottom_k(examples, max_examples).toArrow()["example"].combine_chunks()
    )
    return train(*data.reshape(-1, 2, EXAMPLE_CHARS).swapaxes(0, 1), steps, seed)
