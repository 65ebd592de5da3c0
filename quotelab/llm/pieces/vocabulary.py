"""SentencePiece vocabulary: the pieces as bytes, their log probabilities, and a trie for matching them."""

import itertools
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from quotelab.llm.arrays import binary_array, flatten_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Arrays indexed by piece id, and a trie in which `transitions[n]` (256 x state + byte) leads to state `n + 1`.

    `adjacent[256 x a + b]` is true if any piece contains byte `a` immediately followed by byte `b`.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    is_character: np.ndarray
    byte_pieces: np.ndarray
    transitions: np.ndarray
    piece_of_state: np.ndarray
    adjacent: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a SentencePiece model file, by default `$TOKENIZER_DIR/piece_bpe_32k.model`.

        The model must be lossless: it must use byte fallback, prepend a space, and apply no other normalisation.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = " A  ﬁ\n"
        if not all(map(model.is_byte, byte_pieces)) or model.normalize(
            probe
        ) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(f"{path} has no byte fallback or normalises its input")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        texts = [
            (
                ""
                if any(check(piece) for check in special_checks)
                else model.id_to_piece(piece).replace(SPACE_MARK, " ")
            )
            for piece in range(len(model))
        ]
        return cls.of(
            texts,
            _log_probs(
                np.array([model.get_score(piece) for piece in range(len(model))])
            ),
            byte_pieces,
        )

    @classmethod
    def of(
        cls, texts: list[str], log_probs: np.ndarray, byte_pieces: list[int]
    ) -> "Vocabulary":
        """Build a vocabulary from each piece's text, which is empty for control and byte pieces."""
        surfaces = [text.encode() for text in texts]
        transitions = {}
        piece_by_state = {}
        adjacent = np.zeros(256 * 256, bool)
        for piece, surface in enumerate(surfaces):
            state = 0
            for byte in surface:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            piece_by_state[state] = piece if state else -1
        adjacent[
            [
                256 * a + b
                for surface in surfaces
                for a, b in itertools.pairwise(surface)
            ]
        ] = True
        for byte, piece in enumerate(byte_pieces):
            surfaces[piece] = bytes([byte])
        return cls(
            surfaces=pa.array(surfaces, pa.binary()),
            log_probs=log_probs,
            is_character=np.array([len(text) == 1 for text in texts]),
            byte_pieces=np.array(byte_pieces, np.int32),
            transitions=np.array(list(transitions), np.int32),
            piece_of_state=np.array(
                [
                    piece_by_state.get(state, -1)
                    for state in range(len(transitions) + 1)
                ],
                np.int32,
            ),
            adjacent=adjacent,
        )

    @property
    def widths(self) -> np.ndarray:
        return pc.binary_length(self.surfaces).to_numpy()

    def trie(self) -> np.ndarray:
        """Build the dense transition table that maps 256 x state + byte to the next state, or 0 if there is none.

        The table is mostly zeros, so each task builds it locally.
        """
        table = np.zeros(256 * len(self.piece_of_state), np.int32)
        table[self.transitions] = np.arange(1, len(self.piece_of_state))
        return table

    def spell(self, pieces: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of piece ids to bytes."""
        data, byte_offsets = flatten_bytes(self.surfaces.take(pieces))
        return binary_array(data, byte_offsets[offsets])


def _log_probs(scores: np.ndarray) -> np.ndarray:
    """Return log probabilities: unigram scores unchanged, or BPE scores (negated ranks) converted by Zipf's law."""
    if (scores != scores.round()).any():
        return scores
    weights = 1 / (1 + np.minimum(-scores, len(scores)))
    weights[scores == 0] = weights.min()
    return np.log(weights / weights.sum())
