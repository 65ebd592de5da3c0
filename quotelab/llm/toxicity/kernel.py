"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002), summed over words to compare sentences.

A word's features are its subsequences of `ORDER` characters, including start and end markers. Each skipped character
multiplies a subsequence's weight by `DECAY`, so `idixot` stays close to `idiot`. The kernel is the cosine similarity of
two words' features raised to `DEGREE`, which keeps the many weak matches in a long sentence from accumulating.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelab.llm.arrays import (
    flatten_bytes,
    flatten_words,
    lengths_to_offsets,
    is_run_start,
    parent_indices,
    iter_chunks,
    concat_ranges,
)

ORDER = 4
MAX_GAPS = 2
DECAY = 0.7
DEGREE = 3

SENTENCE_END_PATTERN = r"[.!?。！？]$"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
WORD_BYTES_PER_BATCH = 2**13
WORDS_PER_BATCH = 1024
STARTS_AT_ONCE = 2**16

# Character offsets of each subsequence pattern, relative to its first character.
SUBSEQUENCE_OFFSETS = [
    (0, *rest) for rest in itertools.combinations(range(1, ORDER + MAX_GAPS), ORDER - 1)
]


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_new_key = is_run_start(keys)
    return keys[is_new_key], np.bincount(np.cumsum(is_new_key) - 1, weights)


def extract_subsequence_features(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse features as arrays of word indices, integer-encoded subsequences and weights.

    Each character is encoded in one byte. Non-ASCII characters share 128 values, enough to distinguish the letters
    within an alphabet.
    """
    delimited = pc.binary_join_element_wise("^", words, "$", "")
    code_points = np.frombuffer(
        flatten_bytes(delimited)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    codes = np.where(code_points < 128, code_points, code_points & 127 | 128).astype(
        np.int64
    )
    lengths = pc.utf8_length(delimited).to_numpy()
    word_ids = parent_indices(lengths)
    remaining_chars = lengths_to_offsets(lengths)[1:][word_ids] - np.arange(
        len(word_ids)
    )
    codes = np.pad(codes, (0, ORDER + MAX_GAPS))
    partial_sums = []
    for chunk_start in range(0, max(len(word_ids), 1), STARTS_AT_ONCE):
        starts = slice(chunk_start, min(chunk_start + STARTS_AT_ONCE, len(word_ids)))
        packed_keys = []
        for pattern in SUBSEQUENCE_OFFSETS:
            keys = word_ids[starts]
            for offset in pattern:
                keys = keys << 8 | codes[offset:][starts]
            packed_keys.append(
                keys[remaining_chars[starts] > pattern[-1]] << 4
                | pattern[-1] + 1 - ORDER
            )
        keys = np.sort(np.concatenate(packed_keys))
        partial_sums.append(
            _sum_by_key(keys >> 4, (DECAY ** np.arange(MAX_GAPS + 1))[keys & 15])
        )
    keys, weights = map(np.concatenate, zip(*partial_sums))
    if len(partial_sums) > 1:
        keys, weights = _sum_by_key(np.sort(keys), weights[np.argsort(keys)])
    word_ids = keys >> 8 * ORDER
    norms = np.sqrt(np.bincount(word_ids, weights * weights))
    return (
        word_ids,
        (keys & 256**ORDER - 1).astype(np.uint32),
        weights / norms[word_ids],
    )


@dataclass(frozen=True)
class Landmarks:
    """Reference words for the kernel, with an inverted index from each subsequence to the landmarks containing it."""

    words: list[str]
    features: pa.Array
    offsets: np.ndarray
    holders: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> "Landmarks":
        landmark_ids, features, weights = extract_subsequence_features(
            pa.array(words, pa.string())
        )
        order, (features, counts) = np.argsort(
            features, kind="stable"
        ), np.unique_counts(features)
        return cls(
            words,
            pa.array(features),
            lengths_to_offsets(counts),
            landmark_ids[order],
            weights[order],
        )

    def kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between `words` and the landmarks in blocks of rows."""
        num_landmarks = len(self.words)
        posting_sizes = np.diff(self.offsets)
        yield np.zeros((0, num_landmarks))
        for chunk in iter_chunks(words, WORD_BYTES_PER_BATCH, WORDS_PER_BATCH):
            word_ids, features, weights = extract_subsequence_features(words[chunk])
            feature_ids = pc.index_in(features, self.features).fill_null(-1).to_numpy()
            matched = np.flatnonzero(feature_ids >= 0)
            counts = posting_sizes[feature_ids[matched]]
            num_rows = chunk.stop - chunk.start
            entries = matched.repeat(counts)
            postings = concat_ranges(self.offsets[feature_ids[matched]], counts)
            flat_indices = word_ids[entries] * num_landmarks + self.holders[postings]
            products = weights[entries] * self.weights[postings]
            cosines = np.bincount(
                flat_indices, products, num_rows * num_landmarks
            ).reshape(num_rows, num_landmarks)
            yield functools.reduce(np.multiply, [cosines] * DEGREE)

    def kernel(self, words: pa.Array) -> np.ndarray:
        return np.concatenate(list(self.kernel_blocks(words)))


@dataclass(frozen=True)
class Sentences:
    """Sentences as sets of words: `sentence[i]` contains `vocabulary[word[i]]` and belongs to `text[sentence[i]]`."""

    vocabulary: pa.Array
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences of lowercase words without punctuation, merging runs of single letters into words.

        A sentence ends at a line break, or with a word that ends in a full stop, exclamation mark or question mark.
        """
        tokens, offsets = flatten_words(pc.replace_substring(texts, "\n", " . "))
        encoded = tokens.dictionary_encode()
        terms = encoded.dictionary.cast(pa.string())
        term_ids = encoded.indices.to_numpy()
        text_ids = parent_indices(np.diff(offsets))
        is_sentence_end = pc.match_substring_regex(
            terms, SENTENCE_END_PATTERN
        ).to_numpy(zero_copy_only=False)[term_ids]
        terms = pc.replace_substring_regex(
            pc.utf8_lower(terms), NON_ALPHANUMERIC_PATTERN, ""
        )
        lengths = pc.utf8_length(terms).to_numpy()[term_ids]

        is_continuation = (lengths == 1) & ~is_run_start(lengths, text_ids)
        letter_indices = np.flatnonzero(is_continuation | np.roll(is_continuation, -1))
        run_starts = np.flatnonzero(~is_continuation[letter_indices])
        merged_words = pc.binary_join(
            pa.ListArray.from_arrays(
                np.r_[run_starts, len(letter_indices)],
                terms.take(term_ids[letter_indices]),
            ),
            "",
        )
        term_ids = term_ids.copy()
        term_ids[letter_indices[run_starts]] = len(terms) + np.arange(len(run_starts))
        vocabulary = pa.concat_arrays([terms, merged_words]).dictionary_encode()

        is_word = (lengths > 0) & ~is_continuation
        is_sentence_start = is_run_start(
            (np.cumsum(is_sentence_end) - is_sentence_end)[is_word], text_ids[is_word]
        )
        pairs = np.sort(
            np.cumsum(is_sentence_start) - 1 << 32
            | vocabulary.indices.to_numpy()[term_ids[is_word]]
        )
        pairs = pairs[is_run_start(pairs)]
        return cls(
            vocabulary.dictionary,
            pairs & 2**32 - 1,
            pairs >> 32,
            text_ids[is_word][is_sentence_start],
        )

    def words_of(self, sentence_ids: np.ndarray) -> pa.Array:
        """Return the list of distinct words in each given sentence."""
        sizes = np.bincount(self.sentence)
        word_ids = self.word[
            concat_ranges(lengths_to_offsets(sizes)[sentence_ids], sizes[sentence_ids])
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes[sentence_ids]), self.vocabulary.take(word_ids)
        )
