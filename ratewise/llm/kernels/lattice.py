"""Forward-backward sums over all segmentations of words into vocabulary pieces."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ratewise.llm.kernels.arrays import (
    SPACE,
    Words,
    to_bytes_and_offsets,
    slice_by_bytes,
    sums,
)

WORD_BYTES_PER_PASS = 512 << 10

# Words are vectorised with one array step per byte. Longer words would run those steps alone, so a plain loop is faster.
LONGEST_IN_STEP = 1000


class Arcs(NamedTuple):
    """Lattice arcs ending at byte offset ``end``, each with its ``share`` of the forward probability at that offset."""

    end: int
    word: np.ndarray
    piece: np.ndarray
    share: np.ndarray


class LongWord:
    """Non-vectorised forward algorithm for a single word, prefixed with a space.

    ``suffixes`` maps every piece suffix to ``(piece ID, log weight)`` if it is a complete piece, otherwise to None.
    """

    def __init__(self, word: str, suffixes: dict[bytes, tuple[int, float] | None]):
        self.data = f" {word}".encode()
        self.endings = suffixes
        self.alpha = [0.0]
        for end in range(1, len(self.data) + 1):
            scores = [score for _, _, score in self._arcs(end)]
            max_score = max(scores)
            self.alpha.append(
                max_score
                + math.log(sum(math.exp(score - max_score) for score in scores))
            )

    def _arcs(self, end: int) -> Iterator[tuple[int, int, float]]:
        for start in reversed(range(end)):
            if (suffix := self.data[start:end]) not in self.endings:
                return
            if piece := self.endings[suffix]:
                yield start, piece[0], self.alpha[start] + piece[1]

    def add_expected(self, expected: np.ndarray, count: int) -> None:
        state_counts = [0.0] * len(self.data) + [count]
        for end in range(len(self.data), 0, -1):
            for start, piece, score in self._arcs(end):
                arc_count = state_counts[end] * math.exp(score - self.alpha[end])
                state_counts[start] += arc_count
                expected[piece] += arc_count


class Lattice:
    """A byte-level trie of ``pieces``. Every single byte must be a piece, so that every word has a segmentation."""

    def __init__(self, pieces: Sequence[bytes]):
        edges, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self.edges = pd.Index(list(edges))
        self.piece_at = np.full(len(edges) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))
        self.piece_bytes = np.array([len(piece) for piece in pieces])
        self.pieces = pieces

    def _forward(
        self, words: pa.Array, log_weights: np.ndarray, alpha: np.ndarray
    ) -> Iterator[Arcs]:
        """Run the forward algorithm in log space, one byte at a time, writing each word's log marginal to ``alpha``.

        Each word is prefixed with a space. Partial matches are tracked as trie traversals, one starting at each byte.
        """
        data, offsets = to_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        active = np.arange(len(words))
        word = active[:0]
        node = active[:0]
        start_alpha = alpha[:0]
        total = np.zeros(len(words))
        for pos in range(lengths.max(initial=-1) + 1):
            active = active[lengths[active] >= pos]
            can_extend = (lengths[word] >= pos) & (node > 0)
            word = np.concatenate([word[can_extend], active])
            start_alpha = np.concatenate([start_alpha[can_extend], alpha[active]])
            byte = data[offsets[word] + pos - 1] if pos else SPACE
            node = (
                self.edges.get_indexer(
                    np.concatenate([node[can_extend], np.zeros_like(active)]) * 256
                    + byte
                )
                + 1
            )

            matches = np.flatnonzero(self.piece_at[node] >= 0)
            matched_word = word[matches]
            piece = self.piece_at[node[matches]]
            score = start_alpha[matches] + log_weights[piece]
            alpha[active], total[active] = -np.inf, 0
            np.maximum.at(alpha, matched_word, score)
            scaled_prob = np.exp(score - alpha[matched_word])
            np.add.at(total, matched_word, scaled_prob)
            alpha[active] += np.log(total[active])
            yield Arcs(pos + 1, matched_word, piece, scaled_prob / total[matched_word])

    def _lots(self, words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return size-bounded batches of short-word indices for vectorised processing, and the long-word indices."""
        is_long = pc.binary_length(words).to_numpy() > LONGEST_IN_STEP
        short_idx = np.flatnonzero(~is_long)
        return [
            short_idx[chunk]
            for chunk in slice_by_bytes(words.take(short_idx), WORD_BYTES_PER_PASS)
        ], np.flatnonzero(is_long)

    def _long_words(
        self, words: pa.Array, log_weights: np.ndarray
    ) -> Iterator[LongWord]:
        if len(words):
            suffixes = dict.fromkeys(
                piece[start:] for piece in self.pieces for start in range(len(piece))
            )
            suffixes |= zip(self.pieces, enumerate(log_weights.tolist()))
            yield from (LongWord(word, suffixes) for word in words.to_pylist())

    def log_marginals(self, words: pa.Array, log_weights: np.ndarray) -> np.ndarray:
        marginals, (batches, long_idx) = np.zeros(len(words)), self._lots(words)
        for batch_idx in batches:
            alpha = np.zeros(len(batch_idx))
            for _ in self._forward(words.take(batch_idx), log_weights, alpha):
                pass
            marginals[batch_idx] = alpha
        marginals[long_idx] = [
            word.alpha[-1]
            for word in self._long_words(words.take(long_idx), log_weights)
        ]
        return marginals

    def text_log_marginals(self, texts: pa.Array, log_weights: np.ndarray) -> pa.Array:
        """Return each text's log marginal as the sum over its words, since pieces never cross word boundaries."""
        words = Words.split(texts)
        return pa.array(
            sums(
                self.log_marginals(words.distinct, log_weights)[words.indices],
                words.offsets,
            )
        )

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece by propagating word counts backward through the lattice."""
        expected, (batches, long_idx) = np.zeros(len(log_weights)), self._lots(words)
        for word, count in zip(
            self._long_words(words.take(long_idx), log_weights),
            counts[long_idx].tolist(),
        ):
            word.add_expected(expected, count)
        for batch_idx in batches:
            offsets = to_bytes_and_offsets(words.take(batch_idx))[1]
            state_offsets = offsets + 2 * np.arange(len(offsets))
            state_counts = np.zeros(state_offsets[-1])
            state_counts[state_offsets[1:] - 1] = counts[batch_idx]
            for arcs in reversed(
                list(
                    self._forward(
                        words.take(batch_idx), log_weights, np.zeros(len(batch_idx))
                    )
                )
            ):
                state = state_offsets[arcs.word] + arcs.end
                arc_counts = state_counts[state] * arcs.share
                state_counts[state - self.piece_bytes[arcs.piece]] += arc_counts
                np.add.at(expected, arcs.piece, arc_counts)
        return expected

    def count_pieces(
        self, word_counts: Iterator[pa.RecordBatch], log_weights: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate a partition of ``(word, n)`` rows into expected ``(piece, n)`` counts."""
        expected = np.zeros(len(log_weights))
        for batch in word_counts:
            expected += self.expected_counts(
                batch["word"], batch["n"].to_numpy(), log_weights
            )
        piece_ids = np.flatnonzero(expected)
        yield pa.record_batch({"piece": piece_ids, "n": expected[piece_ids]})
