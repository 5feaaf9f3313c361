"""Split benchmark items into passages and select the q-grams used to index them.

By the q-gram lemma, an edit only changes the q-grams that overlap it. If a passage occurs with at most k
edits, each overlapping at most m q-grams, then all but k * m of its q-grams occur unchanged, on at most
k + 1 adjacent diagonals. This holds for any subset of q-grams: dropping one from the index lowers the hit
threshold by one without losing matches. The few most frequent q-grams cause most of the false positives.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ratewise.llm.kernels.arrays import Folded, lengths_to_offsets, concat_ranges

HASH_MULTIPLIER = np.uint32(0x9E3779B1)
PASSAGES_PER_BATCH = 1 << 15

# Q-grams that occur less often than this in the items are too cheap to justify lowering the hit threshold.
FREQUENT_GRAM_THRESHOLD = 4


@dataclass(frozen=True)
class LeakRule:
    """Defines a leak: a passage of a benchmark item that occurs with at most ``error_percent`` percent edits.

    Passages are ``passage_chars`` characters long, start every ``stride`` characters and cover the whole item.
    A shorter item is a single passage. Items under ``exact_below`` characters would give too many false positives,
    so they must match exactly and on word boundaries. Case, punctuation and spacing are ignored.

    The remaining settings only affect performance, never results. One ``q``-gram is indexed every ``gram_step``
    characters. Each passage's most frequent q-grams are dropped while its hit threshold stays at least ``least_hits``.
    """

    passage_chars: int = 50
    stride: int = 5
    error_percent: int = 8
    exact_below: int = 25
    q: int = 8
    gram_step: int = 2
    least_hits: int = 3

    def __post_init__(self):
        lengths = np.arange(self.exact_below, self.passage_chars + 1)
        hit_thresholds = (lengths + 1 - self.q) // self.gram_step - self.spoilt(lengths)
        if (
            not 1 <= self.stride <= self.passage_chars
            or not len(hit_thresholds)
            or min(*hit_thresholds, self.least_hits) < 1
        ):
            raise ValueError(
                "Passages must overlap, and each must keep a q-gram after its edits; lower q."
            )

    def max_edits(self, length):
        return length * self.error_percent // 100

    def spoilt(self, length):
        """Return the maximum number of indexed q-grams that the allowed edits can change in a passage."""
        return self.max_edits(length) * math.ceil(self.q / self.gram_step)

    @property
    def slack(self) -> int:
        """Overlap between bands, in diagonals, so that any alignment within the edit budget fits in one band."""
        return self.max_edits(self.passage_chars)

    @property
    def band_step(self) -> int:
        return max(3 * self.slack, 1)

    @property
    def band_width(self) -> int:
        return self.band_step + self.slack


def build_alphabet_table(alphabet: np.ndarray) -> np.ndarray:
    """Map each code point to its 1-based index in the alphabet, or 0 if absent. Most alphabets fit in a byte."""
    table = np.zeros(sys.maxunicode + 1, np.min_scalar_type(len(alphabet)))
    table[alphabet] = np.arange(len(alphabet)) + 1
    return table


def extend_hashes(hashes: np.ndarray, letters: np.ndarray) -> None:
    hashes += letters
    hashes *= HASH_MULTIPLIER


def gram_hashes(letters: np.ndarray, q: int) -> np.ndarray:
    """Hash the ``q`` letters starting at each position, using fewer at the end of the array."""
    hashes = np.zeros(len(letters), np.uint32)
    letters = letters.astype(np.uint32)
    for shift in range(min(q, len(letters))):
        extend_hashes(hashes[: len(letters) - shift], letters[shift:])
    return hashes


def cut_items(
    batches: Iterator[pa.RecordBatch], rule: LeakRule, piece_chars: int
) -> Iterator[pa.RecordBatch]:
    """Normalize ``(item_id, text)`` rows and split long texts into overlapping chunks that yield the same passages."""
    step = max(piece_chars // rule.stride, 1) * rule.stride
    for batch in batches:
        row_indices, chunks = [], []
        for row in range(len(batch)):
            normalized = Folded.pieces(batch["text"][row : row + 1])
            text = "".join(
                chunk.codes.tobytes().decode("utf-32-le") for chunk, _ in normalized
            ).rstrip()
            starts = range(0, max(len(text) - rule.passage_chars, bool(text)), step)
            chunks += [
                text[start : start + step + rule.passage_chars] for start in starts
            ]
            row_indices += [row] * len(starts)
        if row_indices:
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(row_indices), "text": chunks}
            )


def _count_in_windows(
    flags: np.ndarray, start: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Count the set flags in each window of length ``n`` beginning at ``start``."""
    prefix_sums = lengths_to_offsets(flags)
    return prefix_sums[start + np.maximum(n, 0)] - prefix_sums[start]


def _select_indexed_grams(
    hashes: np.ndarray, start: np.ndarray, length: np.ndarray, rule: LeakRule
) -> np.ndarray:
    """Return a mask of the q-gram positions to index. A q-gram is dropped only if every passage containing it allows it."""
    n_grams = length - rule.q + 1
    gram_offsets = np.arange(rule.passage_chars - rule.q + 1)
    n_started, n_ended = (
        np.cumsum(np.bincount(pos, minlength=len(hashes) + 1))[:-1]
        for pos in (start, start + n_grams)
    )
    eligible = (n_started > n_ended) & (np.arange(len(hashes)) % rule.gram_step == 0)
    _, gram_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    frequency = np.pad(counts[gram_ids] * eligible, (0, len(gram_offsets))).astype(
        np.int32
    )
    hit_threshold = _count_in_windows(eligible, start, n_grams) - rule.spoilt(length)
    n_droppable = np.maximum(hit_threshold - rule.least_hits, 0)
    cutoff = np.zeros(len(start), np.int32)
    for batch_start in range(0, len(start), PASSAGES_PER_BATCH):
        batch = slice(batch_start, batch_start + PASSAGES_PER_BATCH)
        sorted_freqs = np.sort(
            sliding_window_view(frequency, len(gram_offsets))[start[batch]]
            * (gram_offsets < n_grams[batch, None])
        )
        cutoff[batch] = sorted_freqs[
            np.arange(len(sorted_freqs)), -1 - n_droppable[batch]
        ]
    is_dropped = frequency >= FREQUENT_GRAM_THRESHOLD
    for offset in gram_offsets:
        is_dropped[start + offset] &= (frequency[start + offset] > cutoff) | (
            offset >= n_grams
        )
    return eligible & ~is_dropped[: len(hashes)]


def index_items(items: pa.Table, rule: LeakRule) -> dict:
    """Build the ``PassageIndex`` fields for chunks from ``cut_items``. Duplicate passages are indexed once."""
    text = "".join(items["text"].to_pylist())
    item_length = pc.utf8_length(items["text"]).to_numpy()
    last_start = np.maximum(item_length - rule.passage_chars, 0)
    n_passages = 1 + (last_start + rule.stride - 1) // rule.stride
    item_idx = np.repeat(np.arange(len(items)), n_passages)
    offset_in_item = np.minimum(
        concat_ranges(0 * n_passages, n_passages) * rule.stride, last_start[item_idx]
    )
    start, length = (
        lengths_to_offsets(item_length)[item_idx] + offset_in_item,
        (item_length - last_start)[item_idx],
    )
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    id_by_text = {}

    passage_texts = (
        text[pos : pos + n] for pos, n in zip(start.tolist(), length.tolist())
    )
    passage_ids = np.fromiter(
        (id_by_text.setdefault(passage, len(id_by_text)) for passage in passage_texts),
        np.int64,
        len(start),
    )
    encoded_ids = (
        items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    pair_passages, pair_items = np.divmod(
        np.unique(passage_ids * len(items) + encoded_ids.indices.to_numpy()[item_idx]),
        len(items),
    )
    first_indices = np.unique(passage_ids, return_index=True)[1]
    start, length = start[first_indices], length[first_indices]

    alphabet = np.flatnonzero(np.bincount(code_points))
    letters = build_alphabet_table(alphabet)[code_points]
    allows_edits = length >= rule.exact_below
    hashes = gram_hashes(letters, rule.q)
    is_indexed = _select_indexed_grams(
        hashes, start[allows_edits], length[allows_edits], rule
    )
    hit_threshold = _count_in_windows(
        is_indexed, start, length - rule.q + 1
    ) - rule.spoilt(length)
    return {
        "alphabet": alphabet,
        "letters": letters,
        "start": start.astype(np.int32),
        "length": length.astype(np.int32),
        "needed": hit_threshold.clip(1).astype(np.int32),
        "positions": np.flatnonzero(is_indexed)[np.argsort(hashes[is_indexed])].astype(
            np.int32
        ),
        "item_ids": encoded_ids.dictionary,
        "holders": pair_items.astype(np.int32),
        "holder_offsets": lengths_to_offsets(np.bincount(pair_passages)),
    }
