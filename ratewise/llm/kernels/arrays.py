"""Helpers for texts stored as a flat array plus offsets: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

import codecs
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Texts longer than this are normalized and processed in chunks.
PIECE_BYTES = 1 << 20


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.bincount(
        offsets_to_parent_indices(offsets), values, len(offsets) - 1
    ).astype(np.float64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    values = values.view(np.uint64)
    values = (values ^ (values >> 32)) * HASH_MULTIPLIER
    return (values ^ (values >> 29)) * HASH_MULTIPLIER


def make_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array holding the bytes of each item."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts of about ``target_bytes``, so working memory does not grow with the batch size."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def make_batched_kernel(
    kernel: Callable[[pa.Array], pa.Array], target_bytes: int
) -> Callable[[pa.Array], pa.Array]:
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[batch_slice])
                for batch_slice in slice_by_bytes(texts, target_bytes)
            ]
        )

    return apply


def dispatch_by_length(
    texts: pa.Array,
    short_kernel: Callable[[pa.Array], pa.Array],
    long_kernel: Callable[[pa.Array], pa.Array],
):
    """Apply ``short_kernel`` to runs of texts up to ``PIECE_BYTES`` long, and ``long_kernel`` to each longer text."""
    is_long = pc.binary_length(texts).to_numpy() > PIECE_BYTES
    if not is_long.any():
        return short_kernel(texts)
    runs = pairwise(run_offsets(is_long, np.cumsum(is_long)).tolist())
    return pa.concat_arrays(
        [
            (long_kernel if is_long[start] else short_kernel)(texts[start:stop])
            for start, stop in runs
        ]
    )


def slice_by_total_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of items whose sizes sum to at most ``limit``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, as ``indices`` into the ``distinct`` words."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, words: pa.ListArray) -> "Words":
        encoded = words.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(words.value_lengths().to_numpy()),
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        has_words = pc.binary_length(trimmed).to_numpy() > 0
        words = cls.of_lists(pc.ascii_split_whitespace(trimmed.filter(has_words)))
        return words._replace(offsets=words.offsets[lengths_to_offsets(has_words)])


def _normalize_code_point(code_point: int) -> int:
    return ord(chr(code_point).casefold()[0]) if chr(code_point).isalnum() else SPACE


NORMALIZED_ASCII = np.array(
    [_normalize_code_point(code_point) for code_point in range(128)]
)


class Folded(NamedTuple):
    """Texts normalized to case-folded letters and digits, with one space after each alphanumeric run.

    ``origins`` holds the position of each code point in its original text.
    """

    codes: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Folded":
        raw_codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        lookup_table = np.full(max(raw_codes.max(initial=0) + 1, 128), SPACE, np.uint32)
        lookup_table[:128] = NORMALIZED_ASCII
        for code_point in np.unique(raw_codes[raw_codes >= 128]).tolist():
            lookup_table[code_point] = _normalize_code_point(code_point)
        codes = lookup_table[raw_codes]
        keep_mask = codes != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        positions = np.flatnonzero(keep_mask)
        starts = lengths_to_offsets([len(text) + 1 for text in texts])
        offsets = np.searchsorted(positions, starts)
        return cls(
            codes[positions],
            positions - np.repeat(starts[:-1], np.diff(offsets)),
            offsets,
        )

    @classmethod
    def _single(cls, codes: np.ndarray, origins: np.ndarray) -> "Folded":
        return cls(codes, origins, np.array([0, len(codes)]))

    @classmethod
    def pieces(cls, text: pa.Array) -> Iterator[tuple["Folded", bool]]:
        """Normalize a single text in chunks, yielding ``(chunk, is_last)``; the chunks concatenate to the full result."""
        data = to_bytes_and_offsets(text)[0]
        decoder = codecs.getincrementaldecoder("utf-8")()
        previous_char, char_offset = " ", 0
        for start in range(0, len(data), PIECE_BYTES):
            # Prepend the previous code point, which determines whether the chunk starts with the space after a word.
            raw_text = previous_char + decoder.decode(
                data[start : start + PIECE_BYTES].tobytes()
            )
            (codes, origins, _), is_last = cls.of(
                [raw_text]
            ), start + PIECE_BYTES >= len(data)
            in_chunk = (origins > 0) & (origins < len(raw_text) + is_last)
            yield cls._single(
                codes[in_chunk], origins[in_chunk] + char_offset - 1
            ), is_last
            previous_char = raw_text[-1]
            char_offset = char_offset + len(raw_text) - 1

    def continued(self, kept: slice, piece: "Folded") -> "Folded":
        """Concatenate the ``kept`` slice of this single text with its next chunk, ``piece``."""
        return self._single(
            np.append(self.codes[kept], piece.codes),
            np.append(self.origins[kept], piece.origins),
        )
