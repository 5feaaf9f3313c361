"""Approximate passage search: filter by q-gram counts in overlapping diagonal bands, then verify by banded alignment.

Hash collisions only add hits, so the filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewise.llm.kernels.arrays import (
    SPACE,
    Folded,
    dispatch_by_length,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    make_struct_array,
)
from ratewise.llm.kernels.passages import (
    LeakRule,
    extend_hashes,
    gram_hashes,
    build_alphabet_table,
)

HITS_AT_ONCE = 1 << 16
REGIONS_AT_ONCE = 1 << 13

# A hit is packed into one integer: its position in the items in this many low bits, and its band in the high bits.
POSITION_BITS = 32

# Code point ranges of scripts without spaces between words: Thai to Myanmar, Khmer, and Chinese and Japanese.
UNSPACED_SCRIPT_BOUNDS = (
    0x0E00,
    0x10A0,
    0x1780,
    0x1800,
    0x2E80,
    0xA000,
    0xF900,
    0xFB00,
    0xFF66,
    0xFFA0,
    0x20000,
    0x40000,
)

# Match arrays have one column per match and these rows: text, passage or item, start, end, edits.
NO_MATCHES = np.empty((5, 0), np.int64)


class _HashPrefixIndex:
    """Index for looking up entries in a sorted array of hashes by their leading bits."""

    def __init__(self, hashes: np.ndarray):
        self.shift = 32 - min(len(hashes).bit_length() + 6, 23)
        bucket_gaps = np.diff(
            hashes >> self.shift, prepend=-1, append=1 << 32 - self.shift
        )
        self.offsets = np.repeat(
            np.arange(len(hashes) + 1, dtype=np.int32), bucket_gaps
        )
        self.is_used = self.offsets[1:] > self.offsets[:-1]

    def hits(
        self, hashes: np.ndarray, mask=True, overlap: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(position in hashes, entry)`` pairs where ``mask`` is set, each extended by ``overlap`` positions."""
        positions = np.flatnonzero(
            self.is_used.take(hashes >> self.shift) & mask
        ).astype(np.int32)
        buckets = hashes[positions] >> self.shift
        bucket_starts = self.offsets.take(buckets)
        counts = self.offsets.take(buckets + 1) - bucket_starts
        for start, stop in _lots(counts):
            batch = slice(
                start,
                np.searchsorted(positions, positions[stop - 1] + overlap, "right"),
            )
            yield np.repeat(positions[batch], counts[batch]), concat_ranges(
                bucket_starts[batch], counts[batch]
            )


def _lots(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise(run_offsets(lengths_to_offsets(counts)[:-1] // HITS_AT_ONCE))


def _gather_windows(letters: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Return one column of ``n`` letters per start. Reading each window as a single value is several times faster."""
    windows = np.ndarray(
        len(letters) - n + 1,
        f"V{n * letters.itemsize}",
        letters,
        strides=letters.strides,
    )
    return windows[starts].view(letters.dtype).reshape(-1, n).T.copy()


def _rebatch_regions(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup the input columns into batches of at most ``REGIONS_AT_ONCE``."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else np.concatenate([pending, batch], axis=1)
        while pending.shape[1] > REGIONS_AT_ONCE:
            full_batch, pending = np.hsplit(pending, [REGIONS_AT_ONCE])
            yield full_batch
    if pending is not None:
        yield pending


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Sort matches and merge those that overlap or are adjacent for the same text and item."""
    text_idx, item, start, end, edits = matches[
        :, np.lexsort([matches[2], matches[0] << 32 | matches[1]])
    ]
    group_shift = offsets_to_parent_indices(run_offsets(text_idx, item)) << 32
    first_indices = np.flatnonzero(
        start + group_shift
        > np.append(-1, np.maximum.accumulate(end + group_shift))[:-1]
    )
    aggregates = np.maximum.reduceat(end, first_indices), np.minimum.reduceat(
        edits, first_indices
    )
    return np.stack(
        [
            text_idx[first_indices],
            item[first_indices],
            start[first_indices],
            *aggregates,
        ]
    )


def _drop_dominated_matches(matches: np.ndarray, slack: int) -> np.ndarray:
    """Keep the longest minimum-edit match per passage and end, unless one with fewer edits ends within ``slack``."""
    _, passage, start, end, edits = matches
    order = np.lexsort([edits << 32 | start, passage << 32 | end])
    order = order[run_offsets(passage[order], end[order])[:-1]]
    end_key = (passage << 32 | end)[order]
    edits = edits[order]
    is_best = np.ones(len(order), bool)
    for lag in range(1, slack + 1):
        edit_diff = (edits[lag:] - edits[:-lag]) * (
            end_key[lag:] - end_key[:-lag] <= slack
        )
        is_best[lag:] &= edit_diff <= 0
        is_best[:-lag] &= edit_diff >= 0
    return matches[:, order[is_best]]


def _to_leaks_array(matches: np.ndarray, item_ids: pa.Array, n_texts: int) -> pa.Array:
    text_idx, item, start, end, edits = _merge_overlapping_matches(matches)
    offsets = np.searchsorted(text_idx, np.arange(n_texts + 1)).astype(np.int32)
    leaks = make_struct_array(
        item_id=item_ids.take(item), start=start, end=end, edits=edits
    )
    return pa.ListArray.from_arrays(
        offsets, leaks, mask=pa.array(np.diff(offsets) == 0)
    )


def merge_leaks(found: pa.Array) -> pa.Array:
    """Merge the leaks that several indexes found in each text, giving the same result as a single index."""
    item_id, *match_fields = found.flatten().flatten()
    encoded_ids = item_id.dictionary_encode(null_encoding="encode")
    return _to_leaks_array(
        np.stack([pc.list_parent_indices(found), encoded_ids.indices, *match_fields]),
        encoded_ids.dictionary,
        len(found),
    )


@dataclass
class PassageIndex:
    """A q-gram index over the distinct passages of a set of items.

    ``needed`` is each passage's hit threshold, and ``holders`` lists the items that contain it.
    ``positions`` holds the offsets of the indexed q-grams in ``letters``, sorted by hash.
    """

    rule: LeakRule
    alphabet: np.ndarray
    letters: np.ndarray
    start: np.ndarray
    length: np.ndarray
    needed: np.ndarray
    positions: np.ndarray
    item_ids: pa.Array
    holders: np.ndarray
    holder_offsets: np.ndarray

    def __post_init__(self):
        rule = self.rule
        self.reach, self.letter_of = (
            rule.passage_chars + rule.band_width,
            build_alphabet_table(self.alphabet),
        )
        self.stretch, self.hopeless = (
            3 * rule.slack + 1,
            (rule.slack + 1) * rule.band_width,
        )
        self.letters = np.pad(self.letters, (0, self.reach))
        self.grams = _HashPrefixIndex(gram_hashes(self.letters, rule.q)[self.positions])
        gaps = np.diff(self.start, prepend=-1, append=len(self.letters))
        self.passages_before = np.repeat(np.arange(len(gaps), dtype=np.int32), gaps)
        self.least_needed = self.needed[self.length >= rule.exact_below].min(
            initial=rule.passage_chars
        )
        self.last_gram = np.where(
            self.length >= rule.exact_below, self.start + self.length - rule.q, -1
        )

        exact_passages = np.flatnonzero(self.length < rule.exact_below)
        self.exact_lengths, hashes = set(
            self.length[exact_passages].tolist()
        ), np.zeros(len(exact_passages), np.uint32)
        for length, prefix_hashes in self._growing_hashes(
            self.letters, self.start[exact_passages]
        ):
            np.copyto(
                hashes, prefix_hashes, where=self.length[exact_passages] == length
            )
        self.exact, self.exact_grams = exact_passages[
            np.argsort(hashes)
        ], _HashPrefixIndex(np.sort(hashes))

    def _growing_hashes(
        self, letters: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        hashes = np.zeros(len(starts), np.uint32)
        for offset in range(max(self.exact_lengths, default=0)):
            extend_hashes(hashes, letters.take(starts + offset, mode="clip"))
            if offset + 1 in self.exact_lengths:
                yield offset + 1, hashes

    def _exact_matches(self, text: Folded, letters: np.ndarray) -> Iterator[np.ndarray]:
        """Yield matches of short items. These allow no edits, so each is hashed whole and looked up at word boundaries."""
        is_word_break = (text.codes == SPACE) | (
            np.searchsorted(UNSPACED_SCRIPT_BOUNDS, text.codes, "right") % 2 == 1
        )
        is_boundary = np.append(True, is_word_break) | np.append(is_word_break, True)
        starts = np.flatnonzero(is_boundary[:-1] & (text.codes != SPACE))
        for length, hashes in self._growing_hashes(letters, starts):
            for start_indices, entries in self.exact_grams.hits(hashes):
                pos = starts[start_indices]
                passage = self.exact[entries]
                is_candidate = (self.length[passage] == length) & is_boundary.take(
                    pos + length, mode="clip"
                )
                pos = pos[is_candidate]
                passage = passage[is_candidate]
                text_windows = letters.take(
                    pos + np.arange(length)[:, None], mode="clip"
                )
                is_match = (
                    text_windows
                    == _gather_windows(self.letters, self.start[passage], length)
                ).all(axis=0)
                text_idx = np.searchsorted(text.offsets, pos, "right") - 1
                yield np.compress(
                    is_match, [text_idx, passage, pos, pos + length, 0 * pos], axis=1
                )

    def _clusters(self, text_pos: np.ndarray, item_pos: np.ndarray) -> np.ndarray:
        """Return ``(first, last, first diagonal of the band)`` for runs of passages that reach their hit threshold in a band."""
        rule = self.rule
        min_hits = self.least_needed
        diagonal = text_pos - item_pos
        band = diagonal // rule.band_step
        hits = band.astype(np.int64) << POSITION_BITS | item_pos
        prev_band_hits = hits.compress(
            diagonal - band * rule.band_step < rule.slack
        ) - (1 << POSITION_BITS)
        hits = np.concatenate([[-1 << 62], hits, prev_band_hits, [1 << 62] * min_hits])
        hits.sort()
        span = rule.passage_chars - rule.q
        first_idx = 1 + np.flatnonzero(hits[min_hits:-1] - hits[1:-min_hits] <= span)

        # Check each passage only once per band, starting from its first hit.
        first_hit = hits[first_idx]
        position = first_hit & (1 << POSITION_BITS) - 1
        max_lookback = np.minimum(
            first_hit - hits[first_idx - 1] - 1,
            span - (hits[first_idx + min_hits - 1] - first_hit),
        )
        first_passage = self.passages_before.take(position - max_lookback, mode="clip")
        n_passages = self.passages_before[position + 1] - first_passage
        first_idx = np.repeat(first_idx, n_passages)
        band = np.repeat(first_hit - position, n_passages)
        passage = concat_ranges(first_passage, n_passages)
        last_hit = hits.take(first_idx + self.needed[passage] - 1, mode="clip")
        regions = (band + passage).compress(last_hit - band <= self.last_gram[passage])
        run_bounds = run_offsets(regions - np.arange(len(regions)))
        endpoints = regions[np.stack([run_bounds[:-1], run_bounds[1:] - 1])]
        return np.stack(
            [
                *(endpoints & (1 << POSITION_BITS) - 1),
                (endpoints[0] >> POSITION_BITS) * rule.band_step,
            ]
        )

    def _first_cells(self, n: int) -> np.ndarray:
        """Return the initial DP cells for ``n`` bands. Each cell encodes ``edits * band_width + starting diagonal``."""
        width = self.rule.band_width
        return np.arange(
            width, dtype=np.min_scalar_type((2 * self.rule.slack + 2) * width)
        )[:, None].repeat(n, axis=1)

    def _advanced(
        self,
        cells: np.ndarray,
        texts: np.ndarray,
        at: np.ndarray,
        diagonal: np.ndarray,
        n: np.ndarray,
    ):
        """Return each band's DP cells after aligning ``n`` more item letters from ``at``, up to ``self.stretch``."""
        width = self.rule.band_width
        slack = self.rule.slack
        min_rows = n.min(initial=self.stretch)
        edit_cost = cells.dtype.type(width)
        cost_cap = np.full_like(cells, self.hopeless)
        text_windows = _gather_windows(texts, at + diagonal, self.stretch + width)
        for row, letter in enumerate(
            _gather_windows(self.letters, at, self.stretch)[: n.max(initial=0)]
        ):
            next_cells = np.minimum(
                cells
                + edit_cost
                * (text_windows[row : row + width] != letter).view(np.uint8),
                cost_cap,
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            for n_inserted in (1 << bit for bit in range(slack.bit_length())):
                np.minimum(
                    next_cells[n_inserted:],
                    next_cells[:-n_inserted] + n_inserted * edit_cost,
                    out=next_cells[n_inserted:],
                )
            cells = (
                next_cells if row < min_rows else np.where(row < n, next_cells, cells)
            )
        return cells

    def _regions(self, texts: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Prune each cluster by aligning both ends of its middle passage, and return the remaining ``(passage, diagonal)``.

        A segment that alone exceeds the edit budget rules out every passage containing it, usually the whole cluster.
        """
        first, last, diagonal = clusters
        middle = (first + last) // 2
        n = np.minimum(self.length[middle], self.stretch)
        passage = concat_ranges(first, last - first + 1)
        cluster = offsets_to_parent_indices(lengths_to_offsets(last - first + 1))
        start = self.start[passage]
        end = self.last_gram[passage] + self.rule.q
        is_candidate = np.ones(len(passage), bool)
        for pos in (self.start[middle], self.start[middle] + self.length[middle] - n):
            over_budget = (
                self._advanced(
                    self._first_cells(len(pos)), texts, pos, diagonal, n
                ).min(axis=0)
                >= self.hopeless
            )
            is_candidate &= (start > np.where(over_budget, pos, -1)[cluster]) | (
                end < (pos + n)[cluster]
            )
        return np.stack([passage[is_candidate], diagonal[cluster[is_candidate]]])

    def _aligned(self, texts: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Return ``(passage, start, end, edits)`` for every end position at which a region aligns within its edit budget."""
        (passage, diagonal), cells, width = (
            regions,
            self._first_cells(regions.shape[1]),
            self.rule.band_width,
        )
        for offset in range(0, self.rule.passage_chars, self.stretch):
            pos = self.start[passage] + np.minimum(offset, self.length[passage])
            n = self.length[passage] - offset
            cells = self._advanced(cells, texts, pos, diagonal, n)
            active = np.flatnonzero(cells.min(axis=0) < self.hopeless)
            cells = cells.take(active, axis=1)
            passage = passage[active]
            diagonal = diagonal[active]
        end_diagonal, region = np.nonzero(
            cells < (self.rule.max_edits(self.length[passage]) + 1) * width
        )
        passage, (edits, start_diagonal) = passage[region], np.divmod(
            cells[end_diagonal, region], width
        )
        origin = self.start[passage] + diagonal[region]
        return np.stack(
            [
                passage,
                origin + start_diagonal,
                origin + end_diagonal + self.length[passage],
                edits,
            ]
        )

    def _edited_matches(self, text: Folded, letters: np.ndarray) -> np.ndarray:
        # Insert enough padding between texts that no band spans two of them.
        shifts = self.reach * np.arange(1, len(text.offsets))
        padded = np.pad(
            np.insert(letters, np.repeat(text.offsets, self.reach), 0), (0, self.reach)
        )
        hit_batches = self.grams.hits(
            gram_hashes(padded, self.rule.q), padded > 0, self.reach
        )
        clusters = _rebatch_regions(
            self._clusters(text_pos, self.positions.take(entries))
            for text_pos, entries in hit_batches
        )
        regions = _rebatch_regions(self._regions(padded, batch) for batch in clusters)
        alignments = [
            NO_MATCHES[1:],
            *(self._aligned(padded, batch) for batch in regions),
        ]
        passage, start, end, edits = np.concatenate(alignments, axis=1)
        text_idx = np.searchsorted(text.offsets[:-1] + shifts, end) - 1
        spans = np.clip(
            [start, end],
            text.offsets[text_idx] + shifts[text_idx],
            text.offsets[text_idx + 1] + shifts[text_idx] - 1,
        )
        matches = _drop_dominated_matches(
            np.stack([text_idx, passage, *spans, edits]), self.rule.slack
        )
        matches[2:4] -= shifts[matches[0]]
        return matches

    def _leaks(
        self, text: Folded, after: int = -1, through: float = np.inf
    ) -> np.ndarray:
        """Return per-item matches whose last character is in ``(after, through]``, as code point offsets in the original texts."""
        letters = self.letter_of.take(text.codes)
        letters[text.offsets[text.offsets > 0] - 1] = 0
        exact_matches = self._exact_matches(text, letters) if self.exact_lengths else []
        matches = np.concatenate(
            [self._edited_matches(text, letters), *exact_matches], axis=1
        )
        leaks = [NO_MATCHES]
        matches[2], matches[3] = (
            text.origins[matches[2]],
            text.origins[matches[3] - 1] + 1,
        )
        matches = matches[:, (matches[3] > after + 1) & (matches[3] <= through + 1)]
        item_starts = self.holder_offsets[matches[1]]
        counts = np.diff(self.holder_offsets)[matches[1]]
        for start, stop in _lots(counts):
            item_matches = np.repeat(matches[:, start:stop], counts[start:stop], axis=1)
            item_matches[1] = self.holders[
                concat_ranges(item_starts[start:stop], counts[start:stop])
            ]
            leaks.append(_merge_overlapping_matches(item_matches))
        return np.concatenate(leaks, axis=1)

    def _search_short(self, texts: pa.Array) -> pa.Array:
        return _to_leaks_array(
            self._leaks(Folded.of(texts.to_pylist())), self.item_ids, len(texts)
        )

    def _search_long(self, text: pa.Array) -> pa.Array:
        """Search one long text in sliding windows.

        The overlap covers all context that can affect a match, and each match is reported by the window it ends in.
        """
        window = Folded.of([])
        searched_through = -1
        leaks = [NO_MATCHES]
        for chunk, is_last in Folded.pieces(text):
            window = window.continued(slice(-3 * self.reach, None), chunk)
            if is_last or len(window.codes) > self.reach:
                through = np.inf if is_last else window.origins[-1 - self.reach]
                leaks.append(self._leaks(window, searched_through, through))
                searched_through = through
        return _to_leaks_array(np.concatenate(leaks, axis=1), self.item_ids, 1)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaks in each text, or null if there are none. Overlapping passages of the same item are merged."""
        return dispatch_by_length(texts, self._search_short, self._search_long)
