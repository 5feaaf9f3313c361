"""SimHash fingerprints, and a range join within the cells of a grid over their per-segment bit counts."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ratewise.llm.kernels.arrays import (
    slice_by_total_size,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    mix_hash,
)
from ratewise.llm.kernels.forest import union_components

FINGERPRINT_BITS = 64
SHINGLES_AT_ONCE = 1 << 16
ENTRIES_PER_BATCH = 1 << 18
PAIRS_PER_BATCH = 1 << 18


def simhashes(texts: pa.Array, n: int, seed: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half the XXH64 hashes of its ``n``-word shingles."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.flatten().cast(pa.binary())
    word_offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    n_shingles = np.maximum(np.diff(word_offsets) - n + 1, 1) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    shingle_offsets = lengths_to_offsets(n_shingles)
    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for batch_start in range(0, shingle_offsets[-1], SHINGLES_AT_ONCE):
        shingle_index = np.arange(
            batch_start, min(batch_start + SHINGLES_AT_ONCE, shingle_offsets[-1])
        )
        text_index = np.searchsorted(shingle_offsets, shingle_index, "right") - 1
        first_word, text_end = (
            shingle_index + (word_offsets - shingle_offsets)[text_index],
            word_offsets[text_index + 1],
        )
        shingle_words = (
            words.take(pa.array(first_word + i, mask=first_word + i >= text_end))
            for i in range(n)
        )
        shingles = pc.binary_join_element_wise(
            *shingle_words, b" ", null_handling="skip"
        ).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(seed)),
            np.uint64,
            len(shingles),
        )
        text_starts = run_offsets(text_index)[:-1]
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        bit_counts[text_index[text_starts]] += np.add.reduceat(
            bits, text_starts, dtype=np.int32
        )
    return pa.array(np.packbits(2 * bit_counts > n_shingles[:, None]).view(np.int64))


def _assign_segments_round_robin(
    varying_bits: np.ndarray, segment_bits: int, n_masks: int
) -> np.ndarray:
    """For each cell, distribute the segments that contain a varying bit round-robin across ``n_masks`` masks."""
    masks = np.zeros((len(varying_bits), n_masks), np.uint64)
    n_assigned = np.zeros(len(varying_bits), np.int64)
    for shift in range(0, FINGERPRINT_BITS, segment_bits):
        segment_mask = np.uint64((1 << segment_bits) - 1 << shift)
        cells = np.flatnonzero(varying_bits.view(np.uint64) & segment_mask)
        masks[cells, n_assigned[cells] % n_masks] |= segment_mask
        n_assigned[cells] += 1
    return masks.view(np.int64)


def refine_grids(
    counts: np.ndarray, bits: np.ndarray, segment_bits: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return disjoint axis masks for ``radius`` + 1 subgrids per cell, given which ``counts`` and ``bits`` vary in it.

    Two points within the radius differ on at most ``radius`` axes, so they share a cell in at least one subgrid.
    Cells with too few varying counts fall back to single-bit segments, and are flagged in the second result.
    """
    masks = _assign_segments_round_robin(counts, segment_bits, radius + 1)
    use_bits = masks[:, -1] == 0
    masks[use_bits] = _assign_segments_round_robin(bits[use_bits], 1, radius + 1)
    return masks, use_bits


def _hamming_distance(values: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    return np.bitwise_count(
        (values.take(pairs[0]) ^ values.take(pairs[1])).view(np.uint64)
    )


class _RangeJoin:
    """Clusters the distinct fingerprints ``bits``, embedded as ``points``. ``root`` holds each one's component root.

    Only pairs that are not yet connected are compared or count towards splitting a cell, so dense clusters finish quickly.
    """

    def __init__(
        self, bits: np.ndarray, points: np.ndarray, segment_bits: int, radius: int
    ):
        self.bits = bits
        self.points = points
        self.segment_bits = segment_bits
        self.radius = radius
        self.root = np.arange(len(bits))

    def _compare(self, node: np.ndarray, first: np.ndarray, n: np.ndarray) -> None:
        """Compare each node with the ``n`` candidates starting at index ``first``, and union the matches.

        Pairs are prefiltered by Manhattan distance between points, then verified by Hamming distance.
        """
        points = self.points[node]
        for batch in slice_by_total_size(n, PAIRS_PER_BATCH):
            pairs = np.repeat(
                np.arange(batch.start, batch.stop), n[batch]
            ), concat_ranges(first[batch], n[batch])
            in_range = np.flatnonzero(_hamming_distance(points, pairs) <= self.radius)
            edges = node[np.stack([side[in_range] for side in pairs])]
            self.root = union_components(
                self.root, edges[:, _hamming_distance(self.bits, edges) <= self.radius]
            )

    def _divided(
        self, node: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        cell = offsets_to_parent_indices(offsets)
        columns = (self.points[node], self.bits[node])
        varying_bits = (
            np.bitwise_or.reduceat(column ^ column[offsets[cell]], offsets[:-1])
            for column in columns
        )
        masks, use_bits = refine_grids(*varying_bits, self.segment_bits, self.radius)
        coordinates = np.where(use_bits[cell], columns[1], columns[0])
        return [
            (mix_hash(cell).view(np.int64) + (coordinates & mask[cell]), node)
            for mask in masks.T
        ]

    def run(self, cell: np.ndarray, node: np.ndarray, max_cell_size: int) -> None:
        """Join the nodes within each cell, splitting oversized cells first.

        A cell is oversized if it needs more comparisons per node than a cell of ``max_cell_size`` unconnected nodes.
        """
        pending = [(cell, node)]
        root_bits = len(self.root).bit_length()
        while pending:
            cell, node = pending.pop()
            # Hash collisions merge cells, which is safe because it only adds candidate pairs.
            sort_key = mix_hash(cell) >> root_bits << root_bits | self.root[node].view(
                np.uint64
            )
            order = np.argsort(sort_key)
            sort_key, node = sort_key[order], node[order]
            cell_offsets = run_offsets(sort_key >> root_bits)
            component_offsets = run_offsets(sort_key)
            cell = offsets_to_parent_indices(cell_offsets)
            cell_sizes = np.diff(cell_offsets)
            if len(node) > ENTRIES_PER_BATCH and len(cell_sizes) > 1:
                midpoint = cell_offsets[len(cell_sizes) // 2]
                pending += [
                    (cell[:midpoint], node[:midpoint]),
                    (cell[midpoint:], node[midpoint:]),
                ]
                continue
            next_component_start = np.repeat(
                component_offsets[1:], np.diff(component_offsets)
            )
            n_candidates = cell_offsets[cell + 1] - next_component_start
            is_oversized = (
                2 * np.add.reduceat(n_candidates, cell_offsets[:-1])
                > max_cell_size * cell_sizes
            )
            self._compare(
                node, next_component_start, n_candidates * ~is_oversized[cell]
            )
            if is_oversized.any():
                pending += self._divided(
                    node[is_oversized[cell]],
                    lengths_to_offsets(cell_sizes[is_oversized]),
                )


def link_within_cells(
    entries: pa.Table, segment_bits: int, radius: int, max_cell_size: int
) -> pa.Table:
    """Return spanning edges ``(a, b)``, at most one per fingerprint, that connect the near-duplicates in each ``cell``."""
    bits, first_index, node = np.unique(
        entries["fingerprint"].to_numpy(), return_index=True, return_inverse=True
    )
    join = _RangeJoin(
        bits, entries["point"].to_numpy()[first_index], segment_bits, radius
    )
    join.run(entries["cell"].to_numpy(), node, max_cell_size)
    non_roots = np.flatnonzero(join.root != np.arange(len(bits)))
    return pa.table({"a": bits[non_roots], "b": bits[join.root[non_roots]]})
