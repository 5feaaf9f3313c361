"""Build sets of word n-grams as 64-bit hashes and sort them in a global order of ascending frequency.

A gram's hash occupies the low bits. The high bits are zero until its frequency class is assigned,
after which a numeric sort gives the global order. A set is identified by its fingerprint and size.
Between stages, the grams for one partition are shuffled as a single payload row (``parcels`` is a table
of these), whose run-length encoded ``runs`` record which set each gram belongs to.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from ratewise.llm.kernels.arrays import (
    HASH_MULTIPLIER,
    Words,
    to_binary_array,
    to_bytes_and_offsets,
    make_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_bytes,
    concat_ranges,
    run_offsets,
    mix_hash,
    make_struct_array,
    sums,
)

HASH_BITS = 56
CLASSES_PER_DOUBLING = 2
SIGNATURE_WORDS = 4
TEXT_BATCH_BYTES = 4 << 20

# When detecting hot grams, those that occur only once in a chunk are sampled at this interval and weighted by it.
SINGLETON_SAMPLE_INTERVAL = 64

# Caching this many set keys takes about 25 MB.
MAX_REMEMBERED_SETS = 1 << 18

RUN_DTYPE = np.dtype([("fingerprint", "<i8"), ("size", "<i4"), ("length", "<i4")])
PAYLOAD_SCHEMA = pa.schema(
    {"part": pa.int32(), "runs": pa.binary(), "grams": pa.binary()}
)


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one run per text and each text's distinct grams.

    A text with fewer than ``n`` words produces a single gram, and a text with no words produces none.
    """
    words = Words.split(texts)
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    n_words = np.diff(words.offsets)
    starts = words.offsets + (n - 1) * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hashes[words.indices]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(n):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    n_grams = np.maximum(n_words - n + 1, n_words > 0)
    grams = mix_hash(rolling_hashes[concat_ranges(starts[:-1], n_grams)]) >> (
        64 - HASH_BITS
    )
    offsets = lengths_to_offsets(n_grams)
    _sort_segments(grams, offsets)
    distinct_indices = run_offsets(grams, offsets_to_parent_indices(offsets))[:-1]
    grams = grams[distinct_indices].view(np.int64)
    offsets = np.searchsorted(distinct_indices, offsets)
    runs = np.empty(len(texts), RUN_DTYPE)
    runs["fingerprint"] = np.diff(
        lengths_to_offsets(mix_hash(grams).view(np.int64))[offsets]
    )
    runs["size"] = runs["length"] = np.diff(offsets)
    return runs, grams


def _group_runs_by_set(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups runs by set, and the offsets of the groups in that order."""
    order = np.lexsort([runs["size"], runs["fingerprint"]])
    return order, run_offsets(runs["fingerprint"][order], runs["size"][order])


def _take_runs(
    runs: np.ndarray, grams: np.ndarray, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        runs[chosen],
        grams[
            concat_ranges(
                lengths_to_offsets(runs["length"])[chosen], runs["length"][chosen]
            )
        ],
    )


def _deduplicate_sets(
    runs: np.ndarray, grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order, offsets = _group_runs_by_set(runs)
    return _take_runs(runs, grams, order[offsets[:-1]])


def _filter_unseen_sets(
    runs: np.ndarray, grams: np.ndarray, seen: set[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct sets not in ``seen`` and add them to it. Clearing the cache only lets more duplicates through."""
    if len(seen) > MAX_REMEMBERED_SETS:
        seen.clear()
    unseen = {
        key: idx
        for idx, key in enumerate(runs.view(f"V{RUN_DTYPE.itemsize}").tolist())
        if key not in seen
    }
    seen.update(unseen)
    return _take_runs(runs, grams, np.fromiter(unseen.values(), np.int64, len(unseen)))


def _estimate_gram_counts(grams: np.ndarray) -> pa.Array:
    """Return ``(gram, n)`` counts, exact for repeated grams and sampled for singletons.

    The counts sum to at most the total number of occurrences. Without the sample, a gram that occurs
    once in each of millions of chunks would not be detected as hot.
    """
    distinct, counts = np.unique(grams, return_counts=True)
    counts[
        np.flatnonzero(counts == 1)[
            SINGLETON_SAMPLE_INTERVAL - 1 :: SINGLETON_SAMPLE_INTERVAL
        ]
    ] = SINGLETON_SAMPLE_INTERVAL
    return make_struct_array(gram=distinct[counts > 1], n=counts[counts > 1])


def _pack(
    runs: np.ndarray, grams: np.ndarray, part: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Pack grams into one payload row per target partition. Grams whose ``part`` is ``n_partitions`` are dropped."""
    order = np.argsort(part.astype(np.min_scalar_type(n_partitions)), kind="stable")[
        : np.count_nonzero(part < n_partitions)
    ]
    part = part[order]
    run_idx = offsets_to_parent_indices(lengths_to_offsets(runs["length"]))[order]
    run_bounds = run_offsets(part, run_idx)
    part_bounds = run_offsets(part)
    split_runs = runs[run_idx[run_bounds[:-1]]]
    split_runs["length"] = np.diff(run_bounds)
    columns = (
        part[part_bounds[:-1]],
        to_binary_array(split_runs, np.searchsorted(run_bounds, part_bounds)),
        to_binary_array(grams[order], part_bounds),
    )
    return pa.record_batch(list(columns), names=PAYLOAD_SCHEMA.names).cast(
        PAYLOAD_SCHEMA
    )


def _unpack(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    runs, grams = (
        np.concatenate(
            [to_bytes_and_offsets(chunk)[0] for chunk in parcels[name].chunks]
        )
        for name in ("runs", "grams")
    )
    return runs.view(RUN_DTYPE), grams.view(np.int64)


def _with_frequency_class(grams: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    return (
        grams
        | (CLASSES_PER_DOUBLING * np.log2(frequencies)).astype(np.int64) << HASH_BITS
    )


def _in_prefilter_range(grams: np.ndarray, share: float) -> np.ndarray:
    return grams < int(share * (1 << HASH_BITS))


def take_census(
    batches: Iterator[pa.RecordBatch], n: int, share: float = 1
) -> Iterator[pa.RecordBatch]:
    """For each chunk of texts, yield the set each text belongs to and the estimated number of sets containing each gram.

    ``n_sieved`` is the number of a set's grams in the lowest ``share`` of the hash range.
    """
    seen = set()
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], TEXT_BATCH_BYTES):
            runs, grams = shingle_sets(batch["text"][chunk], n)
            id_columns = {name: batch[name][chunk] for name in ("doc_id", "text_hash")}
            n_in_range = np.diff(
                lengths_to_offsets(_in_prefilter_range(grams, share))[
                    lengths_to_offsets(runs["length"])
                ]
            )
            size_columns = {
                "size": runs["size"].astype(np.int64),
                "n_sieved": n_in_range,
            }
            members = make_struct_array(
                **id_columns, fingerprint=runs["fingerprint"].copy(), **size_columns
            )
            gram_counts = _estimate_gram_counts(
                _filter_unseen_sets(runs, grams, seen)[1]
            )
            yield pa.record_batch(
                [
                    make_list_array(rows, [0, len(rows)])
                    for rows in (members, gram_counts)
                ],
                ["members", "uses"],
            )


def partition_grams(
    batches: Iterator[pa.RecordBatch],
    n: int,
    hot: pa.Table,
    n_partitions: int,
    share: float = 1,
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the grams in the lowest ``share`` of the hash range.

    ``hot`` grams get their frequency class up front and are salted across partitions to avoid skew.
    Each task deduplicates its sets first, since all copies of a set would go to the same partitions.
    """
    hot_grams = pd.Index(hot["gram"].to_numpy())
    seen = set()
    classified_hot_grams = _with_frequency_class(
        hot["gram"].to_numpy(), hot["n"].to_numpy()
    )
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], TEXT_BATCH_BYTES):
            runs, grams = _filter_unseen_sets(
                *shingle_sets(batch["text"][chunk], n), seen
            )
            in_range = _in_prefilter_range(grams, share)
            runs["length"], grams = (
                np.diff(
                    lengths_to_offsets(in_range)[lengths_to_offsets(runs["length"])]
                ),
                grams[in_range],
            )
            hot_idx = hot_grams.get_indexer(grams)
            salt = np.repeat(runs["fingerprint"], runs["length"]) * (hot_idx >= 0)
            grams[hot_idx >= 0] = classified_hot_grams[hot_idx[hot_idx >= 0]]
            yield _pack(runs, grams, (grams ^ salt) % n_partitions, n_partitions)


def _classify_by_frequency(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return one partition's runs and their grams tagged with a frequency class, which is 0 for grams in only one set."""
    runs, grams = _deduplicate_sets(*_unpack(parcels))
    sorted_grams = np.sort(grams[grams >> HASH_BITS == 0])
    shared_grams, n_repeats = np.unique(
        sorted_grams[1:][sorted_grams[1:] == sorted_grams[:-1]], return_counts=True
    )
    shared_idx = pd.Index(shared_grams).get_indexer(grams)
    grams[shared_idx >= 0] = _with_frequency_class(shared_grams, n_repeats + 1)[
        shared_idx[shared_idx >= 0]
    ]
    return runs, grams


def count_shared(parcels: pa.Table) -> pa.Table:
    """Count the grams in one partition that each set shares with other sets, omitting sets that share none."""
    runs, grams = _classify_by_frequency(parcels)
    n_shared = np.diff(
        lengths_to_offsets(grams >> HASH_BITS > 0)[lengths_to_offsets(runs["length"])]
    )
    counts = {name: runs[name].astype(np.int64) for name in ("fingerprint", "size")} | {
        "n_shared": n_shared
    }
    return pa.table(counts).filter(n_shared > 0)


def rank_grams(parcels: pa.Table, n_partitions: int) -> pa.Table:
    """Assign frequency classes to one partition's grams and repartition the shared ones by set fingerprint."""
    runs, grams = _classify_by_frequency(parcels)
    set_partition = np.repeat(runs["fingerprint"] % n_partitions, runs["length"])
    return pa.Table.from_batches(
        [
            _pack(
                runs,
                grams,
                np.where(grams >> HASH_BITS > 0, set_partition, n_partitions),
                n_partitions,
            )
        ]
    )


def assemble_sets(parcels: pa.Table, percent: int) -> pa.Table:
    """Return the sets that share enough grams to be match candidates, with their shared grams in the global order.

    Each bit of ``signature`` is the parity of the grams that hash to it, so the Hamming distance between two
    signatures is a lower bound on the number of differing grams. ``commonness`` is the mean frequency class
    over all of a set's grams.
    """
    runs, grams = _unpack(parcels)
    order, set_bounds = _group_runs_by_set(runs)
    sets = runs[order[set_bounds[:-1]]]
    n_shared = np.diff(lengths_to_offsets(runs["length"][order])[set_bounds])
    is_candidate = 100 * n_shared >= percent * sets["size"].astype(np.int64)
    sets = sets[is_candidate]
    offsets = lengths_to_offsets(n_shared[is_candidate])
    grams = _take_runs(
        runs, grams, order[is_candidate[offsets_to_parent_indices(set_bounds)]]
    )[1]
    _sort_segments(grams, offsets)
    n_bits = 64 * SIGNATURE_WORDS
    parities = (
        np.bincount(
            offsets_to_parent_indices(offsets) * n_bits + (grams >> 32) % n_bits,
            minlength=len(sets) * n_bits,
        )
        % 2
    )
    return pa.table(
        {
            "fingerprint": sets["fingerprint"].copy(),
            "size": sets["size"].astype(np.int64),
            "grams": make_list_array(grams, offsets),
            "signature": make_list_array(
                np.packbits(parities).view(np.int64),
                np.arange(len(sets) + 1) * SIGNATURE_WORDS,
            ),
            "commonness": sums(grams >> HASH_BITS, offsets) / sets["size"],
        }
    )
