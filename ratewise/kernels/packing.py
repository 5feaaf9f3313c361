"""Serialize arrays to compressed bytes so that many values can be shuffled or cached in a single row."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Bytes of input to buffer before splitting and packing.
BYTES_PER_BATCH = 16 << 20


def pack(values: np.ndarray, dtype: type) -> bytes:
    """Split values into byte planes and compress with zstd, since ids and ratings vary in only a few bytes."""
    planes = values.astype(dtype, copy=False).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(planes.ravel(), "zstd", asbytes=True)


def unpack(
    blobs: Iterable[pa.BinaryScalar], counts: Sequence[int], dtype: type
) -> np.ndarray:
    """Decompress blobs produced by ``pack`` and concatenate their values."""
    values = np.zeros(np.sum(counts), dtype)
    byte_view = values.view(np.uint8).reshape(len(values), -1)
    for blob, part in zip(blobs, np.split(byte_view, np.cumsum(counts)[:-1])):
        planes = np.frombuffer(
            pa.decompress(blob.as_buffer(), part.size, "zstd"), np.uint8
        ).reshape(-1, len(part))
        for byte_idx in np.flatnonzero(planes.max(axis=1)):
            part[:, byte_idx] = planes[byte_idx]
    return values


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to about ``BYTES_PER_BATCH``, so packing stays efficient when they split into many groups."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BYTES_PER_BATCH:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, buffered_bytes = [], 0
    if buffered_bytes:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
