"""Write and read the three flat files (tokens, offsets, doc IDs) that make up each part of a token corpus."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from ratewise.llm.kernels.arrays import to_binary_array, slice_by_bytes, run_offsets
from ratewise.llm.kernels.encoding import Encoder

TEXT_BATCH_BYTES = 4 << 20
TOKENS_PER_BATCH = 1 << 21
OFFSET_TYPE, DOC_ID_TYPE = "<u8", "<i8"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _write_files(
    batches: Iterator[pa.RecordBatch], path_prefix: str, encoder: Encoder, end_id: int
) -> dict[str, int]:
    filesystem, fs_path = _resolve_filesystem(path_prefix)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    n_docs = n_null_ids = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(filesystem.open_output_stream(f"{fs_path}.{extension}"))
            for extension in ("tokens", "offsets", "doc_ids")
        )
        offsets_file.write(np.zeros(1, OFFSET_TYPE))
        for batch in batches:
            doc_ids_file.write(
                batch["doc_id"].fill_null(0).to_numpy().astype(DOC_ID_TYPE)
            )
            n_docs += len(batch)
            n_null_ids += batch["doc_id"].null_count
            for chunk in slice_by_bytes(batch["text"], TEXT_BATCH_BYTES):
                token_ids, bounds = encoder.encode(batch["text"][chunk])
                end_offsets = n_tokens + bounds[1:] + np.arange(1, len(bounds))
                tokens_file.write(np.insert(token_ids, bounds[1:], end_id))
                offsets_file.write(end_offsets.astype(OFFSET_TYPE))
                n_tokens = int(end_offsets[-1])
    return {"n_docs": n_docs, "n_unnamed": n_null_ids, "n_tokens": n_tokens}


def write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    new_encoder: Callable[[], Encoder],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition of sorted ``(part, doc_id, text)`` rows and yield its manifest entry. Skip empty partitions.

    Each task attempt uses unique file names, so a failed or speculative attempt cannot corrupt the committed one.
    """
    for part, part_batches in groupby(batches, lambda batch: batch["part"][0].as_py()):
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        counts = _write_files(part_batches, f"{folder}/{name}", new_encoder(), end_id)
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, **counts}])


def _read_array_slice(
    path: str, dtype: str, length: int, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Read a slice of a file of ``length`` values. Local files are memory-mapped; remote files use a range read."""
    (filesystem, fs_path), itemsize = (
        _resolve_filesystem(path),
        np.dtype(dtype).itemsize,
    )
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
    ) as file:
        if file.size() != length * itemsize:
            raise OSError(
                f"{path} does not hold the {length} values that the manifest lists."
            )
        file.seek(start * itemsize)
        return np.frombuffer(
            file.read_buffer(((stop or length) - start) * itemsize), dtype
        )


def read_parts(
    manifest: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc_id, start, n_tokens, ids)`` for the documents in the parts listed in the manifest."""
    for part in chain.from_iterable(batch.to_pylist() for batch in manifest):
        path_prefix = f"{folder}/{part['name']}"
        n_docs = part["n_docs"]
        offsets = _read_array_slice(
            f"{path_prefix}.offsets", OFFSET_TYPE, n_docs + 1
        ).view(np.int64)
        doc_ids = pa.array(
            _read_array_slice(f"{path_prefix}.doc_ids", DOC_ID_TYPE, n_docs),
            mask=np.arange(n_docs) < part["n_unnamed"],
        )
        for start, stop in pairwise(run_offsets(offsets[1:] // TOKENS_PER_BATCH)):
            bounds = offsets[start : stop + 1]
            tokens = _read_array_slice(
                f"{path_prefix}.tokens",
                part["dtype"],
                part["n_tokens"],
                bounds[0],
                bounds[-1],
            )
            token_ids = to_binary_array(tokens.astype("<u4"), bounds - bounds[0]).cast(
                pa.binary()
            )
            columns = [
                doc_ids[start:stop],
                part["base"] + bounds[:-1],
                np.diff(bounds),
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
