"""Decompress ZIP archive members into line-aligned text chunks."""

import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Collection, Iterator

import pyarrow as pa

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 16 << 20

CHUNK_FIELDS = [
    ("member", pa.string()),
    ("first_line_no", pa.int64()),
    ("text", pa.string()),
    ("problem", pa.string()),
    ("detail", pa.string()),
]

# Exceptions zipfile raises for corrupt, encrypted or unsupported content.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _open_verified(content: bytes) -> zipfile.ZipFile:
    """Open an archive and verify every member's checksum up front, so a corrupt archive yields no partial output."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    for member in archive.infolist():
        with archive.open(member) as stream:
            while stream.read(CHUNK_BYTES):
                pass
    return archive


def iter_archive_chunks(
    content: bytes, member_names: Collection[str], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[dict]:
    """Yield chunks of complete, LF-separated lines from the requested members, plus a record for each error."""
    try:
        archive = _open_verified(content)
    except CORRUPT_ARCHIVE_ERRORS as error:
        yield {"problem": "broken_archive", "detail": str(error)}
        return
    members = [
        member
        for member in archive.infolist()
        if posixpath.basename(member.filename) in member_names
    ]
    found_names = {posixpath.basename(member.filename) for member in members}
    yield from (
        {"problem": "missing_member", "detail": name}
        for name in member_names
        if name not in found_names
    )
    for member in members:
        line_no = 1
        with archive.open(member) as stream:
            while chunk := stream.read(chunk_bytes) + stream.readline():
                text = (
                    chunk.replace(b"\r\n", b"\n")
                    .removesuffix(b"\n")
                    .decode("utf-8", errors="replace")
                )
                yield {
                    "member": member.filename,
                    "first_line_no": line_no,
                    "text": text,
                }
                line_no += chunk.count(b"\n")


def decompress_archives(
    batches: Iterator[pa.RecordBatch], member_names: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Decompress batches of ``(id, content)`` into size-bounded batches of ``(id, *CHUNK_FIELDS)``."""
    for batch in batches:
        id_field = batch.schema.field(0)
        schema = pa.schema([id_field, *CHUNK_FIELDS])
        buffer, buffer_size = [], 0
        for archive_id, content in zip(*batch.columns):
            for chunk in iter_archive_chunks(content.as_py(), member_names):
                buffer.append({id_field.name: archive_id.as_py(), **chunk})
                buffer_size += len(chunk.get("text", ""))
                if buffer_size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)
