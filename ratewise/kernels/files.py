"""Executor-side readers for the few files that Spark's built-in readers reject or alter."""

import codecs
import io
from collections.abc import Iterator
from itertools import accumulate, chain, takewhile
from posixpath import splitext
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 1 << 20

# Map Hadoop URI schemes and compression extensions to their Arrow names. None marks a Hadoop-only codec.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
CODECS = {
    ".gz": "gzip",
    ".bz2": "bz2",
    ".zst": "zstd",
    ".deflate": None,
    ".lz4": None,
    ".snappy": None,
}


def _open_input_file(uri: str) -> pa.NativeFile:
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return fs.LocalFileSystem().open_input_file(unquote(parts.path))
    scheme = ARROW_SCHEMES.get(parts.scheme, parts.scheme)
    filesystem, path = fs.FileSystem.from_uri(parts._replace(scheme=scheme).geturl())
    return filesystem.open_input_file(path)


def _open_text_stream(uri: str) -> pa.NativeFile:
    codec = CODECS.get(splitext(uri)[1])
    return (
        pa.CompressedInputStream(_open_input_file(uri), codec)
        if codec
        else _open_input_file(uri)
    )


def can_reach(uri: str) -> bool:
    """Check whether Arrow supports the file's filesystem and has access to the file."""
    try:
        _open_input_file(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def can_decode(uri: str) -> bool:
    return CODECS.get(splitext(uri)[1], "plain") is not None


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def whole_files(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each ``source`` file in full and yield ``(source, content)``."""
    for file in _iter_rows(files):
        with _open_input_file(file["source"]) as stream:
            yield pa.record_batch(
                {"source": [file["source"]], "content": [stream.read()]}
            )


def begin_with_mark(sources: pa.Array) -> pa.Array:
    """Check each text file for a UTF-8 byte order mark (BOM). All false if the first file is unreachable."""

    def has_bom(uri: str) -> bool:
        with _open_text_stream(uri) as stream:
            return stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8

    uris = sources.to_pylist()
    reachable = all(map(can_reach, uris[:1]))
    return pa.array([reachable and has_bom(uri) for uri in uris], pa.bool_())


def split_lines(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(source, line)`` with the raw bytes of each line that starts in a split's ``[start, stop)`` range."""
    for split in _iter_rows(splits):
        stream, offset, stop = (
            _open_text_stream(split["source"]),
            split["start"],
            split["stop"],
        )
        if offset:
            stream.seek(offset - 1)
        # Latin-1 maps each byte to one character, so this splits on LF, CR and CRLF without altering the data.
        with io.TextIOWrapper(stream, "latin-1", newline="") as reader:
            offset += offset and len(reader.readline()) - 1
            while offset < stop and (lines := reader.readlines(CHUNK_BYTES)):
                starts = takewhile(
                    lambda start: start < stop,
                    accumulate(map(len, lines), initial=offset),
                )
                raw_lines = [
                    line.rstrip("\r\n").encode("latin-1")
                    for line, _ in zip(lines, starts)
                ]
                yield pa.record_batch(
                    {
                        "source": pa.repeat(split["source"], len(raw_lines)),
                        "line": raw_lines,
                    }
                )
                offset += sum(map(len, lines))
