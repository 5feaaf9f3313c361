"""Tests for raw file ingestion. The archives and lines defined here, including the corrupted ones, are synthetic."""

import gzip
import io
import random
import zipfile
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.kernels import files
from ratewise.kernels.unzip import iter_archive_chunks
from ratewise.plans import ingest, ingest_sql
from ratewise.sources import delimited, filesystem
from ratewise.sources.output import Output
from tests.datasets import make_edge_case_tables, write_catalog, make_zip
from tests.support import assert_matches_sql, assert_rows_equal

REQUIRED_MEMBERS = ("ratings.dat", "movies.dat")
VALID_ARCHIVE = make_zip(
    {
        "a/ratings.dat": "1::10::4::5\r\n2::20::x::6\nshort::line\n1::30::2::7",
        "movies.dat": "10::A::Drama\nx::B\n",
    }
)
UNCOMPRESSED_ARCHIVE = make_zip(
    {"ratings.dat": "9::9::1::1", "notes.txt": "intact"}, zipfile.ZIP_STORED
)
LANDING_FILES = {
    "good.zip": VALID_ARCHIVE,
    "same bytes, 100% again.zip": VALID_ARCHIVE,
    "nested/only_movies.zip": make_zip(
        {"movies.dat": "20::B::Farce\n10::Z\n", "old_ratings.dat": "9::9::1::1"}
    ),
    "cut.zip": VALID_ARCHIVE[:-30],
    "empty.zip": b"",
    "page.zip": b"<html>Try again</html>",
    "flipped.zip": UNCOMPRESSED_ARCHIVE.replace(b"intact", b"broken"),
}


def write_landing_files(folder: Path, contents_by_name: dict[str, bytes]) -> str:
    for name, content in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_lines_are_numbered_and_kept_verbatim(spark, tmp_path):
    members = {
        "x/ratings.dat": b"a\r\n\nb\rc\xff\r\r\n\nlast\r",
        "movies.dat": "\n",
        "y/movies.dat": "",
        "Ratings.dat": "no",
    }
    folder = write_catalog(
        tmp_path,
        rating_archives=[
            (1, "a.zip", make_zip(members)),
            (2, "b.zip", VALID_ARCHIVE[:40]),
        ],
    )
    lines = ["a", "", "b\rc\ufffd\r", "", "last\r"]
    expected = [
        (1, "x/ratings.dat", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_rows_equal(
        ingest.scan_zip_lines(spark, folder), [*expected, (1, "movies.dat", 1, "")]
    )


def test_scanned_lines_match_zipfile_output(spark, data_root):
    expected = []
    for row in pq.read_table(
        data_root / "sf0.01" / "rating_archives.parquet"
    ).to_pylist():
        if zipfile.is_zipfile(io.BytesIO(row["content"])):
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            for name in (
                name
                for name in archive.namelist()
                if Path(name).name in REQUIRED_MEMBERS
            ):
                lines = archive.read(name).splitlines()
                expected += [
                    (row["archive_id"], name, n, line.decode())
                    for n, line in enumerate(lines, start=1)
                ]
    assert_rows_equal(ingest.scan_zip_lines(spark, str(data_root / "sf0.01")), expected)


def test_large_member_is_chunked_at_line_boundaries():
    content = make_zip({"ratings.dat": "".join(f"é{n}\r\n" for n in range(1, 200))})
    chunks = list(iter_archive_chunks(content, ["ratings.dat"], chunk_bytes=7))
    lines = [
        line
        for chunk in chunks
        for line in enumerate(chunk["text"].split("\n"), chunk["first_line_no"])
    ]
    assert len(chunks) > 50 and lines == [(n, f"é{n}") for n in range(1, 200)]


def test_corrupt_archive_never_raises_or_yields_corrupt_text():
    rng = random.Random(8)
    valid_texts = {
        chunk["text"] for chunk in iter_archive_chunks(VALID_ARCHIVE, REQUIRED_MEMBERS)
    }
    for _ in range(5_000):
        corrupted = bytearray(VALID_ARCHIVE)
        for _ in range(rng.randint(1, 3)):
            corrupted[rng.randrange(len(corrupted))] = rng.randrange(256)
        assert {
            chunk["text"]
            for chunk in iter_archive_chunks(bytes(corrupted), REQUIRED_MEMBERS)
            if "text" in chunk
        } <= valid_texts


def test_archive_ingestion_quarantines_all_rejected_input(spark, tmp_path):
    archive_dir = write_landing_files(tmp_path / "in", LANDING_FILES)
    output = Output(spark, str(tmp_path / "out"))
    expected_facts = [
        (1, 10, 4.0, 5, "Z", ""),
        (2, 20, None, 6, "B", "Farce"),
        (1, 30, 2.0, 7, None, None),
    ] * 2
    for _ in range(2):
        assert_rows_equal(
            ingest.ingest_archive_folder(spark, archive_dir, output.folder),
            expected_facts,
        )

    quarantined_df = output.read("quarantine/archives").selectExpr(
        "substring_index(source, '/', -1)", "reason"
    )
    corrupt_archives = [
        (name, "broken_archive")
        for name in ("cut.zip", "empty.zip", "page.zip", "flipped.zip")
    ]
    assert_rows_equal(
        quarantined_df, [*corrupt_archives, ("only_movies.zip", "missing_member")]
    )
    assert_rows_equal(
        output.read("quarantine/rating_lines").drop("source"),
        [("short::line", "bad_shape")] * 2,
    )
    rejected_movie_lines = [
        ("x::B", "bad_id", 1),
        ("10::A::Drama", "superseded", 1),
    ] * 2
    assert_rows_equal(
        output.read("quarantine/movie_lines").drop("source"), rejected_movie_lines
    )


def test_text_ingestion_loads_or_quarantines_every_line(catalogs, tmp_path):
    catalog = catalogs["hostile"]
    tables = make_edge_case_tables()
    texts = {
        name: "".join(f"{row[-1]}\n" for row in tables[name]).encode()
        for name in ("rating_lines", "movie_lines")
    }
    folders = [
        write_landing_files(tmp_path / name, {"lines.dat": text})
        for name, text in texts.items()
    ]
    output = Output(catalog.spark, str(tmp_path / "out"))
    facts_df = ingest.ingest_text_folders(catalog.spark, *folders, output.folder)

    assert_matches_sql(facts_df, ingest_sql.FACTS_FROM_LINES, catalog.folder)
    assert facts_df.count() + output.read("quarantine/rating_lines").count() == len(
        texts["rating_lines"].splitlines()
    )
    n_quarantined = (
        output.read("quarantine/movie_lines").selectExpr("sum(n_lines)").first()[0]
    )
    assert output.read("movies").count() + n_quarantined == len(
        texts["movie_lines"].splitlines()
    )


@pytest.mark.parametrize("arrow_has_the_storage, n_copied", [(True, 0), (False, 4)])
def test_archives_with_underscore_or_dot_prefixes_are_loaded(
    spark, tmp_path, arrow_has_the_storage, n_copied
):
    names = ["a.zip", "_b.zip", "deep/.c 1%.zip", "_day=1/d.zip"]
    names += ["_incoming/e.zip", "_incoming/.[1]/f.zip", "_incoming/_g.zip"]
    archives = {
        name: make_zip({"ratings.dat": f"{user}::1::4::5"})
        for user, name in enumerate(names)
    }
    skipped_files = {
        "_cut.zip": VALID_ARCHIVE[:-30],
        "_empty.zip": b"",
        "_SUCCESS": b"",
        "_temporary/_h.zip": VALID_ARCHIVE,
    }
    archive_dir = write_landing_files(tmp_path / "in", archives | skipped_files)
    output = Output(spark, str(tmp_path / "out"))
    with (
        mock.patch.object(files, "can_reach", lambda _: arrow_has_the_storage),
        mock.patch.object(filesystem, "copy", wraps=filesystem.copy) as copy_spy,
    ):
        assert_rows_equal(
            ingest.ingest_archive_folder(spark, archive_dir, output.folder).select(
                "user_id"
            ),
            zip(range(7)),
        )
    assert copy_spy.call_count == n_copied
    corrupt_df = output.read("quarantine/archives").filter("reason = 'broken_archive'")
    assert_rows_equal(
        corrupt_df.selectExpr("substring_index(source, '/', -1)"),
        [("_cut.zip",), ("_empty.zip",)],
    )


def test_bom_prefix_yields_null_user_id_on_any_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "SPLIT_BYTES", 20)
    bom_line = "\ufeff1::2::3::4\n".encode()
    plain_line = b"5::2::3::4\r\n"
    texts = {
        "a 1.dat": bom_line * 2 + plain_line,
        "b.dat": plain_line + bom_line,
        "_c.dat": bom_line + plain_line,
    }
    gzipped = {f"{name}.gz": gzip.compress(text) for name, text in texts.items()}
    rating_dir = write_landing_files(tmp_path / "ratings", texts | gzipped)
    facts_df = ingest.ingest_text_folders(
        spark,
        rating_dir,
        write_landing_files(tmp_path / "movies", {"a.dat": b"2::T::G"}),
    )
    assert_rows_equal(
        facts_df, [(user, 2, 3.0, 4, "T", "G") for user in [None] * 8 + [5] * 6]
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    content=st.lists(st.sampled_from([b"\r", b"\n", b"a", b"\xff\x85"])).map(b"".join),
    step=st.integers(1, 9),
)
def test_file_splits_yield_each_line_exactly_once(tmp_path_factory, content, step):
    path = tmp_path_factory.mktemp("splits") / "_a.dat"
    path.write_bytes(content)
    splits = [
        {"source": path.as_uri(), "start": offset, "stop": offset + step}
        for offset in range(0, len(content), step)
    ]
    with mock.patch.object(files, "CHUNK_BYTES", 3):
        batches = list(files.split_lines([pa.RecordBatch.from_pylist(splits)]))
    assert [
        line for batch in batches for line in batch["line"].to_pylist()
    ] == content.splitlines()


def test_tsv_output_is_partitioned_by_file_and_preserves_line_order(spark, tmp_path):
    lines = [(n, f"file-{n % 2}.dat", f"{n}:::x" if n % 5 else "") for n in range(200)]
    output = Output(spark, str(tmp_path / "out"))
    ingest.rating_lines_to_tsv(
        spark, write_catalog(tmp_path / "in", rating_lines=lines), output.folder
    )
    tsv_dir = Path(output.versions("tsv").latest())
    for name in ("file-0.dat", "file-1.dat"):
        text = "".join(
            part.read_text()
            for part in sorted((tsv_dir / f"file_name={name}").glob("part-*"))
        )
        assert text.splitlines() == [
            line.replace("::", "\t")
            for _, file_name, line in lines
            if file_name == name
        ]
