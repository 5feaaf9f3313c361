"""Test that token files round-trip the tokenizer's output exactly."""

import random
import zlib
from itertools import accumulate
from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from ratewise.llm import jobs
from ratewise.llm.kernels import encoding, token_parts
from ratewise.llm.token_files import (
    INDEX_BYTES_PER_DOCUMENT,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

EDGE_CASE_PIECES = [*"  \n\t\r\x1c\x85\xa0\u1680\u2003\u205f\u3000aàß×7!.'日", "'s"]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return encoding.Encoder(Tokenizer.from_file(tokenizer_file).to_str(), "<u2")


def encode_with_eos(tokenizer, text, end_id=0):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def assert_token_files_match(spark, folder, documents, tokenizer_file, end_id=0):
    stored_rows = read_token_files(spark, str(folder)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, encode_with_eos(tokenizer, text, end_id)) for doc_id, text in documents
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([*EDGE_CASE_PIECES, "<|endoftext|>"])).map("".join)
        | st.text(),
        max_size=5,
    ),
    cache_bytes=st.sampled_from([0, 1 << 20]),
)
def test_per_word_encoding_matches_tokenizer(encoder, texts, cache_bytes):
    with mock.patch.object(encoding, "MAX_CACHE_BYTES", cache_bytes):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.by_word
    assert [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])] == [
        encode_with_eos(encoder.tokenizer, text)[:-1] for text in texts
    ]


@pytest.mark.parametrize(
    "name, end_id, dtype",
    [(jobs.TOKENIZER_FILE, 0, "<u2"), ("word_bpe_49k.json", 70_000, "<u4")],
)
def test_edge_case_rows_round_trip_in_order_across_parts(
    spark, tokenizer_dir, tmp_path, name, end_id, dtype
):
    rng = random.Random(1)
    output_dir = tmp_path / "with space"
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((rng.randrange(100), prose(rng, 20)) for _ in range(100)),
    ]
    documents_df = with_conflicting_columns(table(spark, documents), "part", "origin")
    manifest = write_token_files(
        documents_df,
        str(output_dir),
        str(tokenizer_dir / name),
        end_id,
        part_bytes=100_000,
    ).collect()
    assert len(manifest) > 2 and {part.dtype for part in manifest} == {dtype}
    assert_token_files_match(
        spark, output_dir, documents, str(tokenizer_dir / name), end_id
    )

    stem = output_dir / manifest[0].name
    tokens = np.memmap(f"{stem}.tokens", dtype, "r")
    offsets = np.memmap(f"{stem}.offsets", "<u8", "r")
    assert offsets[-1] == len(tokens) and set(tokens[offsets[1:] - 1]) == {end_id}


def test_part_sizes_are_balanced_despite_skew_and_duplicates(
    spark, tokenizer_file, tmp_path
):
    short_text = "Yes."
    long_text = prose(random.Random(2), 2_000)
    documents = [
        (n, short_text if n < 40_000 else long_text) for n in range(40_400)
    ] + [(7, long_text)] * 200
    manifest = write_token_files(
        table(spark, documents), str(tmp_path), tokenizer_file, part_bytes=700_000
    ).collect()
    n_short, n_long = (
        len(encode_with_eos(Tokenizer.from_file(tokenizer_file), text))
        for text in (short_text, long_text)
    )
    stored = read_token_files(spark, str(tmp_path)).drop("ids").sort("start").toPandas()
    assert stored.doc_id.tolist() == sorted(doc_id for doc_id, _ in documents)
    assert (stored.start == stored.n_tokens.cumsum() - stored.n_tokens).all()
    text_bytes = (
        stored.n_tokens.map({n_short: len(short_text), n_long: len(long_text.encode())})
        + INDEX_BYTES_PER_DOCUMENT
    )
    sizes = text_bytes.groupby(
        np.searchsorted(sorted(part.base for part in manifest), stored.start, "right")
    ).sum()
    assert (
        sizes.tolist() == pytest.approx([sizes.mean()] * len(manifest), rel=0.03)
        and sizes.max() < 720_000
    )


@pytest.mark.parametrize("special_as_text, n_ends", [(False, 2), (True, 1)])
def test_literal_eos_token_can_be_encoded_as_text(
    spark, tokenizer_file, tmp_path, special_as_text, n_ends
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    text = "Texts end in <|endoftext|>, they say."
    end_id = tokenizer.token_to_id("<|endoftext|>")
    documents_df = table(spark, [(1, text)])
    write_token_files(
        documents_df,
        str(tmp_path),
        tokenizer_file,
        end_id,
        special_as_text=special_as_text,
    )
    ids = np.frombuffer(
        read_token_files(spark, str(tmp_path)).first().ids, "<u4"
    ).tolist()
    assert ids.count(end_id) == n_ends
    assert tokenizer.decode(ids[:-1], skip_special_tokens=False) == text


def test_empty_input_writes_empty_corpus(spark, tokenizer_file, tmp_path):
    assert write_token_files(table(spark, []), str(tmp_path), tokenizer_file).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_failed_task_attempt_is_ignored_and_truncated_file_raises(
    spark, tokenizer_file, tmp_path, monkeypatch
):
    write_part = token_parts.write_part
    documents = [(1, "One."), (2, "Two.")]

    def fail_first_attempt(batches, **kwargs):
        written = list(write_part(batches, **kwargs))
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("made-up outage")
        yield from written

    monkeypatch.setattr(token_parts, "write_part", fail_first_attempt)
    [part] = write_token_files(
        table(spark, documents), str(tmp_path), tokenizer_file
    ).collect()
    assert len(list(tmp_path.glob("*.tokens"))) == 2
    assert_token_files_match(spark, tmp_path, documents, tokenizer_file)

    (tmp_path / f"{part.name}.tokens").write_bytes(b"\0\0")
    with pytest.raises(Exception, match="that the manifest lists"):
        read_token_files(spark, str(tmp_path)).collect()


def test_job_reports_offset_length_and_checksum_per_document(spark, data_dir, encoder):
    documents = pd.read_parquet(f"{data_dir}/documents.parquet").sort_values("doc_id")
    ids = [
        np.array(encode_with_eos(encoder.tokenizer, text), "<u4")
        for text in documents.text
    ]
    expected = zip(
        documents.doc_id,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_rows_equal(jobs.encode_corpus(spark, data_dir), expected)
