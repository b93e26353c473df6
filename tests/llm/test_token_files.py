"""Test token files: lossless round trips, the file format and random-access reads."""

import io
import os
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.seekable import CorruptFileError, SeekableReader, write_seekable
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokenizing import Encoder
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

BYTE_BPE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = BYTE_BPE.with_name("word_bpe_49k.json")
TEXT_FRAGMENTS = [
    *"aZ7é漢🙂'.,!?<\n\t\r  \x85\x1c",
    " ",
    " ",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("file", [BYTE_BPE, WORD_BPE], ids=lambda file: file.name)
def test_encoder_matches_whole_text_tokenization(file):
    encoder = Encoder(file.read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(file))

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("most_known", [0, 3])
def test_encoder_returns_same_ids_when_cache_is_full(monkeypatch, most_known):
    monkeypatch.setattr("skyledger.llm.tokenizing._MOST_KNOWN_PIECES", most_known)
    encoder = Encoder(BYTE_BPE.read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(BYTE_BPE))
    for text in (
        "",
        "one two",
        f"{'long' * 20} two three four",
        "five four three two one",
        "one two",
    ):
        ids, _ = encoder.encode(pa.array([text.encode()]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_corrupt_frame_fails_only_overlapping_reads():
    content = np.random.default_rng(0).bytes(1000)
    sink = io.BytesIO()
    write_seekable(sink, [content[:30], b"", content[30:]], frame_bytes=128)
    # Deliberately corrupt one byte of the first frame.
    corrupted = bytearray(sink.getvalue())
    corrupted[50] ^= 1
    reader = SeekableReader(io.BytesIO(corrupted))
    assert reader.read(128, 872) == content[128:]
    for start, size in ((127, 2), (999, 2)):
        with pytest.raises(CorruptFileError):
            reader.read(start, size)
    with pytest.raises(CorruptFileError):
        SeekableReader(io.BytesIO(sink.getvalue()[:-1]))


@pytest.mark.parametrize(("end_id", "stored_as"), [(0, "<u2"), (70_000, "<u4")])
def test_documents_round_trip_in_sorted_order(spark, tmp_path, end_id, stored_as):
    rows = [
        *((i * 37 % 101, generate_text(i, i)) for i in range(101)),
        *EDGE_CASE_ROWS,
        (50, generate_text(0, 400_000)),
    ]
    write_token_files(
        documents(spark, rows, "shard"),
        str(tmp_path),
        BYTE_BPE,
        end_id,
        frame_bytes=1000,
    )

    tokenizer = Tokenizer.from_file(str(BYTE_BPE))
    rows.sort(
        key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    ids = [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)
        for _, text in rows
    ]
    expected = list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )
    actual = read_token_files(spark, str(tmp_path)).collect()
    assert Counter((*row[:3], tuple(row.ids)) for row in actual) == Counter(expected)

    requested_ids_df = spark.createDataFrame(
        [(7,), (7,), (903,), (123_456,)], "doc_id int"
    )
    selected_rows = read_token_files(
        spark, str(tmp_path), requested_ids_df, packed=True
    ).collect()
    assert sorted(
        (*row[:3], tuple(np.frombuffer(row.ids, "<u4"))) for row in selected_rows
    ) == [row for row in expected if row[0] in (7, 903)]

    compressed = b"".join(
        shard.read_bytes() for shard in sorted(tmp_path.glob("*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.array_equal(np.frombuffer(decompressed, stored_as), np.concatenate(ids))


def test_empty_table_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), BYTE_BPE, 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), BYTE_BPE, 0)
