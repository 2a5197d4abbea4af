"""Tests for encoding, decoding and token files, using the tokenizers library as the reference."""

from __future__ import annotations

import functools
import hashlib
import io
import json
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import chunked_bpe, queries, token_files, tokenizer
from tests.llm import samples
from tests.llm.samples import to_multiset, make_docs_df

BYTE_TOKENIZER_PATH = tokenizer.get_tokenizer_path(queries.BYTE_TOKENIZER)
WORD_TOKENIZER_PATH = tokenizer.get_tokenizer_path(queries.WORD_TOKENIZER)

FRAGMENTS = [
    *" \n\t\r.,'!<0éÉİıΣß×́ \u0085 　 \x1c\x00日😀",
    *(
        "  ",
        "'s",
        "'ll",
        "the",
        "The",
        "ing",
        "aaaaaaaaaaaaaaa",
        "Привет",
        "<|endoftext|>",
    ),
]
PIECES = st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")
TEXTS = st.lists(PIECES, max_size=25).map("".join)


@functools.cache
def library(path):
    return Tokenizer.from_file(path)


def get_reference_token_ids(text, path=BYTE_TOKENIZER_PATH):
    return library(path).encode(text or "", add_special_tokens=False).ids


@functools.cache
def encoder(path):
    return tokenizer.Encoder(Path(path).read_text())


@pytest.mark.parametrize("path", [BYTE_TOKENIZER_PATH, WORD_TOKENIZER_PATH])
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXTS, max_size=20))
def test_batch_encoding_matches_reference(path, texts):
    actual = encoder(path).encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [get_reference_token_ids(text, path) for text in texts]


@pytest.mark.parametrize("path", [BYTE_TOKENIZER_PATH, WORD_TOKENIZER_PATH])
def test_low_code_point_encoding_matches_reference(path):
    texts = [f"{c}a{c} {c}. x{c}\n{c}" for c in map(chr, range(0x600))]
    assert encoder(path).encode(pa.array(texts)).to_pylist() == [
        get_reference_token_ids(t, path) for t in texts
    ]
    assert (
        len(
            encoder(path).word_offsets(
                np.frombuffer(b"a b", np.uint8), np.array([0, 3])
            )
        )
        == 3
    )


def test_unsupported_tokenizer_falls_back_to_library():
    spec = json.loads(Path(BYTE_TOKENIZER_PATH).read_text())
    spec["pre_tokenizer"]["use_regex"] = False
    fallback_encoder = tokenizer.Encoder(json.dumps(spec))
    text = "It's a test.\n\nOf words, 12"
    assert (
        fallback_encoder.encode(pa.array([text]))[0].as_py()
        == fallback_encoder.library.encode(text).ids
    )


@pytest.mark.parametrize("options", [{}, {"chunk_bytes": 40, "block_bytes": 30_000}])
def test_chunked_encoding_matches_full_text_encoding(spark, options):
    docs = samples.make_edge_case_docs()
    rows = chunked_bpe.encode(
        make_docs_df(spark, docs), BYTE_TOKENIZER_PATH, with_decoded=True, **options
    ).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in rows
    ) == Counter(
        (doc_id, tuple(get_reference_token_ids(text)), text or "")
        for doc_id, text in docs
    )


def test_detects_shared_chunks_regardless_of_offset(spark):
    passage = samples.generate_text(0, 300)
    docs = [
        (1, passage),
        (2, f"{samples.generate_text(1, 33)} {passage}"),
        (3, samples.generate_text(2, 300)),
    ]
    encoded_df = chunked_bpe.encode(
        make_docs_df(spark, docs),
        BYTE_TOKENIZER_PATH,
        chunk_bytes=100,
        block_bytes=1000,
    )
    shared_counts = dict(encoded_df.select("doc_id", "n_shared").collect())
    assert shared_counts[1] == shared_counts[2] > 5 and shared_counts[3] == 0


def test_decode_handles_edge_case_token_ids(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [None, 64, 99_999]),
        (4, get_reference_token_ids("😀")[:1]),
        (None, [50256]),
    ]
    decoded_df = chunked_bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), BYTE_TOKENIZER_PATH
    )
    assert dict(decoded_df.collect()) == {
        1: "",
        2: "",
        3: "a",
        4: "�",
        None: "<|endoftext|>",
    }


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="lossless"):
        chunked_bpe.encode(make_docs_df(spark, []), WORD_TOKENIZER_PATH)


def test_empty_input(spark, tmp_path):
    data_dir = samples.write_data_dir(tmp_path, documents=samples.make_doc_table([]))
    assert queries.bpe_round_trip(spark, data_dir).count() == 0
    assert queries.stored_tokens(spark, data_dir).count() == 0


def test_token_queries_match_reference_on_sample_data(spark, sample_dir):
    table = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    expected_round_trip = Counter()
    expected_stored = Counter()
    start = 0
    for doc_id, text in zip(table["doc_id"], table["text"]):
        ids = get_reference_token_ids(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), text)
        )
        expected_round_trip[(doc_id, len(ids), *digests)] += 1
        expected_stored[
            doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4"))
        ] += 1
        start += len(ids) + 1
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == expected_round_trip
    assert to_multiset(queries.stored_tokens(spark, sample_dir)) == expected_stored


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_files_round_trip_in_id_order(spark, tmp_path, end_id):
    docs = samples.make_edge_case_docs()
    output_dir = str(tmp_path / "with space")
    token_files.write(
        make_docs_df(spark, docs),
        output_dir,
        BYTE_TOKENIZER_PATH,
        end_id,
        docs_per_file=7,
    )
    rows = token_files.read(spark, output_dir).orderBy("start").collect()
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(
        (doc_id, np.array([*get_reference_token_ids(text), end_id], "<u4").tobytes())
        for doc_id, text in docs
    )
    non_null_ids = sorted(doc_id for doc_id, _ in docs if doc_id is not None)
    assert [row.doc_id for row in rows] == [None] * 3 + non_null_ids
    assert [row.start for row in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[
        :-1
    ].tolist()
    with pytest.raises(FileExistsError):
        token_files.write(make_docs_df(spark, docs), output_dir, BYTE_TOKENIZER_PATH)


def test_reads_only_requested_frames(spark, tmp_path):
    docs = [(n, samples.generate_text(n, 200)) for n in range(4)]
    token_files.write(make_docs_df(spark, docs), str(tmp_path), BYTE_TOKENIZER_PATH)
    (token_file,) = tmp_path.glob("*.zst")
    content = bytearray(token_file.read_bytes())
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(content), read_across_frames=True
    )
    expected_ids = [
        token_id for _, text in docs for token_id in [*get_reference_token_ids(text), 0]
    ]
    assert np.frombuffer(reader.read(), "<u2").tolist() == expected_ids

    # Deliberately corrupt the first document's frame.
    content[40] ^= 0xFF
    token_file.write_bytes(content)
    assert to_multiset(
        token_files.read(spark, str(tmp_path), [3, 1, 77]), "doc_id"
    ) == {(1,): 1, (3,): 1}
    with pytest.raises(Exception, match="Frame 0 is damaged"):
        token_files.read(spark, str(tmp_path)).collect()
