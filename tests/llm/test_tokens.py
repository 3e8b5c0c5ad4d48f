"""Test token counts and token files against the tokenizers library, and verify lossless round trips."""

import io
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import encoding, planes
from forecourt.llm.token_counts import BytePairVocabulary, count_tokens
from forecourt.llm.token_files import read_token_files, write_token_files
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_passthrough_columns_preserved,
    documents,
    random_text,
    tokenizer_file,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

TEXT_FRAGMENTS = [
    *"'stremvldA1!  \n\t\r\x0b\x1c\x85\xa0\u3000\x00\x01é\u0301Σİ中😀٣",
    "'re",
    "'ll",
    "aaaa",
    "====",
    " the",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|endoftext"]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=8,
)


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    texts = [
        random_text(rng, rng.randint(1, 300), rng.choice(["aa", "bb", "cc"]))
        for _ in range(200)
    ]
    texts += [
        None,
        "",
        " ",
        "a<|endoftext|>b",
        "a" * 50_001,
        "".join(random_text(rng, 3000).split()),
        random_text(rng, 40_000),
    ]
    return [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        (None, "no id"),
        (900, "twice"),
        (900, "twice"),
    ]


def test_vectorized_bpe_counts_match_reference_tokenizer():
    vocabulary, tokenizer = BytePairVocabulary.load(
        path := tokenizer_file(BYTE_LEVEL)
    ), Tokenizer.from_file(path)

    @settings(deadline=None, max_examples=400)
    @given(EDGE_CASE_TEXTS)
    def check(texts):
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert vocabulary.count(pa.array(texts)).to_pylist() == expected

    check()


def test_counts_tokens_for_every_row(spark, rows):
    result = count_tokens(documents(spark, rows), tokenizer_file(BYTE_LEVEL)).collect()
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(len, reference_token_ids(BYTE_LEVEL, (text for _, text in rows))),
    )
    assert_same_rows([(row.doc_id, row.n_tokens) for row in result], expected)
    assert_passthrough_columns_preserved(result)


def test_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairVocabulary.load(tokenizer_file(WORD_LEVEL))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = encoding.TextEncoder(tokenizer.to_str())

    @settings(deadline=None, max_examples=300)
    @given(EDGE_CASE_TEXTS)
    def check(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    check()


def test_token_files_round_trip_all_ids_in_order(spark, rows, tmp_path):
    write_token_files(
        documents(spark, rows),
        tmp_path,
        tokenizer_file(WORD_LEVEL),
        70_000,
        block_ids=1000,
        file_ids=1,
    )
    (tmp_path / "tokens-000000-0000-leftover.planes").write_bytes(
        b"as if from a lost task"
    )
    result = sorted(
        read_token_files(spark, tmp_path).collect(), key=lambda row: row.start
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    expected = [
        [*ids, 70_000]
        for ids in reference_token_ids(WORD_LEVEL, (text for _, text in sorted_rows))
    ]
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in sorted_rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in result] == expected
    assert [row.start + row.n_tokens for row in result] == np.cumsum(
        [len(ids) for ids in expected]
    ).tolist()


def test_plane_files_support_random_access_compression_and_corruption_detection():
    ids = np.append(
        np.random.default_rng(0).integers(0, 50_000, 100_000), 2**32 - 1
    ).astype(np.uint32)
    data = b"".join(
        planes.encode_file(ids, pa.table({"doc_id": [1], "n_tokens": [len(ids)]}), 4096)
    )
    assert len(data) < 0.52 * ids.nbytes

    def open_plane_file(content):
        return planes.PlaneFile(pa.PythonFile(io.BytesIO(content), "r"))

    for start, stop in [
        (0, 0),
        (0, len(ids)),
        (4095, 4097),
        (8192, 12_288),
        (len(ids) - 1, len(ids)),
    ]:
        assert (
            open_plane_file(data).ids(start, stop).tolist() == ids[start:stop].tolist()
        )
    # Deliberately corrupted copies.
    with pytest.raises(ValueError, match="complete"):
        open_plane_file(data[:-1])
    with pytest.raises(zstandard.ZstdError):
        open_plane_file(data[:100] + bytes([data[100] ^ 1]) + data[101:]).ids(0, 1)
