import base64
import sys
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import piece_cache, plans
from tallyhouse.llm.bpe import Vocabulary, decode_ids, encode_and_decode, encode_texts
from tallyhouse.llm.pretokenizer import piece_starts
from tallyhouse.llm.ragged import Ragged
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_keeps_clashing_columns,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import bag, create_df

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARACTERS = "' \n\tstrevlmdS1²!é漢🙂\x1c\x85\xa0\0"
EDGE_CASE_TEXTS = st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=25), min_size=1)


@pytest.fixture(scope="module")
def ranks():
    content = Path(
        plans.tokenizer_file("byte_bpe_50k.tiktoken").removeprefix("file://")
    ).read_text()
    entries = map(str.split, content.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=400)
@given(EDGE_CASE_TEXTS)
def test_pretokenizer_matches_reference_regex(texts):
    text_bytes = Ragged.from_bytes(pa.array(texts))
    pieces = Ragged(
        text_bytes.values, np.append(piece_starts(text_bytes), len(text_bytes.values))
    ).to_bytes()
    expected = [
        piece.encode()
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert pieces.to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1) | EDGE_CASE_TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=300)
@given(EDGE_CASE_TEXTS, st.integers(1, 12))
def test_results_are_independent_of_window_size(
    vocabulary, expected_ids, texts, window_size
):
    ids = vocabulary.encode(pa.array(texts), window_bytes=window_size)
    assert ids.to_lists().to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids, window_ids=window_size).to_pylist() == [
        text.encode() for text in texts
    ]


def test_unicode_character_classes_match_tiktoken():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    all_chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    for prefix, pattern in (("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")):
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        pairs = Ragged.from_bytes(
            pa.array([prefix + character for character in all_chars])
        )
        is_same_piece = ~np.isin(pairs.offsets[:-1] + 1, piece_starts(pairs))
        expected = encoding.decode(encoding.encode_ordinary("".join(all_chars)))
        assert (
            "".join(all_chars[index] for index in np.flatnonzero(is_same_piece))
            == expected
        )


def test_full_cache_does_not_affect_encoding(ranks, expected_ids, monkeypatch):
    monkeypatch.setattr(piece_cache, "_MAX_PIECES", 20)
    vocabulary = Vocabulary(ranks)
    for text in (generate_text(seed, 60) for seed in range(5)):
        assert list(vocabulary.encode(pa.array([text])).values) == expected_ids(text)


def test_edge_case_documents_round_trip(spark, ranks, expected_ids):
    vocabulary = Vocabulary(ranks)
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    rows = decode_ids(
        encode_texts(create_documents_df(spark, EDGE_CASE_DOCS), vocabulary), vocabulary
    ).collect()
    assert bag((row.doc_id, row.text) for row in rows) == bag(EDGE_CASE_DOCS)
    assert_keeps_clashing_columns(rows)
    for row in rows:
        content = (row.text or "").encode()
        assert (row.ids, row.decoded) == (expected_ids(row.text), content)
        token_offsets = zip(row.ids, row.token_starts, strict=True)
        assert all(
            content.startswith(tokens_by_id[token_id], start)
            for token_id, start in token_offsets
        )


def test_handles_invalid_ids_invalid_utf8_and_empty_input(spark, ranks):
    vocabulary = Vocabulary(ranks)
    replacement_bytes = "\N{REPLACEMENT CHARACTER}".encode()
    ids_df = create_df(
        spark, "ids array<int>", [(None,), ([],), ([ranks[b"a"], None, -1, 10**6],)]
    )
    decoded_df = decode_ids(ids_df, vocabulary).select("decoded")
    assert bag(decoded_df) == bag([(b"",), (b"",), (b"a" + replacement_bytes * 3,)])
    # Deliberately invalid UTF-8 test input.
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    assert (
        encode_and_decode(invalid_utf8_df, vocabulary).select("decoded").first()[0]
        == b"a" + replacement_bytes
    )
    assert encode_and_decode(create_documents_df(spark, []), vocabulary).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_plan_matches_tiktoken(spark, larger_sample_dir, expected_ids):
    expected = []
    for doc_id, text in read_stored_rows(
        larger_sample_dir, "documents", "doc_id", "text"
    ):
        ids = np.array(expected_ids(text), "<u4")
        expected.append(
            (doc_id, len(ids), *(sha256(x).hexdigest() for x in (ids, text.encode())))
        )
    assert bag(plans.token_round_trip(spark, larger_sample_dir)) == bag(expected)
