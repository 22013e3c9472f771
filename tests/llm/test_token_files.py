import random
from pathlib import Path
from types import SimpleNamespace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import plans
from tallyhouse.llm.token_files import (
    _CachingEncoder,
    _file_system,
    read_token_files,
    write_token_files,
)
from tests.llm.support import EDGE_CASE_DOCS, create_documents_df, read_stored_rows
from tests.support import bag

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


def encode_full_texts(texts, tokenizer_name=BYTE_LEVEL_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(
        plans.tokenizer_file(tokenizer_name).removeprefix("file://")
    )
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "name, end_id", [(BYTE_LEVEL_TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_round_trips_edge_case_rows(spark, tmp_path, name, end_id):
    rng = random.Random(5)
    fragments = [*"aZ9 \n\t.'sé漢\x1c\x85\xa0@[`{", "  ", "'re", "'l", "\r\n"]
    rows = [
        *EDGE_CASE_DOCS,
        *((n, "".join(rng.choices(fragments, k=n % 40))) for n in range(800)),
    ]
    output_dir = tmp_path / "token files 100%"
    manifest_df = write_token_files(
        create_documents_df(spark, rows),
        str(output_dir),
        plans.tokenizer_file(name),
        end_id,
        n_shards=5,
    )
    results = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    token_ids = [tuple(np.frombuffer(row.packed_ids, "<u4")) for row in results]
    expected = encode_full_texts((text for _, text in rows), name)
    assert bag(zip((row.doc_id for row in results), token_ids)) == bag(
        (doc_id, (*expected_ids, end_id))
        for (doc_id, _), expected_ids in zip(rows, expected)
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in results] == [*non_null_doc_ids, None, None]

    shards = manifest_df.orderBy("shard").collect()
    memmaps = [
        np.memmap(output_dir / f"{shard.name}.tokens", shard.dtype, "r")
        for shard in shards
    ]
    token_stream = np.concatenate(memmaps)
    assert len(shards) == 5 and len(token_stream) == sum(map(len, token_ids))
    assert [
        tuple(token_stream[row.start : row.start + row.n_tokens]) for row in results
    ] == token_ids


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoding_is_independent_of_window_size(name):
    encoder = _CachingEncoder(
        Path(plans.tokenizer_file(name).removeprefix("file://")).read_text()
    )
    rng = random.Random(6)
    fragments = [*"aZ9 \n.'sé漢\xa0", "  ", "'re", " the"]
    texts = ["".join(rng.choices(fragments, k=n % 60)) for n in range(120)]
    for window_bytes in (1, 7, 50):
        token_ids = encoder.encode(pa.array(texts), window_bytes=window_bytes)
        assert token_ids.to_lists().to_pylist() == encode_full_texts(texts, name)


def test_ignores_orphan_files_and_detects_truncated_shards(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, "a b c")])
    tokenizer_path = plans.tokenizer_file(BYTE_LEVEL_TOKENIZER_FILE)
    (shard,) = write_token_files(docs_df, str(tmp_path), tokenizer_path, 2).collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer_path, 2)
    # Simulate an orphan file left by a failed task, then a truncated shard.
    (tmp_path / "shard-00000-lost.tokens").write_bytes(b"half")
    assert read_token_files(spark, str(tmp_path)).count() == 1
    (tmp_path / f"{shard.name}.tokens").write_bytes(b"\0\0")
    with pytest.raises(Exception, match="shorter than its manifest"):
        read_token_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "folder, uri",
    [
        ("s3a://bucket/my tokens", "s3://bucket/my%20tokens"),
        ("hdfs://names:8020/s3a:/tokens", "hdfs://names:8020/s3a:/tokens"),
    ],
)
def test_converts_hadoop_paths_to_arrow_uris(monkeypatch, folder, uri):
    # The bucket and host are placeholders and are never accessed.
    monkeypatch.setattr(
        "tallyhouse.llm.token_files.FileSystem", SimpleNamespace(from_uri=str)
    )
    assert _file_system(folder) == uri


def test_empty_table(spark, output):
    write_token_files(
        create_documents_df(spark, []),
        output,
        plans.tokenizer_file(BYTE_LEVEL_TOKENIZER_FILE),
        2,
    )
    assert read_token_files(spark, output).collect() == []


def test_plan_matches_reference_tokenizer(spark, sample_dir):
    rows = sorted(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    expected = []
    start = 0
    for (doc_id, _), token_ids in zip(
        rows, encode_full_texts(text for _, text in rows)
    ):
        expected.append(
            (doc_id, start, len(token_ids) + 1, crc32(np.array([*token_ids, 2], "<u4")))
        )
        start += len(token_ids) + 1
    assert bag(plans.token_files(spark, sample_dir)) == bag(expected)
