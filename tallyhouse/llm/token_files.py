"""Read and write a tokenized corpus as flat binary files that training jobs can memory-map.

Documents are range-partitioned by id into shards of three headerless, little-endian files:

``NAME.tokens``
    all token ids, as uint16 if the vocabulary fits and uint32 otherwise
``NAME.offsets``
    the uint64 start offset of each document in tokens, followed by the total token count
``NAME.documents``
    the int64 id of each document; documents with null ids come last and have no entry

The ``manifest`` Parquet directory lists the shards in order, each with its ``base``, the total token
count of all preceding shards. It is written last and references only files from successful tasks.
Each task attempt uses a unique file name, so a lost executor cannot corrupt a shard.
"""

import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from contextlib import ExitStack
from functools import cached_property
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.frames import materialize
from tallyhouse.llm.piece_cache import PieceCache
from tallyhouse.llm.ragged import Ragged, lengths_to_offsets
from tallyhouse.llm.segments import SEGMENT_BYTES
from tallyhouse.llm.tasks import Columns, map_batches, text_chunks, sanitize_text
from tallyhouse.storage import Storage

_SHARD_SCHEMA = (
    "shard int, name string, dtype string, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary"
_TOKENS_PER_READ = 2**20
_PIECES_PER_CALL = 256
_SPACE_BEFORE_PRINTABLE = re.compile(b" [!-~]")
_HADOOP_S3 = re.compile(r"\As3[an]:")
_MODEL_EXTRAS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")


def _safe_split_points(content: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed byte-level token boundaries, excluding two bytes at each end."""
    is_visible = (content > 0x20) & (content < 0x7F)
    is_letter = ((content | 0x20) >= ord("a")) & ((content | 0x20) <= ord("z"))
    current = slice(2, -2)
    before = slice(1, -3)
    after = slice(3, -1)
    at_space = (content[current] == ord(" ")) & (is_visible[before] | is_visible[after])
    after_word = is_letter[before] & ~is_letter[current] & (content[current] < 0x80)
    at_line_start = (
        is_visible[:-4] & (content[before] == ord("\n")) & is_visible[current]
    )
    return at_space | after_word | at_line_start


class _CachingEncoder:
    """Wrap a Hugging Face tokenizer with a cache so each distinct word is encoded only once."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        self._splits_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not any(map(config["model"].get, _MODEL_EXTRAS))
            and all(token["special"] for token in config.get("added_tokens", []))
            and all(byte in vocabulary for byte in ByteLevel.alphabet())
        )
        self.greatest_id = max(vocabulary.values())
        self._token_lengths = np.zeros(self.greatest_id + 1, np.int32)
        self._token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._piece_starts, self._encode_new)

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _ids_of_words(self, words: list[bytes]) -> list[bytes]:
        """Encode space-prefixed words as a single text for speed, then split the ids by word."""
        (ids,) = self._ids([b"".join(words)])
        token_offsets = lengths_to_offsets(
            self._token_lengths[np.frombuffer(ids, np.uint32)]
        )
        bounds = 4 * np.searchsorted(
            token_offsets, lengths_to_offsets(list(map(len, words)))
        )
        return [ids[start:stop] for start, stop in pairwise(bounds.tolist())]

    def _encode_new(self, pieces: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            words = (
                list(filter(_SPACE_BEFORE_PRINTABLE.match, batch))
                if self._splits_words
                else []
            )
            ids_by_piece = dict(zip(words, self._ids_of_words(words)))
            remaining = [piece for piece in batch if piece not in ids_by_piece]
            ids_by_piece.update(zip(remaining, self._ids(remaining)))
            yield from map(ids_by_piece.get, batch)

    def _piece_starts(self, texts: Ragged) -> np.ndarray:
        is_start = np.zeros(len(texts.values) + 1, bool)
        if self._splits_words:
            is_start[2:-3] = _safe_split_points(texts.values)
        is_start[texts.offsets] = True
        return np.flatnonzero(is_start[:-1])

    def encode(self, texts: pa.Array, window_bytes: int = SEGMENT_BYTES) -> Ragged:
        return self._cache.encode(texts, window_bytes)


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(_HADOOP_S3.sub("s3:", uri), safe="/:@"))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    output_dir: str,
    encoder: _CachingEncoder,
    eos_id: int,
) -> Iterator[Columns]:
    chunks = text_chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:05}-{uuid.uuid4().hex[:12]}"
    dtype = "<u2" if max(encoder.greatest_id, eos_id) < 2**16 else "<u4"
    (fs, path), n_documents, n_tokens = _file_system(output_dir), 0, 0
    with ExitStack() as stack:
        tokens_file, offsets_file, documents_file = (
            stack.enter_context(fs.open_output_stream(f"{path}/{name}.{extension}"))
            for extension in ("tokens", "offsets", "documents")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            token_ids = encoder.encode(chunk["text"])
            end_offsets = n_tokens + np.cumsum(token_ids.lengths + 1)
            tokens_file.write(
                np.insert(token_ids.values.astype(dtype), token_ids.offsets[1:], eos_id)
            )
            offsets_file.write(end_offsets.astype("<u8"))
            documents_file.write(
                chunk["id"].drop_null().to_numpy().astype("<i8").tobytes()
            )
            n_documents, n_tokens = n_documents + len(chunk), int(end_offsets[-1])
    yield [shard_id], [name], [dtype], [n_documents], [n_tokens]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    id_column: str = "doc_id",
    text: str = "text",
    n_shards: int | None = None,
) -> DataFrame:
    """Tokenize documents, write them to a new directory by ascending id, and return the manifest.

    `tokenizer_file` is a Hugging Face tokenizer JSON file. `eos_id` is appended to each document.
    No other special tokens are added, and special token strings in the input are encoded as plain
    text. Null text is treated as empty. Every row is a document: null ids sort last, and ties are
    broken by text hash.

    Executors write through Arrow, so `output_dir` must be mounted on all of them or be on HDFS, S3
    or GCS. If `n_shards` is omitted, the session's shuffle settings determine the shard count.
    """
    if not 0 <= eos_id < 2**32:
        raise ValueError(f"the end id must be an unsigned 32-bit integer, not {eos_id}")
    storage = Storage(docs.sparkSession)
    output_dir = storage.qualified(output_dir)
    if storage.exists(f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} holds token files already")
    storage.make_folder(output_dir)
    encoder = docs.sparkSession.sparkContext.broadcast(
        _CachingEncoder(storage.read_text(tokenizer_file))
    )

    df = docs.select(
        F.col(id_column).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    sort_keys = [F.asc_nulls_last("id"), F.xxhash64("text")]
    partitioned_df = df.repartitionByRange(
        *([n_shards] if n_shards else []), *sort_keys
    )
    shards = map_batches(
        partitioned_df.sortWithinPartitions(*sort_keys),
        _SHARD_SCHEMA,
        lambda batches: _write_shard(batches, output_dir, encoder.value, eos_id),
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    return materialize(shards.withColumn("base", base_offset), f"{output_dir}/manifest")


def _file_reader(input_dir: str, name: str, dtype: str, stack: ExitStack):
    """Return a function that reads a range of `dtype` values from a file, memory-mapped if local."""
    fs, path = _file_system(input_dir)
    opener = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    file = stack.enter_context(opener(f"{path}/{name}"))
    itemsize = np.dtype(dtype).itemsize

    def read_range(start: int, stop: int) -> np.ndarray:
        start, stop = (
            min(int(index) * itemsize, file.size()) for index in (start, stop)
        )
        file.seek(start)
        return np.frombuffer(file.read_buffer(stop - start), dtype)

    return read_range


def _read_shard(input_dir: str, shard: dict) -> Iterator[Columns]:
    with ExitStack() as stack:
        read_tokens = _file_reader(
            input_dir, f"{shard['name']}.tokens", shard["dtype"], stack
        )
        read_offsets = _file_reader(input_dir, f"{shard['name']}.offsets", "<u8", stack)
        read_documents = _file_reader(
            input_dir, f"{shard['name']}.documents", "<i8", stack
        )
        offsets = read_offsets(0, shard["n_documents"] + 1).view("<i8")
        split_points = [
            *range(0, shard["n_tokens"], _TOKENS_PER_READ),
            shard["n_tokens"],
        ]
        for start, stop in pairwise(np.unique(np.searchsorted(offsets, split_points))):
            bounds = offsets[start : stop + 1]
            token_ids = Ragged(
                read_tokens(bounds[0], bounds[-1]).astype("<u4"), bounds - bounds[0]
            )
            if (
                len(token_ids) != stop - start
                or len(token_ids.values) != token_ids.offsets[-1]
            ):
                raise OSError(
                    f"{shard['name']} in {input_dir} is shorter than its manifest says"
                )
            non_null_ids = pa.array(read_documents(start, stop).copy())
            doc_ids = pa.concat_arrays(
                [
                    non_null_ids,
                    pa.nulls(len(token_ids) - len(non_null_ids), non_null_ids.type),
                ]
            )
            yield doc_ids, shard["base"] + bounds[
                :-1
            ], token_ids.lengths, token_ids.to_bytes()


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files shard by shard as ``(doc_id, start, n_tokens, packed_ids)``.

    ``start`` is the document's global token offset. Token ids, including the EOS id, are packed as
    little-endian uint32.
    """
    input_dir = Storage(spark).qualified(input_dir)
    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{input_dir}/manifest"
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(input_dir, shard)

    shards = manifest.repartition(max(manifest.count(), 1))
    return map_batches(shards, _DOCUMENT_SCHEMA, read_shards)
