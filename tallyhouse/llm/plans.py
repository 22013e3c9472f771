"""Predefined plans that run the corpus operators on a directory of datasets.

Each plan is a function of ``(spark, data_dir)``. Plans that can be expressed in SQL come with an
equivalent DuckDB query. Vocabulary files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import repartition_small_scan
from tallyhouse.llm.bpe import Vocabulary, encode_and_decode
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.extraction import extract_main_text, train_extractor
from tallyhouse.llm.language import identify_languages, train_language_profiles
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.neighbours import build_index, nearest_neighbours
from tallyhouse.llm.pii import find_personal_data
from tallyhouse.llm.pii_rules import KINDS
from tallyhouse.llm.quality import QualityModel, score_quality, train_quality
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.sources.datasets import dataset_path
from tallyhouse.storage import make_unique_path

MIN_QUALITY = 0.5
END_OF_DOCUMENT = 2


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` as stored."""
    return spark.read.parquet(dataset_path(data_dir, name))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the URI of a vocabulary file. A folder without a scheme is treated as a local path."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return (
        f"{folder}/{name}"
        if "://" in folder
        else f"file://{Path(folder, name).absolute()}"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given holdout fold. False if its id is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups = near_duplicate_groups(
        _texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    held_out = _in_fold(2, 4)
    profiles = train_language_profiles(
        read_corpus(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_languages(_texts(spark, data_dir), profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "match_length"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return remove_repeated_lines(_texts(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(
        _texts(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT row_no, is_item, id, len(words) AS n_words, unnest(range(1, len(words) + 1)) AS place,
           unnest(list_transform(range(1, len(words) + 1), lambda n: words[n : n + 9])) AS ahead
    FROM texts
), windows AS (
    SELECT DISTINCT coalesce(CAST(id AS VARCHAR), '') AS item_id, ahead FROM places
    WHERE is_item AND len(ahead) = least(n_words, 10)
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + len(windows.ahead))) AS word_no
    FROM (SELECT row_no, place, ahead[:width] AS ahead
          FROM places, (SELECT DISTINCT len(ahead) AS width FROM windows) WHERE NOT is_item)
    JOIN windows USING (ahead)
), totals AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_no) WHERE NOT is_item
"""


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new token files and return each document's offset, token count and checksum."""
    output_dir = make_unique_path(spark, "token-files")
    docs = read_corpus(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT
    )
    checksum = F.crc32("packed_ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the rule-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on the stored labels, holding out one third."""
    return train_quality(
        docs, read_corpus(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    model = quality_model(spark, read_corpus(spark, data_dir, "documents"), data_dir)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return score_quality(_texts(spark, data_dir), model).select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text with a model trained on pages that mark it explicitly."""
    pages = read_corpus(spark, data_dir, "pages")
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    extracted = extract_main_text(repartition_small_scan(pages), train_extractor(pages))
    return extracted.select("page_id", "url", "text", n_chars)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def with_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add each text's byte-level BPE token ids, with digests of the ids and the decoded text."""
    vocabulary = Vocabulary.read(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encode_and_decode(docs, vocabulary).withColumns(digests).drop("decoded")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the ids and the decoded text."""
    return with_tokens(spark, _texts(spark, data_dir)).drop("text", "packed_ids")
