"""Readers for folder trees of UTF-8 files, stored either raw or packed into Parquet.

Listing and opening millions of small files costs more than reading them, so large trees are best
stored *packed*: as Parquet rows of (file_path, modified_at, body). Every reader here supports both
formats through its `packed` argument.

Spark's file listing skips empty files and names that start with ``_`` or ``.``. The batch readers
include these files, except for job markers such as ``_SUCCESS``. Streaming reads still skip them.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.frames import empty_frame, repartition_small_scan
from tallyhouse.functions.text import lines as lines_of
from tallyhouse.functions.text import utf8_text
from tallyhouse.functions.times import from_epoch_millis, from_instant
from tallyhouse.sources.datasets import (
    PACKED_FILES_SCHEMA,
    PACKED_LINES_SCHEMA,
    create_file_stream_reader,
    stream_parquet,
)
from tallyhouse.storage import Storage

BINARY_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_JOB_MARKER_PATTERN = re.compile(
    r"(\A|/)(_SUCCESS\Z|_temporary/|_spark_metadata/|\.spark-staging-)"
)
_HIDDEN_PATH_PATTERN = re.compile(r"(\A|/)(\.|_[^/=]*(/|\Z))")
_MAX_HIDDEN_BYTES = 64 * 2**20


def _read_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the empty and hidden files that Spark's readers skip, in packed format."""
    storage = Storage(spark)
    skipped_files = [
        (path, n_bytes, mtime_ms)
        for path, n_bytes, mtime_ms in storage.files(folder)
        if (not n_bytes or _HIDDEN_PATH_PATTERN.search(path))
        and not _JOB_MARKER_PATTERN.search(path)
    ]
    if not skipped_files:
        return empty_frame(spark, PACKED_FILES_SCHEMA)
    if sum(n_bytes for _, n_bytes, _ in skipped_files) > _MAX_HIDDEN_BYTES:
        raise ValueError(
            f"{folder} has too much under names that start with _ or . to be read"
        )
    rows = [
        (path, mtime_ms, storage.read_bytes(f"{folder}/{path}"))
        for path, _, mtime_ms in skipped_files
    ]
    return spark.createDataFrame(
        rows, "file_path string, millis bigint, content binary"
    ).select(
        "file_path",
        from_epoch_millis(F.col("millis")).alias("modified_at"),
        utf8_text(F.col("content")).alias("body"),
    )


def _relative_path(spark: SparkSession, path: Column, folder: str) -> Column:
    root = Storage(spark).qualified(folder).rstrip("/")
    return F.substr(path, F.lit(len(root) + 2))


def _to_packed_format(binary_files: DataFrame, folder: str) -> DataFrame:
    return binary_files.select(
        _relative_path(binary_files.sparkSession, F.col("path"), folder).alias(
            "file_path"
        ),
        from_instant("modificationTime").alias("modified_at"),
        utf8_text(F.col("content")).alias("body"),
    )


def read_files(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Return one row (file_path, modified_at, body) per file. An unreadable body is null."""
    if packed:
        return repartition_small_scan(
            spark.read.schema(PACKED_FILES_SCHEMA).parquet(folder)
        )
    binary_files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return _to_packed_format(binary_files, folder).union(
        _read_skipped_files(spark, folder)
    )


def stream_files(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Stream new files from `folder` with the same schema as `read_files`."""
    if packed:
        return stream_parquet(spark, folder, PACKED_FILES_SCHEMA)
    binary_files = create_file_stream_reader(spark).load(
        folder, "binaryFile", BINARY_FILES_SCHEMA, recursiveFileLookup=True
    )
    return _to_packed_format(binary_files, folder)


def read_text(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read all text under `folder` into a ``text`` column, split only at line boundaries.

    Raw files are read line by line, so a file of any size can be split across tasks.
    """
    if packed:
        return read_files(spark, folder, packed).select(F.col("body").alias("text"))
    lines = spark.read.text(folder, recursiveFileLookup=True).toDF("text")
    return lines.union(_read_skipped_files(spark, folder).select("body"))


def read_numbered_lines(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row (file_path, line_no, raw_line) per line. Packed input already has this schema.

    Raw files are read in splits. Each split's first line number is the cumulative line count of
    the preceding splits, so no task has to read a whole file.
    """
    if packed:
        return spark.read.schema(PACKED_LINES_SCHEMA).parquet(folder)
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("raw_line"),
    )
    preceding_splits = (
        Window.partitionBy("uri")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = F.coalesce(F.sum("n_lines").over(preceding_splits), F.lit(0))
    line_offsets = (
        lines.groupBy("uri", "split")
        .agg(F.count("*").alias("n_lines"), F.min("row_id").alias("first_id"))
        .select("uri", "split", (lines_before - F.col("first_id")).alias("shift"))
    )
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    numbered_lines = lines.join(line_offsets, ["uri", "split"]).select(
        _relative_path(spark, path, folder).alias("file_path"),
        (F.col("row_id") + F.col("shift")).alias("line_no"),
        "raw_line",
    )
    skipped_lines = _read_skipped_files(spark, folder).select(
        "file_path", F.posexplode(lines_of("body"))
    )
    return numbered_lines.union(skipped_lines)
