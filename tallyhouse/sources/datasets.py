"""Schemas and readers for the plans' input datasets. All timestamps are in UTC."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.storage import Storage

PACKED_FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, body string"
PACKED_LINES_SCHEMA = "file_path string, line_no bigint, raw_line string"

SCHEMAS = {
    "socket_lines": (
        "conn_id bigint, line_no bigint, drop_no int, received_at timestamp_ntz,"
        " sent_at timestamp_ntz, line string"
    ),
    "text_files": PACKED_FILES_SCHEMA,
    "user_files": PACKED_FILES_SCHEMA,
    "user_dump_lines": PACKED_LINES_SCHEMA,
    "topic_records": (
        "topic string, partition_no bigint, offset_no bigint, logged_at timestamp_ntz,"
        " time_type int, msg_key binary, msg_value binary"
    ),
    "offset_commits": (
        "group_name string, topic string, partition_no bigint, next_offset bigint,"
        " committed_at timestamp_ntz"
    ),
    "db_users": (
        "user_id bigint, user_name string, sex string, age decimal(3,0), merged_into bigint,"
        " is_closed string, remarks string, updated_at timestamp_ntz"
    ),
    "stored_users": (
        "user_id bigint, user_name string, sex string, age int, updated_at timestamp_ntz"
    ),
    "stored_actions": (
        "action_id string, user_name string, action_type string, amount bigint,"
        " acted_at timestamp_ntz, log_day date"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

_STEP_BYTES_PER_CORE = 256 * 2**20


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of dataset `name`, either a Parquet file or a folder of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored dataset as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored dataset as a stream."""
    return stream_parquet(spark, dataset_path(data_dir, name), SCHEMAS[name])


def create_file_stream_reader(
    spark: SparkSession, whole_arrivals: bool = False
) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in micro-batches of bounded size.

    With `whole_arrivals`, each micro-batch reads all new files instead. This is required for jobs
    whose results depend on micro-batch boundaries.
    """
    max_batch_bytes = _STEP_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # By default, Spark ignores new files modified over a week before the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if whole_arrivals
        else reader.option("maxBytesPerTrigger", max_batch_bytes)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, whole_arrivals: bool = False
) -> DataFrame:
    """Stream a Parquet file, or the Parquet files that appear in a folder."""
    if Storage(spark).is_file(path):
        # The file source requires a folder or a glob, so build a glob matching only this file.
        folder, name = posixpath.split(re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path))
        path = posixpath.join(folder, f"{{{name}}}")
    return create_file_stream_reader(spark, whole_arrivals).schema(schema).parquet(path)
