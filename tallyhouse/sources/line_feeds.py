"""Streaming text sources with the same (line, received_at) schema as stored captures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import from_instant
from tallyhouse.sources.datasets import create_file_stream_reader


def normalize_socket_rows(socket_df: DataFrame) -> DataFrame:
    """Convert (value, timestamp) rows from Spark's socket source to (line, received_at)."""
    return socket_df.select(
        F.col("value").alias("line"), from_instant("timestamp").alias("received_at")
    )


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP endpoint, each with its wall-clock arrival time.

    The source uses a single connection and is not replayable, so in-flight lines are lost on
    failure. Use `stream_text_folder` for fault tolerance or to scale beyond one machine.
    """
    socket_df = spark.readStream.load(
        format="socket", host=host, port=port, includeTimestamp=True
    )
    return normalize_socket_rows(socket_df)


def stream_text_folder(
    spark: SparkSession, path: str, whole_arrivals: bool = False
) -> DataFrame:
    """Stream lines from text files arriving under `path`, each with its file modification time."""
    return (
        create_file_stream_reader(spark, whole_arrivals)
        .text(path, recursiveFileLookup=True)
        .select(
            F.col("value").alias("line"),
            from_instant("_metadata.file_modification_time").alias("received_at"),
        )
    )
