"""Ingest folders of single-object JSON files, and export and reload JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.json_fields import declared_fields, with_tokens
from tallyhouse.sources.files import read_files

# Spark's default timestamp formats truncate to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def load_json_folder(
    spark: SparkSession, path: str, schema: str, packed: bool = False
) -> DataFrame:
    """Load files that each contain one single-line or multiline JSON object.

    Returns file_path, the fields of `schema`, and corrupt_text. A file that is not one JSON object
    has null fields and its full content in corrupt_text. Blank and unreadable files are skipped.
    """
    parsed_schema = StructType.fromDDL(schema)
    body = F.col("body")
    files_df = read_files(spark, path, packed).filter(body.rlike(r"[^ \t\r\n]"))
    return with_tokens(files_df, body, parsed_schema.names).select(
        "file_path",
        *declared_fields(parsed_schema),
        F.when(F.col("tokens").isNull(), body).alias("corrupt_text"),
    )


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write `df` as JSON Lines, overwriting any previous export."""
    df.write.options(ignoreNullFields=False, **_TIMESTAMP_FORMAT_OPTIONS).json(
        path, mode="overwrite"
    )


def load_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Load the output of `export_json_lines`, failing on malformed lines to avoid data loss."""
    return spark.read.options(**_TIMESTAMP_FORMAT_OPTIONS).json(
        path, schema, mode="FAILFAST"
    )
