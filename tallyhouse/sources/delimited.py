"""Reader for legacy warehouse tables stored as delimited text and partitioned by day."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from tallyhouse.sources.files import read_numbered_lines

# The field separator and null marker of Hive's default text format.
SEPARATOR = "\x01"
NULL_MARKER = "\\N"


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        # A cast alone would also accept whitespace-padded numbers.
        text = F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text)
    return text.try_cast(data_type)


def _parse_partition_date(path: Column, partition_key: str) -> Column:
    value = F.regexp_extract(path, rf"(?:\A|/){re.escape(partition_key)}=([^/]*)/", 1)
    return F.when(
        value.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), value.try_cast("date")
    )


def load_delimited(
    spark: SparkSession,
    folder: str,
    schema: str,
    separator: str = SEPARATOR,
    null_marker: str = NULL_MARKER,
    partition_key: str = "dt",
    packed: bool = False,
) -> DataFrame:
    """Parse lines under `folder` into file_path, line_no, `schema` columns, dump_day and n_fields.

    Fields are not unquoted or trimmed. Missing fields and failed casts become null and extra fields
    are ignored, so malformed lines never fail the load; use n_fields to detect wrong field counts.
    dump_day comes from the first ``<partition_key>=...`` folder and is null if not a valid date.
    """
    fields = F.col("fields")
    typed_cols = [
        _cast_field(
            F.nullif(F.get(fields, index), F.lit(null_marker)), field.dataType
        ).alias(field.name)
        for index, field in enumerate(StructType.fromDDL(schema))
    ]
    return (
        read_numbered_lines(spark, folder, packed)
        .withColumn("fields", F.split("raw_line", re.escape(separator)))
        .select(
            "file_path",
            "line_no",
            *typed_cols,
            _parse_partition_date(F.col("file_path"), partition_key).alias("dump_day"),
            F.size(fields).alias("n_fields"),
        )
    )
