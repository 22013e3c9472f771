"""Data profiling: column statistics, daily load volume checks and JSON schema drift."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.frames import materialize
from tallyhouse.functions.json_fields import parse_members, json_type, with_tokens
from tallyhouse.functions.text import utf8_text
from tallyhouse.operators.joins import skew_aware_join


def column_stats(df: DataFrame) -> DataFrame:
    """Return exact (column_name, n_rows, n_null, n_empty, n_distinct, top_n) for every column.

    top_n is the count of the most frequent non-null value. A single scan computes value counts for
    all columns, preserving their data types, and the statistics are aggregated from those counts.
    """
    fields = df.schema.fields
    value_cols = {
        field.dataType: f"value_{index}" for index, field in enumerate(fields)
    }

    def build_value_struct(index: int):
        value = F.col(f"column_{index}")
        col_type = fields[index].dataType
        is_empty = (
            value.eqNullSafe("") if isinstance(col_type, StringType) else F.lit(False)
        )
        return F.struct(
            F.lit(index).alias("place"),
            value.isNull().alias("is_null"),
            is_empty.alias("is_empty"),
            *[
                (value if data_type == col_type else F.lit(None).cast(data_type)).alias(
                    value_col
                )
                for data_type, value_col in value_cols.items()
            ],
        )

    indices = range(len(fields))
    unpivoted = df.toDF(*[f"column_{index}" for index in indices]).select(
        F.inline(F.array(*map(build_value_struct, indices)))
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("n"))
    # Add a zero count per column so that every column is reported even if the table is empty.
    zero_counts = df.sparkSession.range(len(fields), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(True), F.lit(True), F.lit(0)
    )
    n, is_null = F.col("n"), F.col("is_null")
    return (
        value_counts.select("place", "is_null", "is_empty", "n")
        .union(zero_counts)
        .groupBy(F.lit(df.columns)[F.col("place")].alias("column_name"))
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(is_null, n)).alias("n_null"),
            F.sum(F.when(F.col("is_empty"), n)).alias("n_empty"),
            F.count_if(~is_null).alias("n_distinct"),
            F.max(F.when(is_null, 0).otherwise(n)).alias("top_n"),
        )
    )


def daily_load_health(
    target: DataFrame,
    day_col: str,
    source: DataFrame,
    key: str,
    last_day: date | None = None,
    lookback_days: int = 7,
    tolerance: float = 1.5,
) -> DataFrame:
    """Check daily load volume and completeness: (day_col, n_rows, usual_rows, n_unloaded, finding).

    `source` has the `day_col` and `key` of the expected rows, as far back as they are available.
    n_unloaded counts each day's source keys that are missing from `target`. usual_rows is the
    median row count of the non-empty days in the preceding `lookback_days`. Every day up to the
    latest in either input, or to `last_day`, gets a finding: missing, incomplete, low or high (by
    a factor of `tolerance`), or ok. Rows with a null day are reported as undated.
    """
    expected, loaded = (
        df.select(day_col, key).dropna().distinct() for df in (source, target)
    )
    missing_keys = expected.join(loaded, [day_col, key], "left_anti").select(
        day_col, F.lit(False)
    )
    totals = materialize(
        target.select(day_col, F.lit(True).alias("is_loaded"))
        .union(missing_keys)
        .groupBy(F.unix_date(day_col).alias("id"))
        .agg(
            F.count_if("is_loaded").alias("count"),
            F.expr("count_if(!is_loaded) AS n_unloaded"),
        )
    )
    expected_day = F.unix_date(F.lit(last_day and last_day.isoformat()).cast("date"))
    bounds = F.least(F.min("id"), expected_day), F.greatest(F.max("id"), expected_day)
    min_day, max_day = totals.agg(*bounds).first()
    calendar = target.sparkSession.range(
        *((0,) if min_day is None else (min_day, max_day + 1))
    )
    counts = totals.filter("id IS NOT NULL AND count > 0")
    undated = totals.filter("id IS NULL").selectExpr("id", "count AS n_rows")
    n_rows = F.col("n_rows")
    usual_rows = F.col("usual_rows")
    is_same_day = F.col("age") == 0
    daily_stats = (
        counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days))))
        .groupBy((F.col("id") + F.col("age")).alias("id"))
        .agg(
            F.sum(F.when(is_same_day, F.col("count"))).alias("n_rows"),
            F.median(F.when(~is_same_day, F.col("count"))).alias("usual_rows"),
        )
    )
    finding = (
        F.when(F.isnull(day_col), "undated")
        .when(n_rows == 0, "missing")
        .when(F.col("n_unloaded") > 0, "incomplete")
        .when(n_rows * tolerance < usual_rows, "low")
        .when(n_rows > usual_rows * tolerance, "high")
        .otherwise("ok")
    )
    return (
        calendar.join(daily_stats, "id", "left")
        .join(totals.drop("count"), "id", "left")
        .unionByName(undated, allowMissingColumns=True)
        .fillna({"n_rows": 0, "n_unloaded": 0})
        .withColumn(day_col, F.date_from_unix_date("id"))
        .select(day_col, n_rows, usual_rows, "n_unloaded", finding.alias("finding"))
    )


def profile_json_fields(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count top-level fields by name and type for every ``body`` that is a single JSON object.

    Returns (group_cols, field_name, json_type, n, share), where share is n divided by the number
    of objects in the group. For duplicate field names, only the last occurrence is counted.
    """
    fields, names = F.col("fields"), F.col("names")
    objects = with_tokens(df, F.col("body"), []).filter(F.col("tokens").isNotNull())
    deduplicated_fields = F.when(
        F.size(F.array_distinct(names)) == F.size(names), fields
    ).otherwise(
        F.filter(
            fields,
            lambda field, index: F.array_position(names, field["name"]) == index + 1,
        )
    )
    # Append a null sentinel field to each object so that the same pass also counts the objects.
    all_counts = materialize(
        objects.select(*group_cols, F.reverse(parse_members("body")).alias("fields"))
        .withColumn("names", fields["name"])
        .select(*group_cols, F.inline(F.array_append(deduplicated_fields, F.lit(None))))
        .groupBy(
            *group_cols,
            F.col("name").alias("field_name"),
            json_type("token").alias("json_type"),
        )
        .agg(F.count("*").alias("n"))
    )
    totals = all_counts.filter("field_name IS NULL").select(
        *group_cols, F.col("n").alias("total")
    )
    counts = all_counts.filter("field_name IS NOT NULL")
    joined = (
        skew_aware_join(counts, totals, group_cols)
        if group_cols
        else counts.withColumn("total", totals.scalar())
    )
    return joined.withColumn("share", F.col("n") / F.col("total")).drop("total")


def detect_field_drift(records: DataFrame) -> DataFrame:
    """Run `profile_json_fields` on deduplicated records per topic and log_day, and add is_new.

    A (field, type) pair is new on the day it first appears, unless that is the topic's first day.
    """
    bodies = records.distinct().select(
        "topic",
        F.col("logged_at").cast("date").alias("log_day"),
        utf8_text(F.col("msg_value")).alias("body"),
    )
    profile = profile_json_fields(bodies, "topic", "log_day")
    day = F.col("log_day")
    first_seen = F.min(day).over(Window.partitionBy("topic", "field_name", "json_type"))
    return (
        skew_aware_join(
            profile, profile.groupBy("topic").agg(F.min(day).alias("start")), ["topic"]
        )
        .withColumn("is_new", (day == first_seen) & (day > F.col("start")))
        .drop("start")
    )
