"""Tests that splitting large groups to handle skew does not change operator results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.frames import run_sql
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ordering import with_blockwise_windows
from tallyhouse.operators.profiling import profile_json_fields
from tallyhouse.plans import lines, topics, words
from tallyhouse.session import session_settings
from tests.support import bag, create_df, get_physical_plan


@pytest.fixture
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed_facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 50 END AS key"
    return spark.range(0, 6000, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(
    spark, how, skewed_facts, nothing_is_small
):
    dimension_df = spark.range(40).selectExpr("id % 30 AS key", "id AS detail")
    joined_df = skew_aware_join(
        skewed_facts, dimension_df, ["key"], how, rows_per_salt=100
    )
    assert bag(joined_df) == bag(skewed_facts.join(dimension_df, "key", how))


def test_skew_aware_join_prefilters_dimension_for_small_fact_table(spark, skewed_facts):
    dimension_df = spark.range(5, 3_000_000).selectExpr("id AS key", "-id AS detail")
    joined_df = skew_aware_join(skewed_facts, dimension_df, ["key"])
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert bag(joined_df) == bag(
        skewed_facts.selectExpr("key", "id", "if(key >= 5, -key, NULL)")
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(
    spark, skewed_facts, nothing_is_small
):
    joined_df = skew_aware_join(
        skewed_facts, spark.range(50).toDF("key"), ["key"], rows_per_salt=100
    )
    assert max(bag(joined_df.select(F.spark_partition_id())).values()) < 6000 / 5


def test_blockwise_windows_match_standard_windows(spark):
    df = spark.range(300).selectExpr(
        "id % 2 AS key", "id * id AS at", "id % 7 AS value"
    )
    window = Window.partitionBy("key").orderBy("at")
    value = F.col("value")
    expected_df = df.select(
        "*", *(fn(value).over(window) for fn in (F.lag, F.lead, F.sum))
    )
    result_df = with_blockwise_windows(
        df,
        ["key"],
        ["at"],
        F.expr("at DIV 900"),
        {"a": value},
        {"b": value},
        {"c": value},
    )
    assert bag(result_df.select(*df.columns, "a", "b", "c")) == bag(expected_df)


def test_profile_json_fields_uses_last_value_of_duplicate_key(spark):
    bodies = [
        '{"a": 1, "\\u0061": "x", "": null}',
        '{"a": 1e999, "b": 1' + "0" * 30 + "}",
    ]
    files_df = create_df(
        spark, "body string", [(body,) for body in [*bodies, "{}", "{}", "[]", None]]
    )
    field_types = [("a", "string"), ("", "null"), ("a", "number"), ("b", "integer")]
    assert bag(profile_json_fields(files_df)) == bag(
        (*field, 1, 0.25) for field in field_types
    )


def test_run_sql_supports_braces_comments_and_ctes(spark):
    sql = "WITH twice AS (SELECT id * 2 AS n FROM numbers) SELECT '{x}', sum(n) FROM twice -- ok"
    assert bag(run_sql(sql, numbers=spark.range(4))) == {("{x}", 12): 1}
    assert not spark.catalog.tableExists("numbers")


def test_line_frequency_prunes_columns_and_shuffles_partial_counts(spark, sample_dir):
    plan = get_physical_plan(lines.line_frequency(spark, sample_dir))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan
    assert plan.count("Exchange") == 1


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        lines.top_lines(spark, sample_dir)
    )
    top_words_df = words.top_words_per_folder(spark, sample_dir)
    assert "row_number(), 10, Partial" in get_physical_plan(top_words_df)
