"""Reports on archived Kafka records."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import materialize, scratch_tables
from tallyhouse.operators.messages import filter_topics
from tallyhouse.operators.offsets import audit_offsets, consumer_lag
from tallyhouse.operators.profiling import detect_field_drift
from tallyhouse.operators.users import enrich_actions_with_profiles, build_user_history
from tallyhouse.plans.sql_parts import (
    ACTIONS_CTE,
    JSON_TYPE_NAME_EXPR,
    COMMITTED_OFFSETS_CTE,
    RECORDS_CTE,
    USER_CHANGES_CTE,
)
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.warehouse.tables import load_table, save_table


def topic_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table of user versions and their validity periods."""
    table = Workspace(spark, "history").table("user_versions")
    records = filter_topics(read_dataset(spark, data_dir, "topic_records"), "users")
    with scratch_tables(spark) as store:
        save_table(build_user_history(records, store), table, "overwrite")
    return load_table(spark, table)


TOPIC_USER_HISTORY_SQL = f"""
WITH {USER_CHANGES_CTE},
turns AS (
    SELECT * FROM user_changes
    WINDOW changes AS (PARTITION BY user_name ORDER BY logged_at, partition_no, offset_no)
    QUALIFY is_deletion OR lag(is_deletion, 1, true) OVER changes
        OR sex IS DISTINCT FROM lag(sex) OVER changes OR age IS DISTINCT FROM lag(age) OVER changes
)
SELECT user_name, (count(*) FILTER (NOT is_deletion) OVER so_far)::INT AS version_no, sex, age,
    logged_at AS valid_from, lead(logged_at) OVER so_far AS valid_to
FROM turns
WINDOW so_far AS (PARTITION BY user_name ORDER BY logged_at, partition_no, offset_no)
QUALIFY NOT is_deletion
"""


def topic_enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each action with its user's sex and age using an as-of join to the users topic."""
    records = read_dataset(spark, data_dir, "topic_records")
    actions = filter_topics(records, "actions")
    users = filter_topics(records, "users")
    with scratch_tables(spark) as store:
        return materialize(enrich_actions_with_profiles(actions, users, store))


TOPIC_ENRICH_AS_OF_SQL = f"""
WITH {ACTIONS_CTE}
SELECT partition_no, offset_no, actions.user_name, action_type, sex, age,
    if(is_deletion, NULL, changed_at) AS profile_at
FROM actions ASOF LEFT JOIN (
    WITH {USER_CHANGES_CTE}
    SELECT user_name, sex, age, is_deletion, logged_at AS changed_at FROM user_changes
    QUALIFY row_number() OVER (
        PARTITION BY user_name, logged_at ORDER BY partition_no DESC, offset_no DESC
    ) = 1
) changes ON actions.user_name = changes.user_name AND logged_at >= changed_at
"""


def topic_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by listing each topic's JSON fields per day and flagging new ones."""
    return detect_field_drift(read_dataset(spark, data_dir, "topic_records"))


TOPIC_FIELD_DRIFT_SQL = f"""
WITH {RECORDS_CTE},
objects AS (
    SELECT topic, logged_at::DATE AS log_day, doc,
        count(*) OVER (PARTITION BY topic, logged_at::DATE) AS n_objects
    FROM records WHERE doc IS NOT NULL
)
SELECT *, log_day > min(log_day) OVER (PARTITION BY topic)
    AND log_day = min(log_day) OVER (PARTITION BY topic, field_name, json_type) AS is_new
FROM (
    SELECT topic, log_day, field_name, {JSON_TYPE_NAME_EXPR} AS json_type, count(*) AS n,
        count(*) / any_value(n_objects) AS share
    FROM (
        SELECT *, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
        FROM objects
    )
    GROUP BY 1, 2, 3, 4
)
"""


def topic_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag, in records, per partition."""
    records = read_dataset(spark, data_dir, "topic_records")
    return consumer_lag(records, read_dataset(spark, data_dir, "offset_commits"))


TOPIC_CONSUMER_LAG_SQL = f"""
WITH {COMMITTED_OFFSETS_CTE}
SELECT group_name, topic, partition_no, next_offset, max(offset_no) + 1 AS end_offset,
    count(DISTINCT offset_no) FILTER (next_offset IS NULL OR offset_no >= next_offset) AS n_pending,
    min(logged_at) FILTER (next_offset IS NULL OR offset_no >= next_offset) AS oldest_pending_at
FROM topic_records
JOIN (SELECT DISTINCT group_name, topic FROM offset_commits) USING (topic)
LEFT JOIN positions USING (group_name, topic, partition_no)
GROUP BY ALL
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate records, offset gaps and out-of-order timestamps per partition."""
    return audit_offsets(read_dataset(spark, data_dir, "topic_records"))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(DISTINCT offset_no) AS n_records, count(*) - count(DISTINCT offset_no) AS n_repeats,
    count(*) FILTER (gap > 0) AS n_gaps, greatest(max(gap), 0) AS largest_gap,
    count(*) FILTER (logged_at < time_before) AS n_backward
FROM (
    SELECT *, offset_no - lag(offset_no) OVER fetched - 1 AS gap,
        lag(logged_at) OVER fetched AS time_before
    FROM topic_records WINDOW fetched AS (PARTITION BY topic, partition_no ORDER BY offset_no)
)
GROUP BY topic, partition_no
"""
