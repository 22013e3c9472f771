"""Plans that save, load, update and profile warehouse tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.batch.actions import (
    append_actions,
    merge_actions,
    overwrite_action_partitions,
)
from tallyhouse.batch.users import erase_closed_accounts
from tallyhouse.frames import materialize, run_sql
from tallyhouse.operators.messages import (
    get_valid_records,
    decode_actions,
    filter_topics,
)
from tallyhouse.operators.profiling import column_stats, daily_load_health
from tallyhouse.operators.sketches import estimate_trailing, sketch_distinct
from tallyhouse.plans.sql_parts import ACTIONS_CTE
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.datasets import dataset_path, read_dataset
from tallyhouse.sources.delimited import load_delimited
from tallyhouse.sources.deliveries import split_deliveries
from tallyhouse.sources.json_folder import export_json_lines, load_json_lines
from tallyhouse.warehouse.compaction import compact_table, get_partition_file_stats
from tallyhouse.warehouse.retention import expire_partitions
from tallyhouse.warehouse.tables import TableExistsError, load_table, save_table


def _save_actions_by_day(spark: SparkSession, data_dir: str, run: Workspace) -> str:
    """Save stored_actions as a workspace table partitioned by log_day and return its name."""
    table = run.table("actions")
    save_table(
        read_dataset(spark, data_dir, "stored_actions"), table, "error", ["log_day"]
    )
    return table


def _read_action_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_topics(read_dataset(spark, data_dir, "topic_records"), "actions")


def _aggregate_daily_totals(actions: DataFrame, group_col: str) -> DataFrame:
    return actions.groupBy("log_day", group_col).agg(
        F.count("*").alias("n_rows"), F.sum("amount").alias("total_amount")
    )


def _with_received_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("received_day", F.col("received_at").cast("date"))


def save_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the captured socket lines as a table partitioned by day and read it back by name."""
    table = Workspace(spark, "save").table("captured_lines")
    lines = _with_received_day(read_dataset(spark, data_dir, "socket_lines"))
    save_table(lines, table, "overwrite", ["received_day"], regroup=False)
    return load_table(spark, table)


SAVE_AS_TABLE_SQL = "SELECT *, received_at::DATE AS received_day FROM socket_lines"

_FIRST_WEEK_ORDERS_FILTER = (
    "log_day BETWEEN DATE '2025-03-01' AND DATE '2025-03-07' AND action_type = 'order'"
)


def load_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders from the first week of March 2025 using partition pruning."""
    table = _save_actions_by_day(spark, data_dir, Workspace(spark, "load"))
    columns = ["action_id", "user_name", "amount", "acted_at", "log_day"]
    return load_table(spark, table, columns, _FIRST_WEEK_ORDERS_FILTER)


LOAD_FROM_TABLE_SQL = f"""
SELECT action_id, user_name, amount, acted_at, log_day FROM stored_actions
WHERE {_FIRST_WEEK_ORDERS_FILTER}
"""


def table_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare save modes by writing the remaining actions to a table of pre-March actions."""
    run = Workspace(spark, "modes")
    actions = read_dataset(spark, data_dir, "stored_actions")
    is_old = F.expr("coalesce(log_day < DATE '2025-03-01', false)")
    new_rows = actions.filter(~is_old).select(*reversed(actions.columns))

    def run_save_mode(mode: str) -> DataFrame:
        table = run.table(f"after_{mode}")
        save_table(actions.filter(is_old), table, "error", ["log_day"])
        write_rejected = False
        try:
            save_table(new_rows, table, mode, ["log_day"])
        except TableExistsError:
            write_rejected = True
        return load_table(spark, table).agg(
            F.lit(mode).alias("save_mode"),
            F.lit(write_rejected).alias("refused"),
            F.count("*").alias("n_rows"),
            F.count_distinct("user_name").alias("n_users"),
            F.sum("amount").alias("total_amount"),
        )

    return reduce(DataFrame.union, map(run_save_mode, ("error", "append", "overwrite")))


TABLE_SAVE_MODES_SQL = """
SELECT save_mode, save_mode = 'error' AS refused, count(is_old) AS n_rows,
    count(DISTINCT user_name) AS n_users, sum(amount)::BIGINT AS total_amount
FROM (VALUES ('error', true), ('append', true), ('append', false), ('overwrite', false))
    AS left_behind (save_mode, were_old)
LEFT JOIN (SELECT *, coalesce(log_day < DATE '2025-03-01', false) AS is_old FROM stored_actions)
    ON is_old = were_old
GROUP BY save_mode
"""


def table_append_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append topic actions that add a device column, then return totals by day and device."""
    table = _save_actions_by_day(spark, data_dir, Workspace(spark, "widen"))
    append_actions(_read_action_records(spark, data_dir), table)
    return _aggregate_daily_totals(load_table(spark, table), "device")


TABLE_APPEND_NEW_COLUMN_SQL = f"""
WITH {ACTIONS_CTE}
SELECT log_day, device, count(*) AS n_rows, sum(amount)::BIGINT AS total_amount
FROM (FROM stored_actions UNION ALL BY NAME FROM actions)
GROUP BY ALL
"""


def table_overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the daily partitions the topic covers and return totals by day and action type."""
    table = _save_actions_by_day(spark, data_dir, Workspace(spark, "reload"))
    overwrite_action_partitions(_read_action_records(spark, data_dir), table)
    return _aggregate_daily_totals(load_table(spark, table), "action_type")


TABLE_OVERWRITE_PARTITIONS_SQL = f"""
WITH {ACTIONS_CTE}
SELECT log_day, action_type, count(*) AS n_rows, sum(amount)::BIGINT AS total_amount
FROM (FROM stored_actions ANTI JOIN actions USING (log_day) UNION ALL BY NAME FROM actions)
GROUP BY ALL
"""


def table_merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's actions into the actions table by action_id and return the table."""
    run = Workspace(spark, "merge")
    table = _save_actions_by_day(spark, data_dir, run)
    merge_actions(_read_action_records(spark, data_dir), table, run.dead_letters)
    return load_table(spark, table)


TABLE_MERGE_ACTIONS_SQL = f"""
WITH {ACTIONS_CTE},
updates AS (
    SELECT action_id, user_name, action_type, amount, acted_at, log_day FROM actions
    WHERE action_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY action_id ORDER BY logged_at DESC, partition_no DESC, offset_no DESC
    ) = 1
)
FROM stored_actions ANTI JOIN updates USING (action_id) UNION ALL FROM updates
"""


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a table built with one append per delivery and return daily row and file counts."""
    table = Workspace(spark, "compaction").table("captured_lines")
    lines = _with_received_day(read_dataset(spark, data_dir, "socket_lines"))
    save_table(lines.limit(0), table, "error", ["received_day"])
    deliveries = split_deliveries(lines)
    for delivery_id in deliveries.numbers(spark):
        save_table(deliveries.read(spark, delivery_id), table, "append", regroup=False)

    def count_files(alias: str) -> DataFrame:
        return get_partition_file_stats(spark, table).select(
            "received_day", F.col("n_files").alias(alias)
        )

    files_before = materialize(count_files("files_before"))
    compact_table(spark, table)
    line_bytes = F.coalesce(F.octet_length("line"), F.lit(0))
    daily_totals = (
        load_table(spark, table)
        .groupBy("received_day")
        .agg(F.count("*").alias("n_rows"), F.sum(line_bytes).alias("n_bytes"))
    )
    return daily_totals.join(files_before, "received_day").join(
        count_files("files_after"), "received_day"
    )


def table_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, empty, distinct and top-value counts for each column of the actions table."""
    table = Workspace(spark, "stats").register(data_dir, "stored_actions")
    return column_stats(load_table(spark, table))


TABLE_COLUMN_STATS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
        coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
        coalesce(sum(n) FILTER (value::VARCHAR = ''), 0)::BIGINT AS n_empty,
        count(value) AS n_distinct, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_n
    FROM (SELECT {column} AS value, count(*) AS n FROM stored_actions GROUP BY ALL)
    """
    for column in (
        "action_id",
        "user_name",
        "action_type",
        "amount",
        "acted_at",
        "log_day",
    )
)


def table_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each daily load of the actions table against the prior week and the source topic."""
    table = Workspace(spark, "health").register(data_dir, "stored_actions")
    source_actions = get_valid_records(
        decode_actions(_read_action_records(spark, data_dir), ["action_id"])
    )
    return daily_load_health(
        load_table(spark, table), "log_day", source_actions, "action_id"
    )


TABLE_LOAD_HEALTH_SQL = f"""
WITH {ACTIONS_CTE},
counts AS (SELECT log_day, count(*) AS n FROM stored_actions GROUP BY log_day),
unloaded AS (
    SELECT log_day, count(DISTINCT action_id) AS n_ids
    FROM actions ANTI JOIN stored_actions USING (log_day, action_id)
    WHERE action_id IS NOT NULL GROUP BY log_day
),
calendar AS (
    SELECT unnest(generate_series(min(log_day), max(log_day), INTERVAL 1 DAY))::DATE AS log_day
    FROM (FROM counts UNION ALL FROM unloaded)
)
SELECT log_day, coalesce(n, 0) AS n_rows,
    median(n) OVER (ORDER BY log_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows,
    coalesce(n_ids, 0) AS n_unloaded,
    CASE WHEN n IS NULL THEN 'missing' WHEN n_ids > 0 THEN 'incomplete'
        WHEN n * 1.5 < usual_rows THEN 'low' WHEN n > usual_rows * 1.5 THEN 'high'
        ELSE 'ok' END AS finding
FROM calendar LEFT JOIN counts USING (log_day) LEFT JOIN unloaded USING (log_day)
UNION ALL SELECT NULL, n, NULL, 0, 'undated' FROM counts WHERE log_day IS NULL
"""


def table_expire_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 14-day retention policy on two dates and return the live and archived actions."""
    run = Workspace(spark, "expiry")
    tables = {
        "live": _save_actions_by_day(spark, data_dir, run),
        "archive": run.table("archive"),
    }
    for today in (date(2025, 3, 4), date(2025, 3, 11)):
        expire_partitions(spark, *tables.values(), retention_days=14, today=today)
    live, archive = (
        load_table(spark, table).select(F.lit(tier).alias("held_in"), "*")
        for tier, table in tables.items()
    )
    return live.unionByName(archive)


TABLE_EXPIRE_PARTITIONS_SQL = """
SELECT if(log_day < DATE '2025-02-25', 'archive', 'live') AS held_in, * FROM stored_actions
"""


def table_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from the users and actions tables and return the remaining rows."""
    run = Workspace(spark, "erasure")
    users_table = run.table("users")
    actions_table = _save_actions_by_day(spark, data_dir, run)
    save_table(read_dataset(spark, data_dir, "stored_users"), users_table, "error")
    erase_closed_accounts(
        read_dataset(spark, data_dir, "db_users"), users_table, actions_table
    )

    def load_with_label(table: str, label: str) -> DataFrame:
        df = load_table(spark, table)
        other_cols = df.drop("user_name").columns
        return df.select(F.lit(label).alias("table_name"), "user_name", *other_cols)

    remaining_dfs = load_with_label(users_table, "stored_users"), load_with_label(
        actions_table, "stored_actions"
    )
    return DataFrame.unionByName(*remaining_dfs, allowMissingColumns=True)


TABLE_ERASE_USERS_SQL = """
SELECT 'stored_users' AS table_name, user_name, * EXCLUDE (user_name)
FROM stored_users ANTI JOIN (SELECT user_id FROM db_users WHERE is_closed = 'Y') USING (user_id)
UNION ALL BY NAME
SELECT 'stored_actions' AS table_name, * FROM stored_actions ANTI JOIN (
    SELECT user_name FROM db_users GROUP BY user_name HAVING bool_and(is_closed = 'Y')
) USING (user_name)
"""

# Pre-aggregate actions by user and day so that highly active users do not skew the join.
_DAILY_ACTIVITY_QUERY = """
WITH profiles AS (
    SELECT user_name, max(struct(updated_at, user_id, sex, age)) AS newest
    FROM users GROUP BY user_name
),
user_days AS (
    SELECT log_day, user_name, count(*) AS n, sum(amount) AS amount
    FROM actions GROUP BY log_day, user_name
)
SELECT log_day, newest.sex AS sex, newest.age - pmod(newest.age, 10) AS age_band,
    sum(n) AS n_actions, count(user_name) AS n_users, sum(amount) AS total_amount
FROM user_days LEFT JOIN profiles USING (user_name)
GROUP BY ALL
"""


def table_summary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join actions and users in SQL to build a table of daily activity by sex and age band."""
    run = Workspace(spark, "summary")
    activity = run_sql(
        _DAILY_ACTIVITY_QUERY,
        actions=load_table(spark, run.register(data_dir, "stored_actions")),
        users=load_table(spark, run.register(data_dir, "stored_users")),
    )
    save_table(activity, run.table("daily_activity"), "overwrite")
    return load_table(spark, run.table("daily_activity"))


TABLE_SUMMARY_SQL = """
WITH profiles AS (
    SELECT * FROM stored_users
    QUALIFY row_number() OVER (
        PARTITION BY user_name
        ORDER BY updated_at DESC, user_id DESC, sex DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
)
SELECT log_day, sex, (floor(age / 10) * 10)::INT AS age_band, count(*) AS n_actions,
    count(DISTINCT user_name) AS n_users, sum(amount)::BIGINT AS total_amount
FROM stored_actions LEFT JOIN profiles USING (user_name)
GROUP BY ALL
"""


def table_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the actions table to JSON Lines files and read them back."""
    run = Workspace(spark, "export")
    actions = load_table(spark, run.register(data_dir, "stored_actions"))
    export_json_lines(actions, run.output)
    return load_json_lines(spark, run.output, actions.schema)


TABLE_EXPORT_JSON_SQL = "SELECT * FROM stored_actions"


def delimited_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a legacy user dump from delimited text into a typed table partitioned by day."""
    table = Workspace(spark, "delimited").table("user_dump")
    folder = dataset_path(data_dir, "user_dump_lines")
    users = load_delimited(
        spark, folder, "name string, sex string, age int", packed=True
    )
    save_table(users, table, "overwrite", ["dump_day"], regroup=False)
    return load_table(spark, table, users.columns)


DELIMITED_TABLE_LOAD_SQL = r"""
SELECT file_path, line_no, nullif(fields[1], '\N') AS name, nullif(fields[2], '\N') AS sex,
    if(regexp_full_match(fields[3], '[+-]?[0-9]+'), try_cast(fields[3] AS INT), NULL) AS age,
    if(regexp_full_match(day, '\d{4}-\d\d-\d\d'), try_cast(day AS DATE), NULL) AS dump_day,
    len(fields)::INT AS n_fields
FROM (
    SELECT *, string_split(raw_line, chr(1)) AS fields,
        regexp_extract('/' || file_path, '/dt=([^/]*)/', 1) AS day
    FROM user_dump_lines
)
"""


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day active users from saved daily sketches."""
    run = Workspace(spark, "active-users")
    table = run.register(data_dir, "stored_actions")
    actions = load_table(spark, table, where="log_day IS NOT NULL")
    save_table(
        sketch_distinct(actions, "log_day", "user_name"), run.table("days"), "overwrite"
    )
    estimates = estimate_trailing(load_table(spark, run.table("days")), "log_day", 7)
    return estimates.toDF("log_day", "n_actions", "day_users", "week_users")
