"""Load and save catalog tables by name, using the in-memory catalog or a Hive metastore."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.frames import quoted, schema_to_ddl, scratch_tables, sql_literal
from tallyhouse.session import session_settings
from tallyhouse.warehouse.partitions import PARTITIONED_WRITE_SETTINGS, balanced
from tallyhouse.warehouse.rewrites import open_table, rewrite_partitions

SAVE_MODES = ("error", "append", "overwrite", "overwrite_partitions")


class TableExistsError(Exception):
    """Raised when saving to an existing table in "error" mode. The table is left unchanged."""


def load_table(
    spark: SparkSession,
    name: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Load a table with an optional projection and filter. `where` enables partition pruning."""
    # Streaming jobs write through their own sessions, so this session's file listing may be stale.
    spark.catalog.refreshTable(name)
    df = spark.table(name)
    if where is not None:
        df = df.filter(where)
    return df.select(*columns) if columns else df


def create_table(
    spark: SparkSession,
    name: str,
    schema: str,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create an empty Parquet table if it does not already exist."""
    clauses = [f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet"]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    if properties:
        assignments = (
            f"{sql_literal(key)} = {sql_literal(value)}"
            for key, value in properties.items()
        )
        clauses.append(f"TBLPROPERTIES ({', '.join(assignments)})")
    spark.sql(" ".join(clauses))


def register_table(spark: SparkSession, name: str, path: str, schema: str) -> None:
    """Register unpartitioned Parquet data as an external table, without copying it."""
    spark.catalog.createTable(name, path, "parquet", StructType.fromDDL(schema))


def save_table(
    df: DataFrame,
    name: str,
    mode: str,
    partition_by: Sequence[str] = (),
    path: str | None = None,
    file_format: str = "parquet",
    regroup: bool = True,
) -> None:
    """Save `rows` as table `name`. If it exists already, `mode` decides:

    - "error" raises `TableExistsError`;
    - "append" adds the rows;
    - "overwrite" writes all new rows before it touches the old ones, so a failure keeps those;
    - "overwrite_partitions" replaces only the partitions that `rows` has rows for.

    Columns are matched by name. `partition_by`, `path` and `file_format` lay out a table that is
    created or replaced; a table that is added to keeps its layout.

    Rows are shuffled by partition first, so that not every task writes a small file to each. Turn
    `regroup` off where a task holds rows of few partitions anyway, as when input comes in by day.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {', '.join(SAVE_MODES)}, not {mode!r}")
    spark = df.sparkSession

    def write_table(source_df: DataFrame, target_name: str, spark_mode: str) -> None:
        output_df = balanced(source_df, partition_by) if regroup else source_df
        writer = output_df.write.options(**({"path": path} if path else {}))
        with session_settings(
            spark, PARTITIONED_WRITE_SETTINGS if partition_by else {}
        ):
            writer.saveAsTable(target_name, file_format, spark_mode, list(partition_by))

    if not spark.catalog.tableExists(name):
        write_table(df, name, "overwrite" if mode == "overwrite" else "error")
        return
    if mode == "error":
        raise TableExistsError(f"table {name} exists already")

    table = open_table(spark, name)
    if mode == "overwrite":
        existing_layout = (
            table.file_format,
            table.partition_columns,
            dict(table.read().dtypes),
        )
        # Not every catalog preserves a table's partitions when it is renamed.
        if not (path or partition_by or table.partition_columns):
            staging_name, backup_name = (
                f"{name}_{suffix}_{uuid.uuid4().hex[:8]}" for suffix in ("new", "old")
            )
            write_table(df, staging_name, "error")
            spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")
            spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")
            spark.sql(f"DROP TABLE {backup_name}")
        elif not path and existing_layout == (
            file_format,
            list(partition_by),
            dict(df.dtypes),
        ):
            rewrite_partitions(
                table, None, lambda _: df, arrange=None if regroup else lambda x: x
            )
        else:
            with scratch_tables(spark) as materialize:
                write_table(materialize(df), name, "overwrite")
        return
    if partition_by and list(partition_by) != table.partition_columns:
        raise ValueError(
            f"{name} is partitioned by {table.partition_columns}, not {partition_by}"
        )
    output_df = table.balanced(df) if regroup else df
    table.insert(output_df, overwrite=mode == "overwrite_partitions")


def append_with_schema_evolution(df: DataFrame, name: str) -> None:
    """Append `df` to a table, first adding any new columns to the table schema.

    Existing files are not rewritten; their rows read as null in the new columns. Table columns
    missing from `df` are filled with null.
    """
    spark = df.sparkSession
    existing_df = spark.table(name)
    new_columns_df = df.drop(*existing_df.columns)
    if new_columns_df.columns:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({schema_to_ddl(new_columns_df)})")
    save_table(
        df.unionByName(existing_df.limit(0), allowMissingColumns=True), name, "append"
    )
