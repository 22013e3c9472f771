"""Partition-level reads and writes for catalog tables, so cost scales with the affected data."""

import json
import secrets
from collections.abc import Collection, Mapping, Sequence

from pyspark.errors import NumberFormatException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import quoted, sql_literal
from tallyhouse.session import session_settings

WHOLE_TABLE_PARTITION = "{}"
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Each table partition gets its own file anyway, so coalescing small ones has no benefit.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "hive.exec.dynamic.partition.mode": "nonstrict",
}

_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


def balanced(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance `df` for writing: small partitions get one file, large ones span multiple tasks."""
    return df.hint("rebalance", *map(quoted, columns)) if columns else df


class Table:
    """A catalog table, with its metadata loaded at construction time.

    A partition is identified by a JSON object of its values, which may include nulls. An
    unpartitioned table is treated as the single partition `WHOLE_TABLE_PARTITION`.
    """

    def __init__(self, spark: SparkSession, name: str):
        metadata = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
        )
        self.spark = spark
        self.name = name
        self.location: str = metadata["location"]
        self.file_format: str = metadata.get("provider", "")
        self.is_bucketed: bool = "bucket_columns" in metadata
        self.columns: list[str] = [column["name"] for column in metadata["columns"]]
        self.partition_columns: list[str] = metadata.get("partition_columns", [])
        self.properties: dict[str, str] = metadata.get("table_properties", {})

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Atomically set table properties in the catalog."""
        if not properties:
            return
        assignments = (
            f"{sql_literal(key)} = {sql_literal(value)}"
            for key, value in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ({', '.join(assignments)})"
        )
        self.properties.update(properties)

    def partition(self) -> Column:
        """Return a column expression for each row's partition identifier."""
        values = [
            F.col(quoted(name)).cast("string").alias(name)
            for name in self.partition_columns
        ]
        return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})

    def partition_named(self, *values: int) -> str:
        """Return the partition identifier for the given integer partition values."""
        spec = dict(zip(self.partition_columns, map(str, values), strict=True))
        return json.dumps(spec, separators=(",", ":"), ensure_ascii=False)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that a dynamic overwrite with `df` would replace."""
        if not self.partition_columns:
            return {WHOLE_TABLE_PARTITION}
        partitions_df = df.select(*map(quoted, self.partition_columns)).distinct()
        return {row[0] for row in partitions_df.select(self.partition()).collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table if `partitions` is None."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return (
            df
            if partitions is None
            else df.filter(self.partition().isin(list(partitions)))
        )

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by this table's partition columns for writing."""
        return balanced(df, self.partition_columns)

    def in_table_order(self, df: DataFrame) -> DataFrame:
        """Reorder columns by name to match the table schema. Raise on missing or extra columns."""
        if extra_columns := df.drop(*self.columns).columns:
            raise ValueError(
                f"table {self.name} has no column {', '.join(extra_columns)}"
            )
        return df.select(*map(quoted, self.columns))

    def insert(self, df: DataFrame, overwrite: bool = False) -> None:
        """Insert `df` without repartitioning. `overwrite` replaces the partitions found in `df`."""
        settings = {
            **(PARTITIONED_WRITE_SETTINGS if self.partition_columns else {}),
            _OVERWRITE_MODE_KEY: "dynamic",
            # With a reused attempt ID, Hadoop would also commit files left by a killed job.
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31)),
        }
        with session_settings(df.sparkSession, settings):
            self.in_table_order(df).write.insertInto(self.name, overwrite)

    def _clause(self, partition: str) -> str:
        spec_items = json.loads(partition).items()
        return f"PARTITION ({', '.join(f'{quoted(k)} = {sql_literal(v)}' for k, v in spec_items)})"

    def forget(self, partition: str) -> None:
        """Drop an empty partition from the catalog. Spark cannot drop one with a null value."""
        values = json.loads(partition).values()
        if values and None not in values:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {self._clause(partition)}"
            )

    def clear(self, partition: str) -> None:
        """Truncate a partition by overwriting it with an empty result."""
        spec = json.loads(partition)
        target = f"{self.name} {self._clause(partition)}"
        null_projection = ", ".join("NULL" for name in self.columns if name not in spec)
        try:
            with session_settings(self.spark, {_OVERWRITE_MODE_KEY: "static"}):
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {target} SELECT {null_projection} WHERE false"
                )
        except NumberFormatException:
            # Spark truncates the null partition of a numeric column, then fails to parse its name.
            if not self.read([partition]).isEmpty():
                raise
