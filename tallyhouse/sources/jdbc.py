"""JDBC utilities for partitioned reads over balanced key ranges and idempotent upserts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = "row_key"

_ROW_KEY_TYPE = {"createTableColumnTypes": f"{ROW_KEY} VARCHAR(64)"}
_MAX_STAGING_ATTEMPTS = 3
_MAX_BINS_PER_QUERY = 1024
# Histogram bins are split until each holds at most this fraction of the target rows per range.
_RANGE_TOLERANCE = 0.25


@dataclass(frozen=True)
class JdbcConfig:
    """Database connection settings. `properties` holds JDBC options such as user and password.

    For most databases, Spark interprets stored timestamps in the JVM time zone. Run the driver and
    executors with ``-Duser.timezone=UTC`` if the database stores UTC.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_writers: int = 8

    @property
    def _options(self) -> dict[str, str]:
        defaults = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
        }
        return {**defaults, **self.properties}

    def _dialect(self, spark: SparkSession):
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name using the database's SQL dialect."""
        return self._dialect(spark).quoteIdentifier(column)

    def rows_since(
        self, spark: SparkSession, table: str, column: str, start_time: str
    ) -> str:
        """Return a subquery for the rows of `table` where `column` is at or after `start_time`."""
        # Spark converts timestamps on read, but does not convert those in pushed-down filters.
        spark_ts = spark._jvm.java.time.LocalDateTime.parse(
            start_time.replace(" ", "T")
        )
        db_ts = (
            self._dialect(spark).convertTimestampNTZToJavaTimestamp(spark_ts).toString()
        )
        predicate = f"{self.quoted(spark, column)} >= {{ts '{db_ts}'}}"
        return f"(SELECT * FROM {table} WHERE {predicate}) recent"

    def read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a table with one connection per predicate, pushing filters down to the database."""
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )

    def write(
        self, df: DataFrame, table: str, mode: str = "error", **options: str
    ) -> None:
        """Write `df` using at most `max_writers` connections, creating the table if needed."""
        properties = {
            **self._options,
            "numPartitions": str(self.max_writers),
            **options,
        }
        df.write.jdbc(self.url, table, mode, properties)

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run `statements` in one transaction."""
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        properties = spark._jvm.PythonUtils.toScalaMap(self._options)
        options = jdbc.JDBCOptions(self.url, "unused", properties)
        # Spark's connection factory also finds JDBC drivers added with --jars.
        connection = self._dialect(spark).createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


class _HistogramBin(NamedTuple):
    first: int
    last: int
    n_rows: int


def _build_key_histogram(
    spark: SparkSession, config: JdbcConfig, table: str, key: str, num_partitions: int
) -> list[_HistogramBin]:
    """Build a key histogram in the database, repeatedly splitting oversized bins.

    Only aggregates are fetched, for at most `_MAX_BINS_PER_QUERY` bins per query.
    """

    def fetch_bins(query: str) -> list[_HistogramBin]:
        rows = config.read(spark, f"({query}) cells").collect()
        return [_HistogramBin(*map(int, row)) for row in rows if row[2]]

    def split_bin(key_bin: _HistogramBin) -> list[_HistogramBin]:
        width = (key_bin.last - key_bin.first) // (_MAX_BINS_PER_QUERY - 1) + 1
        binned_keys_sql = (
            f"SELECT {key}, {key} - MOD({key}, {width}) AS cell_no FROM {table}"
            f" WHERE {key} BETWEEN {key_bin.first} AND {key_bin.last}"
        )
        return fetch_bins(
            f"{stats_sql} FROM ({binned_keys_sql}) keyed GROUP BY cell_no"
        )

    stats_sql = f"SELECT MIN({key}) AS first_key, MAX({key}) AS last_key, COUNT({key}) AS n_rows"
    pending = fetch_bins(f"{stats_sql} FROM {table}")
    max_bin_rows = (
        _RANGE_TOLERANCE * sum(key_bin.n_rows for key_bin in pending) / num_partitions
    )
    final_bins = []
    while pending:
        key_bin = pending.pop()
        if key_bin.n_rows > max_bin_rows and key_bin.first < key_bin.last:
            pending.extend(split_bin(key_bin))
        else:
            final_bins.append(key_bin)
    return sorted(final_bins)


def _compute_range_boundaries(
    bins: Sequence[_HistogramBin], num_partitions: int
) -> list[int]:
    """Return the lower bound of each range but the first, assigning bins by their middle row."""
    total = sum(b.n_rows for b in bins)
    lower_bounds: dict[int, int] = {}
    rows_before = 0
    for b in bins:
        lower_bounds.setdefault(
            (rows_before + b.n_rows // 2) * num_partitions // total, b.first
        )
        rows_before += b.n_rows
    return list(lower_bounds.values())[1:]


def read_in_ranges(
    spark: SparkSession,
    config: JdbcConfig,
    table: str,
    column: str,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a table in parallel, range-partitioned on an integer column. Each row is read once.

    Partitions have roughly equal row counts, avoiding the skew that Spark's equal-width ranges
    cause when keys are unevenly distributed. The outer ranges are unbounded, and the first includes
    null keys. A low-cardinality column may produce fewer than `num_partitions` partitions.
    """
    if num_partitions < 1:
        raise ValueError("n_ranges must be positive")
    key = config.quoted(spark, column)
    boundaries = _compute_range_boundaries(
        _build_key_histogram(spark, config, table, key, num_partitions), num_partitions
    )
    if not boundaries:
        return config.read(spark, table)
    predicates = [
        f"{key} < {boundaries[0]} OR {key} IS NULL",
        *(f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)),
        f"{key} >= {boundaries[-1]}",
    ]
    return config.read(spark, table, predicates)


def create_upsert_table(df: DataFrame, config: JdbcConfig, table: str) -> None:
    """Create a target table for `upsert_rows` from the schema of `df`, if it does not exist."""
    config.write(
        df.limit(0).withColumn(ROW_KEY, F.lit("")), table, "ignore", **_ROW_KEY_TYPE
    )


def upsert_rows(
    df: DataFrame, config: JdbcConfig, table: str, keys: Sequence[str]
) -> None:
    """Idempotently upsert `df` into `table`, replacing rows that match on `keys`.

    Tasks write to ``<table>_stage`` in parallel, then a single transaction merges it into `table`.
    Rows are matched on a hash of their keys, stored in the `ROW_KEY` column, because databases
    differ in how they compare case, trailing spaces and nulls.
    """
    spark = df.sparkSession
    json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    keyed_df = df.withColumn(
        ROW_KEY, F.sha2(F.to_json(F.struct(*keys), json_options), 256)
    )
    staging_table = f"{table}_stage"
    key = config.quoted(spark, ROW_KEY)
    columns = ", ".join(config.quoted(spark, name) for name in keyed_df.columns)

    # A task that is lost just after committing is retried, which stages duplicate rows.
    duplicate_sql = f"(SELECT {key} FROM {staging_table} GROUP BY {key} HAVING COUNT(*) > 1) doubled"
    for _ in range(_MAX_STAGING_ATTEMPTS):
        config.write(keyed_df, staging_table, "overwrite", **_ROW_KEY_TYPE)
        if config.read(spark, duplicate_sql).isEmpty():
            break
    else:
        raise ValueError(f"rows for {table} are not unique by {', '.join(keys)}")
    config.execute(
        spark,
        f"DELETE FROM {table} WHERE {key} IN (SELECT {key} FROM {staging_table})",
        f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
    )
