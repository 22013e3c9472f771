"""DataFrame utilities: empty DataFrames, scoped caching, lineage truncation and SQL execution."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import session_settings
from tallyhouse.storage import Storage, make_unique_path, get_shared_folder

Transform = Callable[[DataFrame], DataFrame]

# Typical size of a Parquet row group, the smallest unit a read task can be assigned.
_ROW_GROUP_BYTES = 128 * 2**20
# Without this, a small cached DataFrame keeps every shuffle partition and writes a file for each.
_COALESCE_CACHED = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS row) LIMIT 0"
    )


def schema_to_ddl(rows: DataFrame) -> str:
    """Return the schema of `rows` as DDL, with every column nullable."""
    return rows.schema.toNullable().toDDL()


def quoted(name: str) -> str:
    """Quote a column name for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | None) -> str:
    """Format a string as a Spark SQL literal, for statements that cannot be parameterized."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` in executor memory or on disk until exit. Lost blocks are recomputed."""
    with session_settings(rows.sparkSession, _COALESCE_CACHED):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to a new Parquet directory and read it back to durably truncate lineage.

    `path` defaults to a unique path under the session's shared folder.
    """
    spark = rows.sparkSession
    path = path or make_unique_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Transform]:
    """Yield a `materialize` wrapper whose temporary output is deleted on successful exit."""
    counter = count()
    with Storage(spark).scratch_folder(get_shared_folder(spark)) as temp_dir:
        yield lambda rows: materialize(rows, f"{temp_dir}/{next(counter)}")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, as used to choose a join strategy."""
    return rows.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it has too few files and bytes to use them all.

    Useful before expensive per-row work. Large inputs pass through without a shuffle.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimated_bytes(scan_df) < parallelism * _ROW_GROUP_BYTES
        and len(scan_df.inputFiles()) < parallelism
    )
    return scan_df.repartition(parallelism) if is_small else scan_df


def as_subquery(sql: str) -> str:
    """Parenthesize a query and escape its braces for use as a subquery in ``spark.sql``."""
    escaped_sql = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return f"(\n{escaped_sql}\n)"


def run_sql(sql: str, **views: DataFrame) -> DataFrame:
    """Run `sql` with each DataFrame keyword argument exposed as a view scoped to this query."""
    if not views:
        raise ValueError("name at least one frame for the query to read")
    spark = next(iter(views.values())).sparkSession
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in views)
    return spark.sql(f"WITH {ctes} SELECT * FROM {as_subquery(sql)}", **views)
