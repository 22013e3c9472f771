"""Helpers for building small test inputs and comparing results against DuckDB."""

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.datasets import stream_parquet


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset of tuples, with floats rounded to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def query_duckdb(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run `sql` in DuckDB with each dataset in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.execute(sql)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    cursor = query_duckdb(sql, data_dir)
    assert result_df.columns == [column[0] for column in cursor.description]
    actual = bag(result_df)
    expected = bag(cursor.fetchall())
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert actual == expected, f"surplus: {unexpected[:5]}, missing: {missing[:5]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_tree(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


class ParquetFeed:
    """A Parquet streaming source directory that tests append to one file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        folder.mkdir(parents=True)
        self.folder = folder
        self._spark = spark
        self._schema = schema

    def add(self, rows: Iterable[Sequence]) -> None:
        file_index = len(list(self.folder.iterdir()))
        temp_path = self.folder / ".draft"
        pq.write_table(create_arrow_table(self._schema, rows), temp_path)
        temp_path.rename(self.folder / f"part-{file_index}.parquet")

    def stream(self) -> DataFrame:
        return stream_parquet(self._spark, str(self.folder), self._schema)


def remove_last_commit(checkpoint: str) -> None:
    """Delete the latest commit to simulate a crash between a micro-batch's writes and commit."""
    commit_dirs = [path for path in Path(checkpoint).rglob("commits") if path.is_dir()]
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
