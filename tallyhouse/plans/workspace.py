"""Isolated output locations for a single plan run."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from tallyhouse.frames import sql_literal
from tallyhouse.functions.times import DAY
from tallyhouse.sources.datasets import SCHEMAS, dataset_path
from tallyhouse.sources.jdbc import JdbcConfig
from tallyhouse.storage import make_unique_path
from tallyhouse.streaming.steps import StreamOptions
from tallyhouse.warehouse.tables import register_table

JDBC_URL_KEY = "spark.tallyhouse.jdbc.url"


class Workspace:
    """A unique folder under the session's shared folder, with its own catalog namespace.

    This isolates each run from other runs and from existing tables.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._name = f"tallyhouse_{uuid.uuid4().hex[:12]}"
        self.folder = make_unique_path(spark, label)
        self.output = f"{self.folder}/output"
        self.dead_letters = f"{self.folder}/dead_letters"
        # Micro-batches of stored data span many hours, so partition the output by day.
        self.stream_options = StreamOptions(
            f"{self.folder}/checkpoint", period_seconds=DAY
        )

    @cached_property
    def _namespace(self) -> str:
        location = sql_literal(f"{self.folder}/warehouse")
        self._spark.sql(f"CREATE DATABASE {self._name} LOCATION {location}")
        return self._name

    def table(self, name: str) -> str:
        """Return the qualified name of table `name` in this workspace."""
        return f"{self._namespace}.{name}"

    def register(self, data_dir: str, dataset: str) -> str:
        """Register a stored dataset as an external table and return the table name."""
        table_name = self.table(dataset)
        register_table(
            self._spark, table_name, dataset_path(data_dir, dataset), SCHEMAS[dataset]
        )
        return table_name

    def database_table(self, name: str) -> tuple[JdbcConfig, str]:
        """Return the session's JDBC config and a table name unique to this run.

        If no JDBC URL is set, local sessions fall back to a process-local in-memory Derby database.
        """
        url = self._spark.conf.get(JDBC_URL_KEY, None)
        if not url:
            if self._spark.sparkContext.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {JDBC_URL_KEY} to a database that executors can reach"
                )
            url = "jdbc:derby:memory:tallyhouse;create=true"
        return JdbcConfig(url), f"{self._name}_{name}"
