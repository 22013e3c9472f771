"""Landing folders for numbered batches of files (deliveries), with replay of stored rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import schema_to_ddl
from tallyhouse.sources.datasets import stream_parquet
from tallyhouse.storage import Storage, make_unique_path


@dataclass(frozen=True)
class Inbox:
    """A landing folder that stores delivery N as the Parquet partition ``column=N``.

    `schema` is the file schema, excluding the partition column. A producer resends a delivery by
    overwriting its partition.
    """

    path: str
    schema: str
    column: str = "drop_no"

    @property
    def _full_schema(self) -> str:
        return f"{self.schema}, {self.column} int"

    def folder(self, delivery_id: int) -> str:
        return f"{self.path}/{self.column}={delivery_id}"

    def numbers(self, spark: SparkSession) -> list[int]:
        return Storage(spark).numbered_folders(self.path, self.column)

    def read(self, spark: SparkSession, *delivery_ids: int) -> DataFrame:
        """Read the current contents of the given deliveries."""
        reader = spark.read.schema(self._full_schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, delivery_ids))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the deliveries without splitting any across micro-batches, regardless of size."""
        return stream_parquet(spark, self.path, self._full_schema, whole_arrivals=True)


def split_deliveries(df: DataFrame, delivery_col: str = "drop_no") -> Inbox:
    """Write `df` to a new inbox partitioned by `delivery_col`, in one pass without a shuffle."""
    path = make_unique_path(df.sparkSession, "deliveries")
    df.write.partitionBy(delivery_col).parquet(path)
    return Inbox(path, schema_to_ddl(df.drop(delivery_col)), delivery_col)


class Replay:
    """Replays stored rows to a streaming job, with one delivery per value of `delivery_col`.

    Pass the `folder` of a previous replay to resume with its pending deliveries.
    """

    def __init__(
        self, df: DataFrame, delivery_col: str = "drop_no", folder: str | None = None
    ):
        spark = df.sparkSession
        self._storage = Storage(spark)
        folder = folder or make_unique_path(spark, "replay")
        self._waiting = Inbox(
            f"{folder}/waiting", schema_to_ddl(df.drop(delivery_col)), delivery_col
        )
        if not self._storage.exists(self._waiting.path):
            df.write.partitionBy(delivery_col).parquet(f"{folder}/draft", "overwrite")
            self._storage.publish(f"{folder}/draft", self._waiting.path)
        self.numbers = self._waiting.numbers(spark)
        self.inbox = Inbox(f"{folder}/inbox", self._waiting.schema, delivery_col)
        self._storage.make_folder(self.inbox.path)

    def deliver(self, *delivery_ids: int) -> None:
        """Atomically publish each of the given deliveries to the inbox."""
        for delivery_id in delivery_ids:
            self._storage.publish(
                self._waiting.folder(delivery_id), self.inbox.folder(delivery_id)
            )
