"""Kafka source and sink. Requires the ``spark-sql-kafka-0-10`` package.

The topic jobs accept any stream with the schema returned by `normalize_kafka_records`, so a
Parquet archive of records can be used in place of a broker.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import from_instant


@dataclass(frozen=True)
class Subscription:
    """Kafka source configuration: bootstrap servers, topics, starting offsets and rate limit.

    `starting_offsets` is "earliest", "latest", or {topic: {partition: offset}} for every partition.
    It applies only to a job's first run; restarts resume from the checkpoint. `client_settings`
    are passed to the Kafka client, for example ``security.protocol``.
    """

    servers: str
    topics: Sequence[str]
    starting_offsets: str | Mapping[str, Mapping[int, int]] = "earliest"
    max_records_per_step: int | None = None
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if isinstance(self.topics, str) or not self.topics:
            raise ValueError("topics must be a list of at least one name")
        if isinstance(self.starting_offsets, str):
            if self.starting_offsets not in ("earliest", "latest"):
                raise ValueError(f"unknown starting point {self.starting_offsets!r}")
        elif set(self.starting_offsets) != set(self.topics):
            raise ValueError("starting offsets must name exactly the subscribed topics")
        if self.max_records_per_step is not None and self.max_records_per_step < 1:
            raise ValueError("max_records_per_step must be positive")

    def connector_options(self) -> dict[str, str]:
        offsets = self.starting_offsets
        options = {
            **_build_kafka_options(self.servers, self.client_settings),
            "subscribe": ",".join(self.topics),
            "startingOffsets": (
                offsets if isinstance(offsets, str) else json.dumps(offsets)
            ),
        }
        if self.max_records_per_step:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_step)
        return options

    def pick_from(self, archived_records: DataFrame) -> DataFrame:
        """Filter archived records by the subscribed topics and starting offsets for a backfill."""
        offsets = self.starting_offsets
        if offsets == "latest":
            raise ValueError("an archive has no latest offsets to start from")
        records = archived_records.filter(F.col("topic").isin(*self.topics))
        if offsets == "earliest":
            return records
        offset_map = F.from_json(
            F.lit(json.dumps(offsets)), "map<string, map<string, bigint>>"
        )
        start_offset = offset_map[F.col("topic")][F.col("partition_no").cast("string")]
        return records.filter(
            start_offset.isNull() | (F.col("offset_no") >= start_offset)
        )


def _build_kafka_options(servers: str, settings: Mapping[str, str]) -> dict[str, str]:
    client_config = {**settings, "bootstrap.servers": servers}
    return {f"kafka.{name}": value for name, value in client_config.items()}


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's seven columns to the schema the topic jobs use."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        from_instant("timestamp").alias("logged_at"),
        F.col("timestampType").alias("time_type"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def subscribe(spark: SparkSession, subscription: Subscription) -> DataFrame:
    """Return a stream of normalized Kafka records for `subscription`."""
    return normalize_kafka_records(
        spark.readStream.load(format="kafka", **subscription.connector_options())
    )


def send_messages(
    messages: DataFrame, servers: str, client_settings: Mapping[str, str] | None = None
) -> None:
    """Write (topic, msg_key, msg_value) rows to Kafka from all tasks in parallel."""
    records = messages.selectExpr("topic", "msg_key AS key", "msg_value AS value")
    options = _build_kafka_options(servers, client_settings or {})
    records.write.save(format="kafka", mode="append", **options)
