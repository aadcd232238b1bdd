"""Message log between the extractor and the layers: a Kafka topic or a brokerless directory.

Both backends publish the ``message`` column as unkeyed UTF-8 values and stream ``MESSAGE_SCHEMA``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from threadflow.schemas import MESSAGE_SCHEMA
from threadflow.sources.files import StoragePath, stream_files
from threadflow.sources.tables import AppendOnlyTable

DEFAULT_TOPIC = "posts"
OFFSETS_PER_CORE = 100_000


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires Spark's Kafka connector, which gets ``options``."""

    servers: str
    topic: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame, label: str) -> None:
        """Publish with at-least-once delivery, since the broker cannot deduplicate by label."""
        values_df = messages_df.selectExpr("CAST(message AS BINARY) AS value")
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        values_df.write.save(format="kafka", mode="append", **options)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the earliest offset in bounded micro-batches that use all cores."""
        num_cores = spark.sparkContext.defaultParallelism
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": num_cores,
            "maxOffsetsPerTrigger": num_cores * OFFSETS_PER_CORE,
            **self.options,
        }
        return spark.readStream.load(format="kafka", **options).selectExpr(
            "topic",
            "partition AS msg_partition",
            "offset AS msg_offset",
            "timestamp AS msg_time",
            "key AS msg_key",
            "value AS msg_value",
        )


@dataclass(frozen=True)
class FolderLog:
    """A log backed by a directory of Parquet files with ``MESSAGE_SCHEMA``."""

    path: str
    topic: str = DEFAULT_TOPIC

    def table(self, spark: SparkSession) -> AppendOnlyTable:
        return AppendOnlyTable(spark, self.path, MESSAGE_SCHEMA)

    def publish(self, messages_df: DataFrame, label: str) -> None:
        """Append the messages to partition 0 exactly once, with contiguous offsets.

        The batch number is the cumulative message count, which is also the next offset.
        ``messages_df`` is evaluated twice, so its partitioning must be deterministic, as it is
        for materialized data.
        """
        table = self.table(messages_df.sparkSession)
        if table.holds(label):
            return
        # The lower 33 bits of this ID are the row index within the Spark partition.
        indexed_df = messages_df.selectExpr(
            "message",
            "spark_partition_id() AS task",
            f"monotonically_increasing_id() & {2**33 - 1} AS place",
        )
        row_counts = indexed_df.groupBy("task").count().toArrow().sort_by("task")
        if not len(row_counts):
            StoragePath(table.spark, self.path).create()
            return
        offsets_df = table.spark.createDataFrame(
            row_counts.append_column("end", pc.cumulative_sum(row_counts[1]))
        )
        joined_df = indexed_df.join(broadcast(offsets_df), "task")
        records_df = joined_df.withColumn("topic", lit(self.topic)).selectExpr(
            "topic",
            "0 AS msg_partition",
            f"{table.last_number()}L + end - count + place AS msg_offset",
            "current_timestamp() AS msg_time",
            "CAST(NULL AS BINARY) AS msg_key",
            "CAST(message AS BINARY) AS msg_value",
        )
        table.append(records_df, label, step=pc.sum(row_counts["count"]).as_py())

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all existing messages, followed by any new ones."""
        return stream_files(spark, self.path, MESSAGE_SCHEMA)


MessageLog = KafkaLog | FolderLog


def open_log(location: str) -> MessageLog:
    """Open the log at ``kafka://host:port[,host:port]/topic[?option=value]`` or in a directory."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderLog(location)
    topic = url.path.strip("/") or DEFAULT_TOPIC
    return KafkaLog(url.netloc, topic, dict(parse_qsl(url.query)))
