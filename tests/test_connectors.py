"""Tests for the options and data passed to the Kafka and Cassandra connectors.

Spark's read and write calls are mocked, so no broker or database is involved.
"""

from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.posts import SENT_AT, messages, post
from tests.support import assert_rows_equal, create_df
from threadflow.plans.layers import to_bronze
from threadflow.schemas import LAYER_SCHEMAS, MESSAGE_SCHEMA, enforce_schema
from threadflow.sources.message_log import FolderLog, KafkaLog, open_log
from threadflow.sources.stores import CassandraStore, FolderStore, open_store
from threadflow.streaming.layers import LayerFeed

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def test_uri_selects_log_and_store_backend():
    assert open_log("kafka://a:1,b:2/news?failOnDataLoss=false") == KafkaLog(
        "a:1,b:2", "news", {"failOnDataLoss": "false"}
    )
    assert open_store("cassandra://db/forum?bronze=raw") == CassandraStore(
        "db", "forum", {"bronze": "raw"}
    )
    assert open_log("hdfs:///log") == FolderLog("hdfs:///log")
    assert open_store("/layers") == FolderStore("/layers")


def test_reads_topic_as_messages_from_earliest_offset(spark):
    kafka_df = create_df(spark, [(None, b"{}", "news", 2, 7, SENT_AT)], KAFKA_SCHEMA)
    with patch.object(DataStreamReader, "load", return_value=kafka_df) as mock_load:
        stream_df = open_log("kafka://a:1/news?maxOffsetsPerTrigger=5").stream(spark)
    expected_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:1",
        "subscribe": "news",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    assert mock_load.call_args.kwargs.items() >= expected_options.items()
    assert_rows_equal(
        enforce_schema(stream_df, MESSAGE_SCHEMA).drop("msg_time"),
        [("news", 2, 7, None, b"{}")],
    )


def test_messages_are_published_as_unkeyed_bytes(spark):
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        KafkaLog("a:1", "news").publish(
            create_df(spark, [(1, "é")], "id int, message string"), "x"
        )
    kafka_options = {"kafka.bootstrap.servers": "a:1", "topic": "news"}
    assert mock_save.call_args.kwargs == {
        "format": "kafka",
        "mode": "append",
        **kafka_options,
    }
    published_df = mock_save.call_args.args[0]._df
    assert published_df.columns == ["value"]
    assert_rows_equal(published_df, [("é".encode(),)])


def test_layers_are_appended_to_their_cassandra_tables(spark):
    feed = LayerFeed(open_store("cassandra://db/forum?bronze=raw"))
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        feed.write(to_bronze(messages(spark, post())), "x")
    calls_by_table = {call.kwargs["table"]: call for call in mock_save.call_args_list}
    for table, layer in {"raw": "bronze", "silver": "silver", "gold": "gold"}.items():
        assert calls_by_table[table].args[0]._df.columns == LAYER_SCHEMAS[layer].names
        assert calls_by_table[table].kwargs == {
            "format": "org.apache.spark.sql.cassandra",
            "mode": "append",
            "spark.cassandra.connection.host": "db",
            "keyspace": "forum",
            "table": table,
        }
