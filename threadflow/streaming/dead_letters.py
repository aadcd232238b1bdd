"""Validate messages before they reach the layers and route invalid ones to a dead-letter table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadflow.functions.messages import decode_text, message_id
from threadflow.plans.sightings import drop_redeliveries
from threadflow.plans.validation import validate_payloads
from threadflow.schemas import (
    MESSAGE_SCHEMA,
    LOG_POSITION_COLUMNS,
    VALIDATION_ERRORS_TYPE,
    build_schema,
)
from threadflow.sources.tables import MAX_FOLDERS, KeyedTable
from threadflow.streaming.layers import LayerFeed
from threadflow.streaming.runner import run_stream
from threadflow.workspace import cached, run_concurrently

DEAD_LETTER_SCHEMA = build_schema(MESSAGE_SCHEMA, problems=VALIDATION_ERRORS_TYPE)


@dataclass(frozen=True)
class ValidatingFeed:
    """Parses valid messages for ``feed`` and dead-letters the rest, unmodified, to ``path``."""

    feed: LayerFeed
    path: str

    def dead_letters(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, self.path, DEAD_LETTER_SCHEMA, LOG_POSITION_COLUMNS)

    def run(
        self,
        messages_df: DataFrame,
        checkpoint_dir: str,
        trigger_seconds: float | None = None,
    ) -> None:
        feed = self.feed.for_stream()
        dead_letters = self.dead_letters(messages_df.sparkSession)
        dead_letters.take_over()

        def route_batch(batch_df: DataFrame, label: str) -> None:
            payload = decode_text(col("msg_value"))
            with cached(
                validate_payloads(drop_redeliveries(batch_df), payload)
            ) as validated_df:
                valid_df = validated_df.filter("post IS NOT NULL")
                bronze_df = valid_df.select(
                    *LOG_POSITION_COLUMNS, message_id().alias("id"), "post.*"
                )
                invalid_df = validated_df.filter("post IS NULL").drop("post")
                run_concurrently(
                    batch_df.sparkSession,
                    partial(dead_letters.upsert, invalid_df, label),
                    *(
                        partial(feed.write_layer, name, bronze_df, label)
                        for name in feed.layers
                    ),
                )
            dead_letters.compact(MAX_FOLDERS)

        run_stream(messages_df, route_batch, checkpoint_dir, trigger_seconds)
