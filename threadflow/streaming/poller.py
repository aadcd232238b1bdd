"""Streaming extractor that republishes both listings for each incoming poll."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadflow.plans.extract import ExtractSettings, build_listings_per_poll
from threadflow.plans.posts import POLL_KEY
from threadflow.plans.publishing import Publisher
from threadflow.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from threadflow.sources.tables import AppendOnlyTable
from threadflow.streaming.runner import run_stream

POLL_INTERVAL_SECONDS = 60

POLL_REPORT_SCHEMA = build_schema(
    community=STRING,
    polled_at=TIMESTAMP,
    category=STRING,
    place=INT,
    post_id=LONG,
    score=INT,
    n_comments=INT,
    status=STRING,
)


@dataclass(frozen=True)
class Poller:
    """Converts a stream of polls into messages. Each poll must be contained in a single file.

    ``read_comments`` is called for every micro-batch to pick up newly arrived comments.
    """

    read_comments: Callable[[SparkSession], DataFrame]
    publisher: Publisher
    settings: ExtractSettings = ExtractSettings()

    def report(self, spark: SparkSession) -> AppendOnlyTable:
        """Return the table that records the publish status of each listing entry in each poll."""
        return AppendOnlyTable(
            spark, f"{self.publisher.folder}/polls", POLL_REPORT_SCHEMA
        )

    def publish_polls(self, polls_df: DataFrame, label: str) -> None:
        spark = polls_df.sparkSession
        comments_df = self.read_comments(spark)
        listings_df = build_listings_per_poll(polls_df, comments_df, self.settings)
        key_cols = [*POLL_KEY, "category", "post_id"]
        results_df = self.publisher.publish_listings(listings_df, key_cols, label)
        self.report(spark).append(results_df.select(*POLL_REPORT_SCHEMA.names), label)

    def run(
        self, polls_df: DataFrame, trigger_seconds: float | None = POLL_INTERVAL_SECONDS
    ) -> None:
        """Resume from the checkpoint, publish any unprocessed polls, then wait for new ones."""
        checkpoint_dir = f"{self.publisher.folder}/progress/polls"
        run_stream(polls_df, self.publish_polls, checkpoint_dir, trigger_seconds)
