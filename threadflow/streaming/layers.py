"""The main streaming job: read the message log once and write the bronze, silver and gold layers."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadflow.plans.layers import (
    GoldRules,
    SilverRules,
    to_bronze,
    to_gold,
    to_silver,
    to_storage_format,
)
from threadflow.plans.sightings import drop_redeliveries
from threadflow.schemas import LAYER_SCHEMAS
from threadflow.sources.stores import ConnectorTable, LayerStore
from threadflow.sources.tables import MAX_FOLDERS, KeyedTable
from threadflow.streaming.runner import run_stream
from threadflow.workspace import cached, run_concurrently


@dataclass(frozen=True)
class LayerFeed:
    """Writes messages to the selected layers of a store.

    IDs are derived from log positions and writes are upserts, so redeliveries, retries and replays
    all leave one row per message. A batch interrupted between layers is completed on retry.
    """

    store: LayerStore
    layers: Sequence[str] = tuple(LAYER_SCHEMAS)
    silver_rules: SilverRules = SilverRules()
    gold_rules: GoldRules = GoldRules()
    taken_over: dict[str, KeyedTable] | None = field(default=None, compare=False)

    def for_stream(self) -> "LayerFeed":
        """Return a single-writer copy that caches table listings to keep per-batch cost constant."""
        return replace(self, taken_over={})

    def _table(self, spark: SparkSession, name: str) -> KeyedTable | ConnectorTable:
        table = self.store.layer(spark, name)
        if self.taken_over is None or not isinstance(table, KeyedTable):
            return table
        if self.taken_over.setdefault(name, table) is table:
            table.take_over()
        return self.taken_over[name]

    def write_layer(self, name: str, bronze_df: DataFrame, label: str) -> bool:
        """Upsert a layer derived from bronze rows with unique IDs. Return False on a skipped retry."""
        layer_df = (
            bronze_df if name == "bronze" else to_silver(bronze_df, self.silver_rules)
        )
        if name == "gold":
            layer_df = to_gold(layer_df, self.gold_rules)
        table = self._table(bronze_df.sparkSession, name)
        is_written = table.upsert(to_storage_format(layer_df, table.schema), label)
        if isinstance(table, KeyedTable):
            table.compact(MAX_FOLDERS)
        return is_written

    def write(
        self, bronze_df: DataFrame, label: str, row_counts: Counter | None = None
    ) -> None:
        """Write bronze rows to all layers concurrently, updating ``row_counts`` for each layer."""
        if row_counts is None and len(self.layers) == 1:
            self.write_layer(self.layers[0], bronze_df, label)
            return

        def write_and_count(name: str) -> None:
            if self.write_layer(name, bronze_df, label) and row_counts is not None:
                row_counts[name] += bronze_df.count()

        with cached(bronze_df):
            writes = (partial(write_and_count, name) for name in self.layers)
            run_concurrently(bronze_df.sparkSession, *writes)

    def run(
        self,
        messages_df: DataFrame,
        checkpoint_dir: str,
        trigger_seconds: float | None = None,
        row_counts: Counter | None = None,
    ) -> None:
        """Write a stream of messages to the layers. A failure in any layer stops the query.

        A new ``checkpoint_dir`` replays the log from the beginning.
        """
        feed = self.for_stream()

        def write_batch(batch_df: DataFrame, label: str) -> None:
            feed.write(to_bronze(drop_redeliveries(batch_df)), label, row_counts)

        run_stream(messages_df, write_batch, checkpoint_dir, trigger_seconds)

    def run_and_report(
        self,
        messages_df: DataFrame,
        checkpoint_dir: str,
        trigger_seconds: float | None = None,
    ) -> dict[str, int]:
        """Call ``run`` and return the number of rows written per layer, even if interrupted.

        On failure, the counts are attached to the exception as a note.
        """
        row_counts = Counter(dict.fromkeys(self.layers, 0))
        try:
            self.run(messages_df, checkpoint_dir, trigger_seconds, row_counts)
        except KeyboardInterrupt:
            return dict(row_counts)
        except Exception as error:
            error.add_note(f"rows written per layer: {dict(row_counts)}")
            raise
        return dict(row_counts)
