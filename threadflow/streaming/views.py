"""Base class for streaming views: result tables updated incrementally after each micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadflow.sources.tables import MAX_FOLDERS, KeyedTable
from threadflow.streaming.runner import run_stream


class StreamingView(ABC):
    """A materialized view that stores its result, auxiliary tables and checkpoint in one directory.

    Late data is always included, and the final result is independent of batch boundaries.
    Subclasses declare ``schema`` and ``key`` and implement ``update``, which must be
    idempotent for a given batch label.
    """

    schema: StructType
    key: Sequence[str]
    daily = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables: list[KeyedTable] = []
        self.result = self.table("result", self.schema, self.key, self.daily)

    def table(
        self, name: str, schema: StructType, key: Sequence[str], daily: bool = False
    ) -> KeyedTable:
        """Register a table with this view. Set ``daily`` if batches mix old and recent timestamps."""
        path = f"{self.folder}/{name}"
        self.tables.append(KeyedTable(self.spark, path, schema, key, daily=daily))
        return self.tables[-1]

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations that run within the streaming query and may use its state store."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, label: str) -> None:
        """Apply one batch of prepared rows to the tables."""

    def follow(
        self, stream: DataFrame, every_seconds: float | None = None
    ) -> DataFrame:
        """Run the stream from its checkpoint and return the result once it stops."""

        def process_batch(batch: DataFrame, label: str) -> None:
            self.update(batch, label)
            for table in self.tables:
                table.compact(MAX_FOLDERS)

        for table in self.tables:
            table.take_over()
        run_stream(
            self.prepare(stream),
            process_batch,
            f"{self.folder}/progress",
            every_seconds,
        )
        return self.result.read()
