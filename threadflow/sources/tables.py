"""Parquet tables with atomic batch commits. Data written by earlier runs is never deleted.

Each batch is written to a hidden staging directory and then renamed to ``batch=<number>_<label>``,
so readers never see a partial batch. An existing label marks a batch as committed, which makes
retries idempotent. A table supports one writer at a time and requires atomic renames.
"""

import uuid
from bisect import bisect_left, insort
from collections.abc import Callable, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, unix_date
from pyspark.sql.types import StructType

from threadflow.functions.times import utc_day
from threadflow.operators.joins import filter_by_keys
from threadflow.operators.ranking import get_latest_rows
from threadflow.schemas import BOOLEAN, INT, STRING, enforce_schema, build_schema
from threadflow.sources.files import StoragePath

# Label prefix for a compacted directory, followed by the number of batches it covers. It sorts
# after all other labels, so the directory is listed directly after the last batch it covers.
_COMPACTION_MARKER = "~"
_DAY_COLUMN = "epoch_day"

# Streaming jobs compact their output tables to at most this many active directories.
MAX_FOLDERS = 24


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).filter("false").selectExpr(*nulls)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a plain Parquet table to a path that must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def generate_batch_label() -> str:
    """Generate a unique label for a write that is not a retry."""
    return uuid.uuid4().hex


def _batch_dir_name(batch_number: int, label: str) -> str:
    return f"batch={batch_number:019d}_{label}"


def _parse_batch_number(batch_dir: str) -> int:
    return int(batch_dir.removeprefix("batch=").partition("_")[0])


def _parse_batch_count(batch_dir: str) -> int:
    return int(batch_dir.partition(_COMPACTION_MARKER)[2] or 1)


class AppendOnlyTable:
    """An append-only Parquet table with idempotent batch writes."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._root = StoragePath(spark, path)

    def holds(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return bool(self._folders(label))

    def last_number(self) -> int:
        """Return the latest batch number, or 0 if there are no batches."""
        batch_dirs = self._folders()
        return _parse_batch_number(batch_dirs[-1]) if batch_dirs else 0

    def append(self, df: DataFrame, label: str, step: int = 1) -> bool:
        """Append a batch numbered ``step`` above the latest. Return False if the label exists."""
        return self._commit(enforce_schema(df, self.schema), label, step)

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Columns missing from older batches are read as null."""
        if not self._folders():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def batch(self, label: str) -> DataFrame:
        """Read the rows written by the batch with this label."""
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{self._folders(label)[0]}"
        )

    def _folders(self, label: str = "*") -> Sequence[str]:
        return self._root.names(f"batch={'[0-9]' * 19}_{label}")

    def _commit(self, df: DataFrame, label: str, step: int = 1) -> bool:
        if self.holds(label):
            return False
        self._write(df, _batch_dir_name(self.last_number() + step, label))
        return True

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _write(self, df: DataFrame, batch_dir: str) -> None:
        staging_dir = f"_pending-{uuid.uuid4().hex}"
        self._writer(df).parquet(f"{self.path}/{staging_dir}")
        self._root.rename(staging_dir, batch_dir)


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table with one row per key, where a later write replaces the whole row.

    Writes only append their own rows; reads deduplicate by key. With ``recency``, the row with the
    highest values in those columns is kept, regardless of write order. With ``daily``, the first
    key column is a timestamp, and data is partitioned by UTC day so lookups can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        recency: Sequence[str] = (),
        daily: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.recency = list(recency)
        self.daily = daily
        self._known: list[str] | None = None
        self._own: set[str] = set()

    def take_over(self) -> None:
        """Cache the directory listing and maintain it in memory. Safe only for the sole writer.

        The cache holds the active directories and the latest batch, as no other can be retried.
        """
        self._known = None
        self._forget_spare()

    def upsert(self, df: DataFrame, label: str) -> bool:
        """Insert or replace rows, which must have unique keys. Return False if the label exists."""
        return self.append(df, label)

    def replace(self, old_df: DataFrame, new_df: DataFrame, label: str) -> None:
        """Atomically upsert ``new_df`` and delete the keys that appear only in ``old_df``."""
        tombstones_df = old_df.select(
            *self.key, *self.recency, lit(False).alias("_kept")
        )
        upserts_df = enforce_schema(new_df, self.schema).withColumn("_kept", lit(True))
        changes_df = upserts_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(get_latest_rows(changes_df, self.key, "_kept"), label)

    def read(self) -> DataFrame:
        """Read the current row for each key. The snapshot is unaffected by later writes."""
        return self._visible(self._winners(self._live_folders()))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns are a subset of the key.

        The first column of ``keys_df`` must be non-null and should allow file skipping.
        """
        return self._visible(self._winners(self._live_folders(), keys_df))

    def touched_by(self, label: str, group_cols: Sequence[str]) -> DataFrame:
        """Return all current rows in the groups affected by the given batch."""
        if self.last_number() == 1:
            return self.read()
        return self.lookup(self.batch(label).select(*group_cols))

    def compact(self, max_folders: int = 1) -> None:
        """Compact the newest directories so that a read scans at most ``max_folders``.

        Older directories are included as long as they cover no more batches than the merge so far.
        This keeps write amplification logarithmic, even when compacting after every batch.
        """
        active_dirs = self._live_folders()
        if len(active_dirs) <= max_folders:
            return
        sizes = [_parse_batch_count(batch_dir) for batch_dir in active_dirs]
        merge_count = len(active_dirs) - max_folders + 1
        while merge_count < len(active_dirs) and sizes[merge_count] <= sum(
            sizes[:merge_count]
        ):
            merge_count += 1
        label = f"{_COMPACTION_MARKER}{sum(sizes[:merge_count]):019d}"
        self._write(
            self._winners(active_dirs[:merge_count]),
            _batch_dir_name(_parse_batch_number(active_dirs[0]), label),
        )
        if self._known is not None:
            self._forget_spare()

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table to one directory. ``transform`` must preserve keys and columns."""
        batch_number = self.last_number() + 1
        df = transform(self._winners(self._live_folders()))
        self._write(
            df,
            _batch_dir_name(batch_number, f"{_COMPACTION_MARKER}{batch_number:019d}"),
        )

    def spare_folders(self) -> list[str]:
        """List the obsolete directories, which new reads skip and the owner may eventually delete.

        The latest batch is always excluded because its label is needed to detect a retry.
        """
        latest_number = self.last_number()
        active_dirs = self._live_folders()
        older_dirs = (
            name
            for name in self._folders()
            if _parse_batch_number(name) < latest_number
        )
        return [f"{self.path}/{name}" for name in older_dirs if name not in active_dirs]

    def remove_own_spare_folders(self) -> None:
        """Delete the obsolete directories this instance wrote, invalidating earlier snapshots."""
        for path in self._own.intersection(self.spare_folders()):
            StoragePath(self.spark, path).remove()
            self._own.remove(path)

    def _forget_spare(self) -> None:
        batch_dirs = self._folders()
        latest_index = bisect_left(batch_dirs, _batch_dir_name(self.last_number(), ""))
        latest_dirs = (batch_dirs[i] for i in range(latest_index, len(batch_dirs)))
        self._known = sorted({*self._live_folders(), *latest_dirs})

    def _folders(self, label: str = "*") -> Sequence[str]:
        if self._known is None:
            return super()._folders(label)
        return [
            name for name in self._known if fnmatchcase(name.partition("_")[2], label)
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self.daily:
            return df.write
        with_day_df = df.withColumn(_DAY_COLUMN, unix_date(utc_day(self.key[0])))
        return with_day_df.hint("rebalance", _DAY_COLUMN).write.partitionBy(_DAY_COLUMN)

    def _write(self, df: DataFrame, batch_dir: str) -> None:
        super()._write(df, batch_dir)
        if self._known is None:
            self._own.add(f"{self.path}/{batch_dir}")
        else:
            insort(self._known, batch_dir)

    def _live_folders(self) -> list[str]:
        """List the active directories (those not superseded by compaction), newest first."""
        batch_dirs, active_dirs = self._folders(), []
        end = len(batch_dirs)
        while end:
            active_dirs.append(batch_dirs[end - 1])
            first_number = (
                _parse_batch_number(active_dirs[-1])
                - _parse_batch_count(active_dirs[-1])
                + 1
            )
            end = bisect_left(batch_dirs, _batch_dir_name(first_number, ""), hi=end)
        return active_dirs

    def _winners(
        self, batch_dirs: Sequence[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key in the given directories, including tombstones."""
        storage_schema = build_schema(self.schema, _kept=BOOLEAN)
        if not batch_dirs:
            return create_empty_df(self.spark, storage_schema)
        day_col = _DAY_COLUMN if self.daily else None
        read_schema = build_schema(
            storage_schema, batch=STRING, **({day_col: INT} if day_col else {})
        )
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        versions_df = reader.parquet(
            *(f"{self.path}/{batch_dir}" for batch_dir in batch_dirs)
        )
        if keys_df is not None:
            versions_df = filter_by_keys(versions_df, keys_df, day_col)
        if len(batch_dirs) > 1:
            versions_df = get_latest_rows(versions_df, self.key, *self.recency, "batch")
        return versions_df.drop("batch", _DAY_COLUMN)

    def _visible(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.filter("_kept IS NOT FALSE").drop("_kept")
