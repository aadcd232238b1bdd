"""File and directory utilities for any Hadoop-compatible filesystem."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES_PER_CORE = 128 << 20


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: float = math.inf,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the Parquet or JSON files under ``path``, oldest first.

    Micro-batch size is capped by cluster capacity or ``batch_bytes``, whichever is smaller.
    """
    max_bytes = min(
        batch_bytes, BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # By default, Spark ignores new files whose modification time is more than a week old.
    options = {
        "maxBytesPerTrigger": int(max_bytes) + 1,
        "maxFileAge": "36500d",
        "timeZone": "UTC",
    }
    return spark.readStream.load(
        path, file_format, schema, recursiveFileLookup=True, **options
    )


class ContentSummary(NamedTuple):
    files: int
    bytes: int
    changed_at_millis: int


class StoragePath:
    """A path on a Hadoop-compatible filesystem. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def create(self) -> None:
        self._storage.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        self._storage.delete(self._path, True)

    def is_mounted(self) -> bool:
        """Return whether this is a local or network-mounted path, not HDFS or an object store."""
        return self._storage.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        return self._storage.getFileStatus(self._path).isFile()

    def summary(self) -> ContentSummary:
        content = self._storage.getContentSummary(self._path)
        modified_at = self._storage.getFileStatus(self._path).getModificationTime()
        return ContentSummary(content.getFileCount(), content.getLength(), modified_at)

    def names(self, pattern: str) -> Sequence[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return _DirectoryListing(
            self._storage.globStatus(self._to_path(self._path, pattern)) or []
        )

    def rename(self, name: str, new_name: str) -> None:
        """Atomically rename an entry in this directory. The target must not exist."""
        source = self._to_path(self._path, name)
        target = self._to_path(self._path, new_name)
        if self._storage.exists(target) or not self._storage.rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")


class _DirectoryListing(Sequence):
    """A lazy view of a JVM-side listing, so reading the tail of a large directory is cheap."""

    def __init__(self, entries):
        self._entries = entries

    def __len__(self) -> int:
        return len(self._entries)

    def __getitem__(self, index: int) -> str:
        return self._entries[index].getPath().getName()
