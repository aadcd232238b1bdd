"""Post and comment dumps in JSON Lines format, partitioned by community."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, translate, url_encode
from pyspark.sql.types import StructType

from threadflow.schemas import FORUM_COMMENTS_SCHEMA, FORUM_POSTS_SCHEMA
from threadflow.sources.files import StoragePath, stream_files
from threadflow.sources.tables import create_empty_df
from threadflow.workspace import task_count

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def land_dump(rows: DataFrame, path: str, unit: Sequence[str] = ()) -> None:
    """Write rows to a new ``path``, spreading large communities across multiple tasks.

    Rows with equal values in the ``unit`` columns go to the same file, as polls require. Partition
    directories use an ASCII-safe form of the community name; the records keep the original.
    """
    partition_col = concat(lit("r_"), translate(url_encode("community"), "%*+", "___"))
    rows = rows.withColumn("folder", partition_col)
    num_partitions = task_count(rows.sparkSession)
    partitioned_df = (
        rows.repartition(num_partitions, *unit)
        if unit
        else rows.hint("rebalance", "folder")
    )
    partitioned_df.write.partitionBy("folder").options(**JSON_OPTIONS).json(path)


def _partition_dir_name(community: str) -> str:
    """Return the partition directory name that ``land_dump`` uses for a community."""
    encoded = quote_plus(community, safe="*").replace("~", "%7E")
    return "folder=r_" + encoded.translate(str.maketrans("%*+", "___"))


def read_dump(
    spark: SparkSession,
    path: str,
    schema: StructType,
    communities: Sequence[str] | None = None,
) -> DataFrame:
    """Read the given communities (default: all) without listing any other partitions."""
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"there is no dump at {path}")
    reader = spark.read.schema(schema).options(recursiveFileLookup=True, timeZone="UTC")
    if communities is None:
        return reader.json(path)
    requested_paths = {
        f"{path}/{_partition_dir_name(community)}" for community in communities
    }
    existing_paths = [
        p for p in sorted(requested_paths) if StoragePath(spark, p).exists()
    ]
    if not existing_paths:
        return create_empty_df(spark, schema)
    return reader.json(existing_paths).filter(col("community").isin(*communities))


@dataclass(frozen=True)
class Dumps:
    """Extractor source for ``posts`` and ``comments`` dumps, optionally filtered by community."""

    spark: SparkSession
    path: str
    communities: Sequence[str] | None = None

    def posts(self) -> DataFrame:
        return read_dump(
            self.spark, f"{self.path}/posts", FORUM_POSTS_SCHEMA, self.communities
        )

    def comments(self) -> DataFrame:
        return read_dump(
            self.spark, f"{self.path}/comments", FORUM_COMMENTS_SCHEMA, self.communities
        )

    def polls(self, num_batches: int = 1) -> DataFrame:
        """Stream the posts, splitting the backlog into roughly ``num_batches`` micro-batches."""
        total_bytes = sum(
            directory.summary().bytes for directory in self._folders("posts")
        )
        batch_bytes = (
            total_bytes / (num_batches - 0.5)
            if total_bytes and num_batches > 1
            else math.inf
        )
        names = (
            ",".join(map(_partition_dir_name, self.communities))
            if self.communities
            else "folder=*"
        )
        pattern = f"{self.path}/posts/{{{names}}}"
        return stream_files(
            self.spark, pattern, FORUM_POSTS_SCHEMA, batch_bytes, "json"
        )

    def fingerprint(self, settings: str) -> str:
        """Return a hash of the settings and the file metadata of the selected communities."""
        summaries = [
            directory.summary()
            for dump in ("posts", "comments")
            for directory in self._folders(dump)
        ]
        return hashlib.sha256(repr((summaries, settings)).encode()).hexdigest()[:32]

    def _folders(self, dump: str) -> list[StoragePath]:
        names = (
            [""]
            if self.communities is None
            else sorted(map(_partition_dir_name, self.communities))
        )
        directories = (
            StoragePath(self.spark, f"{self.path}/{dump}/{name}") for name in names
        )
        return [directory for directory in directories if directory.exists()]
