"""Reader for the directory of Parquet input tables, which are read with explicit schemas."""

import hashlib
import logging
import math
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, least, lit

from threadflow import schemas
from threadflow.functions.text import load_default_stop_words
from threadflow.operators.word_lists import InlineWords, WordList, word_list
from threadflow.sources.files import StoragePath, stream_files
from threadflow.sources.message_log import open_log
from threadflow.sources.tables import AppendOnlyTable
from threadflow.workspace import task_count

log = logging.getLogger(__name__)

TABLE_SCHEMAS = {
    "forum_posts": schemas.FORUM_POSTS_SCHEMA,
    "forum_comments": schemas.FORUM_COMMENTS_SCHEMA,
    "pulled_records": schemas.PULLED_RECORDS_SCHEMA,
    "post_messages": schemas.MESSAGE_SCHEMA,
    "stored_posts": schemas.STORED_POSTS_SCHEMA,
    **{
        f"stored_{layer}": schemas.LAYER_EXPORT_SCHEMA
        for layer in schemas.LAYER_SCHEMAS
    },
    "sentiment_labels": schemas.SENTIMENT_LABELS_SCHEMA,
    "stop_words": schemas.STOP_WORDS_SCHEMA,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON_SCHEMA,
    "watch_terms": schemas.WATCH_TERMS_SCHEMA,
}

# Tables up to this size have too few input splits to use all cores and are cheap to repartition.
SMALL_TABLE_BYTES = 32 << 20

_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


class Archive:
    """A directory of ``<table>.parquet`` tables, each a single file or a directory of files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._root = str(data_dir).rstrip("/")

    def _path(self, table: str) -> str:
        path = f"{self._root}/{table}.parquet"
        if not StoragePath(self.spark, path).exists():
            raise FileNotFoundError(f"the table {table} is not in {self._root}")
        return path

    def _pattern(self, table: str) -> str:
        """Return the table path as a glob, since Spark can stream a single file only via a glob."""
        return self._path(table).removesuffix("parquet") + "{parquet}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self._path(table))

    def check_columns(self, table: str, *files: str) -> None:
        """Raise if the merged schema of ``files`` (default: all) differs from the declared one."""
        paths = [
            _GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(file)) for file in files
        ] or [self._path(table)]
        try:
            merged_df = self.spark.read.parquet(*paths, mergeSchema=True)
        except Exception as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            raise schemas.SchemaMismatchError(
                f"the files of {table} differ in their types"
            ) from error
        schemas.enforce_schema(merged_df, TABLE_SCHEMAS[table])

    def check_batch(self, table: str, batch_df: DataFrame) -> DataFrame:
        """Validate the schemas of the source files in the ``_file`` column, then drop that column.

        Spark reads missing columns as null, so files with an all-null column are checked separately.
        """
        has_all_null_column = (
            least(*(count(name) for name in TABLE_SCHEMAS[table].names)) == 0
        )
        needs_check_by_file = dict(
            batch_df.groupBy("_file").agg(has_all_null_column).collect()
        )
        if needs_check_by_file:
            self.check_columns(table, *needs_check_by_file)
        for file in filter(needs_check_by_file.get, needs_check_by_file):
            self.check_columns(table, file)
        return batch_df.drop("_file")

    def stream(self, table: str) -> DataFrame:
        """Stream the table's existing files, followed by any new ones."""
        return stream_files(self.spark, self._pattern(table), TABLE_SCHEMAS[table])

    def stream_in_batches(
        self, table: str, num_batches: int, split_dir: str
    ) -> DataFrame:
        """Stream the table in several micro-batches so that progress is checkpointed incrementally.

        A directory is read in place. A single file would form one batch, so it is first split
        into ``split_dir``. Later runs reuse the split.
        """
        spark, schema = self.spark, TABLE_SCHEMAS[table]
        path = self._pattern(table)
        location = StoragePath(spark, self._path(table))
        if location.is_file():
            split_df = self.read(table).repartition(
                num_batches * math.ceil(task_count(spark) / num_batches)
            )
            AppendOnlyTable(spark, split_dir, schema).append(
                split_df, self.fingerprint([table])
            )
            path = split_dir
            location = StoragePath(spark, split_dir)
        # Files are not split across batches, so the size limit needs some headroom.
        return stream_files(
            spark, path, schema, location.summary().bytes / (num_batches - 0.5)
        )

    def posts(self) -> DataFrame:
        return self._read_texts("forum_posts", ["post_id"])

    def comments(self) -> DataFrame:
        return self.read("forum_comments")

    def polls(self) -> DataFrame:
        """Stream the posts. Batches consist of whole files, so a poll must not span files."""
        return self.stream("forum_posts")

    def messages(self) -> DataFrame:
        return self._read_texts("post_messages", schemas.LOG_POSITION_COLUMNS)

    def message_stream(self, source: str | None = None) -> DataFrame:
        """Stream messages from ``source`` (a Kafka topic or directory), or else from the archive."""
        return (
            open_log(source).stream(self.spark)
            if source
            else self.stream("post_messages")
        )

    def pulled_records(self) -> DataFrame:
        return self._read_texts("pulled_records", ["record_id"])

    def _read_texts(self, table: str, partition_cols: Sequence[str]) -> DataFrame:
        """Read a table, repartitioning it if small to parallelize expensive text processing."""
        if (
            StoragePath(self.spark, self._path(table)).summary().bytes
            > SMALL_TABLE_BYTES
        ):
            return self.read(table)
        return self.read(table).repartition(
            self.spark.sparkContext.defaultParallelism, *partition_cols
        )

    def fingerprint(self, tables: Sequence[str], settings: str = "") -> str:
        """Return a hash of the settings and the file metadata of the given tables."""
        summaries = [
            StoragePath(self.spark, self._path(table)).summary() for table in tables
        ]
        return hashlib.sha256(repr((summaries, settings)).encode()).hexdigest()[:32]

    def layer_exports(self) -> DataFrame:
        """Union the exports of all three layers, tagging each row with its ``layer``."""
        exports = (
            self.read(f"stored_{n}").withColumn("layer", lit(n))
            for n in schemas.LAYER_SCHEMAS
        )
        return reduce(DataFrame.union, exports)

    def labels(self) -> DataFrame:
        return self.read("sentiment_labels")

    def watch_terms(self) -> DataFrame:
        return self.read("watch_terms")

    def stop_words(self) -> WordList:
        """Load the archive's stop words, falling back to the defaults if the table is missing."""
        try:
            return word_list(self.read("stop_words"))
        except FileNotFoundError as error:
            log.warning("%s; using the default stop words", error)
            return InlineWords(load_default_stop_words())

    def lexicon(self) -> WordList:
        return word_list(self.read("sentiment_lexicon"), "polarity")
