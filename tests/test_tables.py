"""Test stored tables, dumps, the file-based message log and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.odd_archive import COMMUNITIES
from tests.support import assert_rows_equal, create_df, get_physical_plan
from threadflow.schemas import (
    FORUM_POSTS_SCHEMA,
    INT,
    STRING,
    SchemaMismatchError,
    build_schema,
)
from threadflow.sources.archive import Archive
from threadflow.sources.dumps import land_dump, read_dump
from threadflow.sources.message_log import FolderLog
from threadflow.sources.tables import AppendOnlyTable, KeyedTable
from threadflow.workspace import get_shared_root

SCHEMA = build_schema(id=INT, version=INT, value=STRING)


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, records, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, key=["id"])


def test_later_upsert_replaces_entire_row(table, rows):
    assert_rows_equal(table.read(), [])
    table.upsert(rows((1, 5, "a"), (2, 5, "b")), "zebra")
    snapshot_df = table.read()
    table.upsert(rows((1, 4, None)), "apple")
    assert_rows_equal(table.read(), [(1, 4, None), (2, 5, "b")])
    assert_rows_equal(snapshot_df, [(1, 5, "a"), (2, 5, "b")])


def test_upsert_with_recency_ignores_late_older_version(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, key=["id"], recency=["version"])
    table.upsert(rows((1, 5, "a")), "first")
    table.upsert(rows((1, 4, "late")), "second")
    assert_rows_equal(table.read(), [(1, 5, "a")])


def test_batch_retry_is_idempotent(spark, tmp_path, rows):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    for label in ("stream.11", "stream.1", "stream.11"):
        table.append(rows((1, 1, label)), label)
    assert_rows_equal(table.read(), [(1, 1, "stream.1"), (1, 1, "stream.11")])


def test_failed_write_is_not_visible_and_can_be_retried(table, rows):
    table.upsert(rows((1, 1, "a")), "first")
    with pytest.raises(PySparkException):
        table.upsert(rows((1, 2, "b")).withColumn("id", expr("int(value)")), "second")
    assert_rows_equal(table.read(), [(1, 1, "a")])
    table.upsert(rows((1, 2, "b")), "second")
    assert_rows_equal(table.read(), [(1, 2, "b")])


def test_upsert_rejects_schema_mismatch(table, rows):
    with pytest.raises(SchemaMismatchError):
        table.upsert(rows((1, 1, "a")).drop("value"), "first")
    assert not table.holds("first")


def test_replace_deletes_keys_missing_from_replacement(table, rows):
    table.upsert(rows((1, 1, "a"), (2, 1, "b"), (3, 1, "c")), "first")
    table.replace(
        table.read().filter("id < 3"), rows((2, 2, "new"), (4, 2, "d")), "second"
    )
    assert_rows_equal(table.read(), [(2, 2, "new"), (3, 1, "c"), (4, 2, "d")])


@pytest.mark.parametrize("key", ["id", "timestamp_seconds(id)"])
def test_lookup_skips_files_outside_key_range(spark, tmp_path, rows, key):
    def create_keyed_df(*records):
        return rows(*records).withColumn("id", expr(key))

    table = KeyedTable(spark, str(tmp_path), create_keyed_df().schema, key=["id"])
    table.upsert(create_keyed_df((0, 1, "below the range")), "old")
    table.upsert(create_keyed_df((1, 1, "a"), (2, 1, "b"), (3, 1, "c")), "first")
    table.upsert(create_keyed_df((3, 2, "new")), "second")
    # Corrupt the old batch so that only its Parquet footers (min/max statistics) are readable.
    for file in tmp_path.glob("*_old/*.parquet"):
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(content[-footer_size:].rjust(len(content), b"\xff"))
        file.with_name(f".{file.name}.crc").unlink()
    actual_df = table.lookup(
        create_keyed_df((1, 0, ""), (3, 0, ""), (3, 0, ""), (9, 0, "")).select("id")
    )
    assert_rows_equal(actual_df.select("value"), [("a",), ("new",)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_lookup_prunes_daily_partitions_between_keys(spark, tmp_path):
    days_df = spark.range(30).selectExpr(
        "timestamp_seconds(id * 86400 + 5) AS created", "id"
    )
    table = KeyedTable(
        spark, str(tmp_path), days_df.schema, key=["created"], daily=True
    )
    for label in ("first", "second"):
        table.upsert(days_df, label)
    table.compact()
    # Corrupt the partitions that should be pruned so that reading any of them fails.
    for file in tmp_path.glob("*/*/*.parquet"):
        if file.parent.name not in ("epoch_day=0", "epoch_day=29"):
            file.write_bytes(b"not read")
    assert_rows_equal(
        table.lookup(days_df.filter("id IN (0, 29)").drop("id")).select("id"),
        [(0,), (29,)],
    )


def test_compaction_preserves_rows_and_supersedes_older_batches(table, rows):
    table.upsert(rows((1, 1, "a"), (2, 1, "b")), "first")
    table.replace(table.read(), rows((2, 2, "c")), "second")
    table.compact()
    [obsolete_dir] = table.spare_folders()
    for file in Path(obsolete_dir).glob("*.parquet"):
        file.write_bytes(b"no longer read")
    assert "Exchange" not in get_physical_plan(table.read())
    table.upsert(rows((3, 3, "d")), "third")
    assert_rows_equal(table.read(), [(2, 2, "c"), (3, 3, "d")])
    assert table.holds("second")


def test_partial_compaction_limits_directory_count_and_preserves_deletes(table, rows):
    table.upsert(rows((0, 0, "dropped later")), "first")
    for version in range(1, 9):
        deleted_df = table.read().filter(f"id = 0 AND {version} = 6")
        table.replace(
            deleted_df, rows((version % 3 + 1, version, "x")), f"write{version}"
        )
        table.compact(max_folders=3)
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert_rows_equal(table.read(), [(1, 6, "x"), (2, 7, "x"), (3, 8, "x")])


def test_folder_log_assigns_contiguous_offsets(spark, tmp_path):
    log = FolderLog(str(tmp_path), "news")
    for label, size in [("a", 7), ("nothing", 0), ("b", 3), ("a", 7)]:
        log.publish(spark.range(0, size, 1, 5).selectExpr("'é' AS message"), label)
    stored_df = log.table(spark).read().drop("msg_time")
    assert_rows_equal(
        stored_df, [("news", 0, offset, None, "é".encode()) for offset in range(10)]
    )


def test_dumps_round_trip_for_any_community_name(spark, odd_dir, tmp_path):
    posts_df = Archive(spark, odd_dir).posts()
    path = str(tmp_path / "posts")
    land_dump(posts_df, path)
    assert_rows_equal(read_dump(spark, path, FORUM_POSTS_SCHEMA), posts_df)
    for name in {*COMMUNITIES, "unknown"}:
        expected_df = posts_df.filter(posts_df.community == name)
        assert_rows_equal(
            read_dump(spark, path, FORUM_POSTS_SCHEMA, [name]), expected_df
        )


def test_streaming_from_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="post_messages"):
        Archive(spark, str(tmp_path)).stream("post_messages")
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        FolderLog(str(tmp_path / "mistyped")).stream(spark)


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_root(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///x/"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(mock_cluster_session({}))
