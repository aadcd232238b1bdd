"""Test purging removed posts from the stored layers. All posts are synthetic."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_archive import write_archive
from tests.posts import SENT_AT, make_comment, messages, post
from tests.support import assert_rows_equal, get_physical_plan
from threadflow.jobs.store import removed_post_purge
from threadflow.plans.layers import to_bronze
from threadflow.plans.purge import purge_removed_posts
from threadflow.schemas import LAYER_SCHEMAS
from threadflow.sources.stores import FolderStore
from threadflow.sources.tables import KeyedTable
from threadflow.streaming.layers import LayerFeed

# (message payload, whether it should be purged)
PURGE_CASES = [
    (post(url="gone", post_body="Private words", comments=[make_comment()]), True),
    (post(url="gone", post_body="[removed]"), True),
    (post("post_body", url="gone"), True),
    (post(url="gone", post_body="Same link, other post", created_utc=1.0), False),
    (post(url="restored", post_body="[removed]"), False),
    (post(url="restored", post_body="Back again"), False),
    (post(url="alike", post_body="[Removed]"), False),
    (post("url", post_body="No link"), False),
    (post("url", post_body="[removed]"), False),
    (post("created_utc", url="timeless", post_body="[removed]"), False),
]


@pytest.fixture
def log(spark):
    return messages(spark, *(payload for payload, _ in PURGE_CASES))


@pytest.fixture
def open_tables(spark, tmp_path):
    store = FolderStore(str(tmp_path / "out"))
    return lambda: {name: store.layer(spark, name) for name in LAYER_SCHEMAS}


def find_files_containing(directory: Path, word: str) -> set[Path]:
    files = directory.rglob("*.parquet")
    return {
        file
        for file in files
        if word in str(pq.ParquetFile(file).read().to_pylist()).lower()
    }


def write_message_archive(directory: Path, rows: list[dict]) -> str:
    return write_archive(directory / "in", {"post_messages": rows})


def test_purge_erases_removed_bodies_from_all_files_and_is_idempotent(
    spark, log, tmp_path, open_tables
):
    output_dir = tmp_path / "out"
    actual_df = removed_post_purge(
        spark,
        write_message_archive(tmp_path, 2 * log.toArrow().to_pylist()),
        output_dir,
    )
    expected = []
    for offset, (payload, is_purged) in enumerate(PURGE_CASES):
        body = None if is_purged else payload["post_body"]
        preserved_values = (payload["title"], len(payload["comments"]))
        expected.append(
            (offset, is_purged, body, body, *preserved_values, body and body.lower())
        )
    assert_rows_equal(
        actual_df.drop("topic", "msg_partition", "cleaned_post_body_tokens"), expected
    )
    assert find_files_containing(output_dir, "again") and not find_files_containing(
        output_dir, "private"
    )

    paths_before = set(output_dir.rglob("*"))
    assert purge_removed_posts(open_tables(), log).leftovers == []
    assert set(output_dir.rglob("*")) == paths_before


def test_message_timestamp_takes_precedence_over_offset(spark, tmp_path):
    rows = messages(spark, post(post_body="[removed]"), post()).toArrow().to_pylist()
    rows[0]["msg_time"] = SENT_AT + timedelta(hours=1)
    actual_df = removed_post_purge(spark, write_message_archive(tmp_path, rows))
    assert_rows_equal(actual_df.select("purged", "bronze_body"), [(True, None)] * 2)


def test_directories_from_previous_runs_are_reported_but_not_deleted(
    log, tmp_path, open_tables
):
    LayerFeed(FolderStore(str(tmp_path / "out"))).write(to_bronze(log), "earlier")
    leftover_dirs = purge_removed_posts(open_tables(), log).leftovers
    assert len(leftover_dirs) == len(LAYER_SCHEMAS)
    assert {
        str(file.parent) for file in find_files_containing(tmp_path, "private")
    } == set(leftover_dirs)
    for table in open_tables().values():
        assert "private" not in str(table.read().collect()).lower()


def test_interrupted_purge_completes_on_retry(log, tmp_path, open_tables, monkeypatch):
    def raise_storage_error() -> None:
        raise OSError("storage is away")

    tables = open_tables()
    LayerFeed(FolderStore(str(tmp_path / "out")), taken_over=tables).write(
        to_bronze(log), "all"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables["gold"], "compact", raise_storage_error)
        purge_removed_posts(tables, log)
    assert find_files_containing(tmp_path, "private")
    purge_removed_posts(tables, log)
    assert not find_files_containing(tmp_path, "private")


def test_each_layer_is_rewritten_once_without_shuffle(
    log, tmp_path, open_tables, monkeypatch
):
    tables, plans = open_tables(), []
    LayerFeed(FolderStore(str(tmp_path / "out")), taken_over=tables).write(
        to_bronze(log), "all"
    )
    monkeypatch.setattr(
        KeyedTable,
        "_writer",
        lambda _, df: plans.append(get_physical_plan(df)) or df.write,
    )
    purge_removed_posts(tables, log)
    assert len(plans) == len(LAYER_SCHEMAS)
    assert not any("hashpartitioning" in plan for plan in plans)
