"""Test how the streaming layer job handles restarts, failures, replays and interrupts."""

import _thread
import os
import time
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from tests.posts import NOTICE, make_comment, messages, post
from tests.support import assert_rows_equal
from threadflow.jobs import layers
from threadflow.plans.layers import SilverRules, to_bronze
from threadflow.schemas import LAYER_SCHEMAS
from threadflow.sources.files import StoragePath
from threadflow.sources.message_log import FolderLog
from threadflow.sources.stores import FolderStore
from threadflow.streaming.dead_letters import ValidatingFeed
from threadflow.streaming.layers import LayerFeed
from threadflow.streaming.runner import (
    resolve_checkpoint_dir,
    run_stream,
    start_stream,
    supervise_queries,
)
from threadflow.workspace import run_concurrently, stage


@pytest.fixture
def log(spark, tmp_path):
    log = FolderLog(str(tmp_path / "log"))
    # The last message is deliberately truncated.
    messages_df = messages(
        spark, post(comments=[make_comment(NOTICE)]), post(score="3"), b'{"title'
    )
    log.table(spark).append(messages_df, "first")
    return log


@pytest.fixture
def store(tmp_path):
    return FolderStore(str(tmp_path / "out"))


def count_layer_rows(spark, store) -> list[int]:
    return [
        spark.read.parquet(f"{store.path}/{name}").count() for name in LAYER_SCHEMAS
    ]


@dataclass(frozen=True)
class FailingGoldStore(FolderStore):
    def layer(self, spark, name):
        if name == "gold":
            raise OSError("gold is unreachable")
        return super().layer(spark, name)


def test_restart_completes_partially_written_batch(spark, log, store):
    checkpoint_dir = f"{store.path}/progress"
    with pytest.raises(
        StreamingQueryException, match="gold is unreachable"
    ) as exc_info:
        LayerFeed(FailingGoldStore(store.path)).run_and_report(
            log.stream(spark), checkpoint_dir
        )
    assert "{'bronze': 3, 'silver': 3, 'gold': 0}" in exc_info.value.__notes__[0]
    assert not spark.streams.active

    rows_written = LayerFeed(store).run_and_report(log.stream(spark), checkpoint_dir)
    assert rows_written == {"bronze": 0, "silver": 0, "gold": 3}
    assert count_layer_rows(spark, store) == [3, 3, 3]


def test_restart_reads_only_new_messages_and_deduplicates_redeliveries(
    spark, log, store, sample_dir
):
    def run_job() -> list:
        return layers.layers_supervised_run(
            spark, sample_dir, store.path, source=log.path
        )

    assert_rows_equal(run_job(), [(name, 3, 3) for name in LAYER_SCHEMAS])
    assert_rows_equal(run_job(), [(name, 0, 3) for name in LAYER_SCHEMAS])
    log.table(spark).append(
        messages(spark, b'{"title', post(), first_offset=2), "second"
    )
    assert_rows_equal(run_job(), [(name, 2, 4) for name in LAYER_SCHEMAS])


def test_layers_require_only_the_message_log(spark, log, store, tmp_path):
    layers.layers_supervised_run(spark, str(tmp_path), store.path, source=log.path)
    tokens_df = store.layer(spark, "gold").read().select("cleaned_post_body_tokens")
    assert_rows_equal(tokens_df, [(["new", "tax", "tax"],)] * 2 + [(None,)])


def test_ingests_new_file_with_old_modification_time(spark, log, store):
    feed = LayerFeed(store, ["bronze"])
    checkpoint_dir = f"{store.path}/progress"
    feed.run(log.stream(spark), checkpoint_dir)
    log.table(spark).append(messages(spark, post(), first_offset=3), "restored")
    for file in Path(log.path).glob("*restored/*.parquet"):
        os.utime(file, (1_000_000, 1_000_000))
    assert feed.run_and_report(log.stream(spark), checkpoint_dir) == {"bronze": 1}


def test_small_batch_writes_one_file_per_layer(spark, log, store, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    LayerFeed(store).run(log.stream(spark), f"{store.path}/progress")
    assert len(list(Path(store.path).glob("*/batch=*/*.parquet"))) == len(LAYER_SCHEMAS)


def test_long_running_stream_compacts_table_and_lists_directory_only_at_startup(
    spark, store, monkeypatch
):
    list_calls, original_names = [], StoragePath.names
    monkeypatch.setattr(
        StoragePath,
        "names",
        lambda *args: list_calls.append(args) or original_names(*args),
    )
    monkeypatch.setattr("threadflow.streaming.layers.MAX_FOLDERS", 3)
    feed = LayerFeed(store, ["bronze"]).for_stream()
    call_counts = []
    for batch_id in [*range(8), 7]:
        bronze_df = to_bronze(
            messages(spark, post(score=batch_id), first_offset=batch_id // 2)
        )
        assert feed.write_layer("bronze", bronze_df, f"stream.{batch_id}") == (
            len(call_counts) < 8
        )
        call_counts.append(len(list_calls))
    assert call_counts[0] == call_counts[-1]
    stored_df = store.layer(spark, "bronze").read()
    assert len({Path(file).parent for file in stored_df.inputFiles()}) <= 3
    assert_rows_equal(stored_df.select("score"), [(1,), (3,), (5,), (7,)])


def test_staged_tables_are_deleted_after_batch(spark, log, tmp_path):
    staged_files = []

    def stage_twice(batch, label):
        staged_dfs = [stage(batch), *run_concurrently(spark, lambda: stage(batch))]
        staged_files.extend(
            urlsplit(file).path for df in staged_dfs for file in df.inputFiles()
        )

    run_stream(log.stream(spark), stage_twice, str(tmp_path / "a"))
    assert len(staged_files) >= 2 and not any(map(os.path.exists, staged_files))


def test_single_input_file_is_processed_in_multiple_batches(
    spark, sample_dir, tmp_path
):
    for _ in range(2):
        layers.layers_fanout_stream(spark, sample_dir, tmp_path, batches=3)
    report_df = layers.layers_supervised_run(spark, sample_dir, tmp_path)
    assert_rows_equal(report_df.select("rows_written"), [(0,)] * 3)
    assert [len(list(tmp_path.glob(f"{name}/batch=*"))) for name in LAYER_SCHEMAS] == [
        3,
        3,
        3,
    ]


def test_replay_overwrites_rows_and_later_runs_use_its_checkpoint(spark, log, store):
    checkpoint_root = f"{store.path}/progress"
    LayerFeed(store, ["silver"]).run(
        log.stream(spark), resolve_checkpoint_dir(spark, checkpoint_root)
    )
    replay_checkpoint_dir = resolve_checkpoint_dir(spark, checkpoint_root, replay=True)
    LayerFeed(store, ["silver"], SilverRules(notice_openings=[])).run(
        log.stream(spark), replay_checkpoint_dir
    )
    stored_df = store.layer(spark, "silver").read()
    assert_rows_equal(
        stored_df.selectExpr("json_array_length(comments)"), [(1,), (0,), (None,)]
    )
    assert resolve_checkpoint_dir(spark, checkpoint_root) == replay_checkpoint_dir


def test_routes_each_message_to_layers_or_dead_letter_table(spark, log, store):
    validating_feed = ValidatingFeed(LayerFeed(store), f"{store.path}/dead")
    for _ in range(2):
        validating_feed.run(log.stream(spark), f"{store.path}/progress")
    assert count_layer_rows(spark, store) == [2, 2, 2]
    assert_rows_equal(store.layer(spark, "gold").read().select("score"), [(12,), (3,)])
    dead_letters_df = (
        validating_feed.dead_letters(spark)
        .read()
        .select("msg_offset", "msg_value", "problems.problem")
    )
    assert_rows_equal(dead_letters_df, [(2, b'{"title', ["unreadable"])])


def test_one_failing_stream_stops_the_others(spark, log, tmp_path):
    def fail_batch(batch, label):
        raise OSError("disk full")

    healthy_query = start_stream(
        log.stream(spark), lambda *_: None, str(tmp_path / "a"), every_seconds=1
    )
    failing_query = start_stream(
        log.stream(spark), fail_batch, str(tmp_path / "b"), every_seconds=1
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        supervise_queries(healthy_query, failing_query)
    assert not healthy_query.isActive


def interrupt(batch, label) -> None:
    time.sleep(0.3)
    _thread.interrupt_main()
    time.sleep(0.3)


def test_interrupt_stops_unbounded_stream_without_error(spark, log, tmp_path):
    run_stream(log.stream(spark), interrupt, str(tmp_path / "a"), every_seconds=1)
    assert not spark.streams.active


def test_interrupt_propagates_if_stream_has_not_caught_up(spark, log, tmp_path):
    with pytest.raises(KeyboardInterrupt):
        run_stream(log.stream(spark), interrupt, str(tmp_path / "a"))
    assert not spark.streams.active


def test_stream_config_is_applied_without_changing_session_config(spark, log, tmp_path):
    original_conf = spark.conf.getAll
    supervise_queries(
        start_stream(log.stream(spark), lambda *_: None, str(tmp_path / "a"))
    )
    assert spark.conf.getAll == original_conf
    assert "RocksDBStateStoreProvider" in (tmp_path / "a" / "offsets" / "0").read_text()
