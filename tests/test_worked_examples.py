"""Batch reports and streaming views on small synthetic archives with hand-computed results."""

import json
from datetime import datetime, timedelta

import pytest

from tests.odd_archive import START_TIME, generate_edge_case_tables, write_archive
from tests.posts import post
from tests.support import assert_rows_equal, create_df
from threadflow.jobs import audits, history, live, sentiment
from threadflow.operators.joins import fanout_join

WORD_LIST_TABLES = ("stop_words", "sentiment_lexicon", "watch_terms")


def timestamp_at(minutes: float) -> datetime:
    return START_TIME.replace(tzinfo=None) + timedelta(minutes=minutes)


def make_message_row(offset: int, minutes: float, **overrides) -> dict:
    value = json.dumps(post(**overrides)).encode()
    position = {"topic": "posts", "msg_partition": 0, "msg_offset": offset}
    return {**position, "msg_time": timestamp_at(minutes), "msg_value": value}


def make_layer_row(offset: int, minutes: float, **overrides) -> dict:
    return {
        **make_message_row(offset, 0),
        **post(**overrides),
        "written_at": timestamp_at(minutes),
    }


def make_comment_row(comment_id: int, body: str, created: float) -> dict:
    defaults = {
        "post_id": 1,
        "kind": "comment",
        "author": "ana",
        "fetched_at": START_TIME,
    }
    return {**defaults, "comment_id": comment_id, "body": body, "created_utc": created}


@pytest.fixture
def archive(tmp_path):
    word_lists = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name in WORD_LIST_TABLES
    }
    return lambda **tables: write_archive(tmp_path, word_lists | tables)


def test_history_state_and_offset_gaps_for_single_post(spark, archive):
    log = [
        make_message_row(0, 0, post_body="a", score=1),
        make_message_row(1, 30, post_body="a", score=4),
        make_message_row(1, 30, post_body="a", score=4),
        make_message_row(5, 60, post_body="b", score=9, category="hot"),
        make_message_row(2, 180, post_body="a", score=5, category="hot"),
    ]
    data_dir = archive(post_messages=log)
    assert_rows_equal(
        history.post_edit_history(spark, data_dir).drop("url", "created"),
        [
            (1, "a", timestamp_at(0), timestamp_at(60), 2),
            (2, "b", timestamp_at(60), timestamp_at(180), 1),
            (3, "a", timestamp_at(180), None, 1),
        ],
    )
    assert_rows_equal(
        history.post_score_trajectory(spark, data_dir).select(
            "points_per_hour", "peak_score"
        ),
        [(None, 1), (6.0, 4), (10.0, 9), (-2.0, 9)],
    )
    state = live.post_state_merge(spark, data_dir)
    assert_rows_equal(
        state.select("n_messages", "ever_hot", "max_score", "score"), [(4, True, 9, 5)]
    )
    assert_rows_equal(
        live.stream_new_to_hot(spark, data_dir).select("wait_seconds"), [(3600.0,)]
    )
    gaps = audits.offset_gap_audit(spark, data_dir)
    assert_rows_equal(gaps.select("first_missing", "last_missing"), [(3, 4)])


def test_reconciliation_and_backlog_for_lagging_layers(spark, archive):
    data_dir = archive(
        post_messages=[make_message_row(0, 0), make_message_row(1, 10)],
        stored_bronze=[
            make_layer_row(0, -5),
            make_layer_row(1, 60),
            make_layer_row(1, 200, score=0),
        ],
        stored_silver=[make_layer_row(1, 10.5), make_layer_row(9, 500)],
    )
    assert_rows_equal(
        audits.layers_reconcile(spark, data_dir).select(
            "layer", "msg_offset", "problem"
        ),
        [
            ("bronze", 1, "duplicate"),
            ("bronze", 1, "mismatch"),
            ("silver", 0, "missing"),
            ("silver", 9, "orphan"),
            ("gold", 0, "pending"),
            ("gold", 1, "pending"),
        ],
    )
    assert_rows_equal(
        audits.layer_backlog_hourly(spark, data_dir),
        [
            ("bronze", timestamp_at(0), 2, 1, 0.0, 1, timestamp_at(10)),
            ("bronze", timestamp_at(60), 0, 1, 3000.0, 0, None),
            ("silver", timestamp_at(0), 2, 1, 30.0, 1, timestamp_at(0)),
            ("silver", timestamp_at(60), 0, 0, None, 1, timestamp_at(0)),
            ("gold", timestamp_at(0), 2, 0, None, 2, timestamp_at(0)),
            ("gold", timestamp_at(60), 0, 0, None, 2, timestamp_at(0)),
        ],
    )


def test_sentiment_and_bursts_for_single_thread(spark, archive):
    start = START_TIME.timestamp()
    comments = [
        make_comment_row(1, "Good, good!", start),
        make_comment_row(2, "not bad", start + 600),
    ]
    data_dir = archive(
        forum_comments=[
            *comments,
            make_comment_row(3, "awful http://good", start + 4000),
        ]
    )
    scored = sentiment.comment_sentiment(spark, data_dir)
    assert_rows_equal(
        scored.select("comment_id", "polarity_sum"), [(1, 4), (2, 2), (3, -3)]
    )
    bursts = live.stream_thread_bursts(spark, data_dir)
    assert_rows_equal(bursts.select("n_comments"), [(2,), (1,)])


def test_sliding_windows_count_comment_at_end_of_year_9999(spark, archive):
    data_dir = archive(
        forum_comments=[
            make_comment_row(1, "tax", 253_402_300_799),
            make_comment_row(2, "the rent", 0),
        ]
    )
    result = live.stream_sliding_terms(spark, data_dir)
    last_window_starts = {"tax": 253_402_300_800 - 21_600, "rent": 0}
    assert_rows_equal(
        result.selectExpr("unix_seconds(window_start)", "term", "n_comments"),
        [
            (start - i * 21_600, term, 1)
            for term, start in last_window_starts.items()
            for i in range(4)
        ],
    )


def test_fanout_join_spreads_skewed_key_across_tasks(spark):
    large_df = spark.range(600).selectExpr("id", "if(id < 500, 1, 2) AS key")
    small_df = create_df(
        spark, [(1, n) for n in range(20)] + [(2, 0), (3, 0)], "key int, poll int"
    )
    joined = fanout_join(large_df, small_df, "key", "id", pairs_per_task=200)
    assert_rows_equal(joined, large_df.join(small_df, "key"))
    rows_per_task = (
        joined.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert rows_per_task.selectExpr("max(count) < 0.8 * sum(count)").first()[0]
