"""Tests for the tables that jobs write to storage in addition to their return values."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tests.odd_archive import START_TIME, write_rows
from tests.posts import make_comment, messages, post
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows
from threadflow.jobs import extraction, extraction_sql, store, store_sql, terms
from threadflow.plans.layers import to_bronze
from threadflow.schemas import (
    LAYER_SCHEMAS,
    POST_SCHEMA,
    STORED_POSTS_SCHEMA,
    SchemaMismatchError,
)
from threadflow.sources.archive import Archive
from threadflow.sources.stores import open_store
from threadflow.streaming.layers import LayerFeed


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_listings_are_filtered_and_stored_with_nested_comments(
    spark, odd_dir, tmp_path, written
):
    extraction.extract_listings(
        spark, odd_dir, tmp_path, ["Morocco", "007"], listing_size=2
    )
    stored = written("listings")
    assert (
        dict(stored.dtypes)["comments"]
        == POST_SCHEMA["comments"].dataType.simpleString()
    )
    assert_rows_equal(
        stored.groupBy("community", "category").agg(count("comments")),
        [
            (name, category, 2)
            for name in ("Morocco", "007")
            for category in ("new", "hot")
        ],
    )


def test_extract_and_publish_is_idempotent(spark, odd_dir, tmp_path, written):
    for _ in range(2):
        report = extraction.extract_and_publish(spark, odd_dir, tmp_path, topic="news")
    published, rejected = (
        report.filter(report.status == status) for status in ("published", "rejected")
    )
    assert_rows_equal(
        written("messages").selectExpr("topic", "msg_key", "string(msg_value)"),
        published.selectExpr("'news'", "binary(NULL)", "message"),
    )
    columns = ["category", "post_id", "preview", "topic"]
    assert_rows_equal(written("audit").select(*columns), published.select(*columns))
    with_reasons = written("rejects").filter("size(problems) > 0")
    assert_rows_equal(with_reasons.select(*columns[:2]), rejected.select(*columns[:2]))
    assert list(json.loads(published.first().message)) == POST_SCHEMA.names
    assert not rejected.isEmpty()


def test_quarantine_contains_exactly_the_unpublished_records(
    spark, odd_dir, tmp_path, written
):
    extraction.quarantine_rejects(spark, odd_dir, tmp_path / "a")
    extraction.validate_and_publish(spark, odd_dir, tmp_path / "b")
    records = Archive(spark, odd_dir).pulled_records()
    unpublished = records.join(written("b/audit"), "record_id", "left_anti")
    for table in ("a/rejects", "b/rejects"):
        assert_rows_equal(written(table).select(*records.columns), unpublished)
    assert written("b/messages").count() == written("b/audit").count() > 0


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_dumps_to_gold_is_idempotent(request, spark, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    first_run, rerun = (
        extraction.dumps_to_gold(spark, data_dir, tmp_path).toArrow() for _ in range(2)
    )
    assert_matches_sql(
        first_run.drop_columns("id"), data_dir, extraction_sql.LISTING_LAYERS
    )
    assert len(set(first_run["id"])) == len(first_run)
    assert_rows_equal(rerun, first_run)
    assert all(
        len(list(tmp_path.glob(f"{name}/batch=*"))) <= 1 for name in LAYER_SCHEMAS
    )


def test_dumps_to_gold_writes_selected_community_to_custom_sink(
    spark, odd_dir, tmp_path, written
):
    extraction.community_dump_read(spark, odd_dir, tmp_path / "dumps")
    settings = {
        "communities": ["007"],
        "dumps": f"{tmp_path}/dumps",
        "sink": f"{tmp_path}/sink",
    }
    result = extraction.dumps_to_gold(
        spark, str(tmp_path), tmp_path / "out", **settings
    )
    assert_rows_equal(written("out/audit").select("community").distinct(), [("007",)])
    assert (
        result.count() == written("sink/gold").count() == written("out/audit").count()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_community_polls_to_store_is_idempotent(request, spark, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    job = extraction.community_polls_to_store
    first_run, rerun = (job(spark, data_dir, tmp_path).toArrow() for _ in range(2))
    assert_matches_sql(
        first_run.drop_columns("id"), data_dir, extraction_sql.SINGLE_COMMUNITY_LAYERS
    )
    assert_rows_equal(rerun, first_run)
    assert len(list(tmp_path.glob("polls/batch=*"))) > 1 or tables == "empty_dir"


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_raw_table_migration_preserves_rows_and_schema(
    request, spark, tmp_path, tables, written
):
    data_dir = request.getfixturevalue(tables)
    for _ in range(2):
        result = store.raw_table_takeover(spark, data_dir, tmp_path)
    with_legacy_comments = result.withColumn(
        "comments", expr("nvl2(stored_id, comments, NULL)")
    )
    assert_matches_sql(with_legacy_comments, data_dir, store_sql.RAW_TABLE_WITH_LOG)
    assert (
        written("bronze").drop("batch").schema.fields == STORED_POSTS_SCHEMA.fields[:-1]
    )


def test_float_epochs_round_post_and_comment_timestamps(spark, tmp_path):
    sink = open_store(f"{tmp_path}?epochs=float")
    LayerFeed(sink, ["bronze"]).write(
        to_bronze(messages(spark, post(comments=[make_comment()]))), "x"
    )
    stored = sink.layer(spark, "bronze").read().first()
    assert stored.created_utc == 1704067200
    assert json.loads(stored.comments)[0]["created_utc"] == 1704067328


def test_upsert_rejects_input_with_missing_column(spark, odd_dir, tmp_path):
    updates = Archive(spark, odd_dir).read("stored_posts").drop("title")
    updates.write.parquet(str(tmp_path / "stored_posts.parquet"))
    with pytest.raises(SchemaMismatchError, match="title is missing"):
        store.keyed_table_upsert(spark, str(tmp_path))


@pytest.mark.parametrize(
    "spoil",
    [
        lambda table: table.drop_columns("title"),
        lambda table: table.append_column("flair", table["title"]),
        lambda table: table.set_column(3, "score", table["score"].cast("int16")),
    ],
    ids=["missing", "extra", "mistyped"],
)
def test_schema_mismatch_in_one_file_leaves_target_unchanged(
    spark, tmp_path, spoil, written
):
    table_dir = tmp_path / "stored_posts.parquet"
    row = {"id": "a", "title": "kept", "score": 1}
    write_rows(
        table_dir / "sound.parquet", "stored_posts", [{**row, "written_at": START_TIME}]
    )
    store.keyed_table_upsert(spark, str(tmp_path), tmp_path)
    invalid_file = table_dir / "later [1].parquet"
    write_rows(
        invalid_file,
        "stored_posts",
        [{**row, "title": "new", "written_at": START_TIME.replace(hour=1)}],
    )
    pq.write_table(spoil(pq.read_table(invalid_file)), invalid_file)
    with pytest.raises(
        Exception, match="title is missing|flair is not declared|differ in their types"
    ):
        store.keyed_table_upsert(spark, str(tmp_path), tmp_path)
    assert_rows_equal(written("raw").select("title"), [("kept",)])


def test_records_are_not_republished_after_append(spark, tmp_path, written):
    payloads = [json.dumps(post())] * 3 + [None, json.dumps(post())]
    records = [
        {"record_id": i, "payload": payload} for i, payload in enumerate(payloads)
    ]
    for name, rows in {"first": records[:4], "second": records[4:]}.items():
        write_rows(
            tmp_path / "pulled_records.parquet" / f"{name}.parquet",
            "pulled_records",
            rows,
        )
        report = extraction.validate_and_publish(spark, str(tmp_path), tmp_path)
    counts = [written(table).count() for table in ("messages", "audit", "rejects")]
    assert (report.count(), *counts) == (5, 4, 4, 1)


def test_deduplication_writes_retained_and_removed_ids(
    spark, odd_dir, tmp_path, written
):
    report = store.store_duplicate_cleanup(spark, odd_dir, tmp_path)
    assert_rows_equal(written("raw").select("id"), report.select("kept_id").distinct())
    assert_rows_equal(
        written("removed"), report.filter("removed").select("id", "kept_id")
    )


def test_schema_evolution_adds_columns_to_second_batch_only(spark, odd_dir, tmp_path):
    store.bronze_schema_evolution(spark, odd_dir, tmp_path)
    batches = [
        spark.read.parquet(str(path))
        for path in sorted(tmp_path.glob("bronze/batch=*"))
    ]
    assert ["flair" in batch.columns for batch in batches] == [False, True]


def test_term_counts_match_vocabulary_totals(spark, odd_dir, tmp_path, written):
    vocabulary = terms.vocabulary_build(spark, odd_dir, tmp_path)
    totals = (
        written("term_counts").groupBy("term_id").agg(F.sum("tf"), count("post_id"))
    )
    assert_rows_equal(totals, collect_rows(vocabulary.drop("term")))
