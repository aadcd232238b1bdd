"""Test query plan properties that affect performance at scale but do not change results."""

import pytest
from pyspark.sql.functions import expr

from tests.support import get_physical_plan
from threadflow.analytics import (
    dump_health,
    history,
    log_health,
    sentiment,
    subjects,
    terms,
)
from threadflow.operators.ordered import scan_in_order
from threadflow.operators.word_lists import InlineWords
from threadflow.plans import extract
from threadflow.plans.comments import clean_comments
from threadflow.plans.posts import get_latest_posts, rank_posts
from threadflow.plans.validation import validate_payloads
from threadflow.sources.archive import Archive
from threadflow.workspace import materialize, stage

LEXICON = InlineWords({"good": 1, "bad": -1})


@pytest.fixture
def archive(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return Archive(spark, sample_dir)


@pytest.mark.parametrize(
    "report",
    [
        history.hot_spells,
        lambda log_df: terms.find_top_terms(log_df, LEXICON),
        lambda log_df: sentiment.compare_post_and_comment_sentiment(log_df, LEXICON),
        lambda log_df: log_health.compute_daily_metrics(log_df, LEXICON),
    ],
    ids=["spells", "terms", "reception", "metrics"],
)
def test_messages_are_parsed_once_and_before_any_shuffle(archive, report):
    plan = get_physical_plan(report(archive.read("post_messages")))
    assert (
        plan.count("from_json(")
        == plan.rpartition("Exchange")[2].count("from_json(")
        == 1
    )
    assert plan.count("regexp_extract_all(") <= 1


def test_payloads_are_parsed_once_without_shuffle(archive):
    plan = get_physical_plan(
        validate_payloads(archive.read("pulled_records"), "payload")
    )
    assert (
        plan.count('{"value":') <= 2
    ), "once, and once more where that fails on a repeated key"
    assert plan.count("lengthOfJsonArray") == 1 and "Exchange" not in plan


def test_text_is_tokenized_once_for_mentions_and_polarity(archive):
    scored_df = sentiment.with_polarity(
        clean_comments(archive.comments()), "body", LEXICON
    )
    plan = get_physical_plan(
        subjects.compute_daily_sentiment(scored_df, archive.watch_terms())
    )
    assert plan.count("regexp_extract_all(") == 1
    assert get_physical_plan(scored_df).count("Exchange") == 1


def test_ranking_and_audits_prune_text_columns(archive):
    posts_df = archive.read("forum_posts")
    for report_df in (
        rank_posts(get_latest_posts(posts_df)).select("post_id", "category"),
        dump_health.compute_listing_coverage(posts_df),
        dump_health.find_integrity_violations(posts_df, archive.comments()),
    ):
        assert "selftext" not in get_physical_plan(
            report_df
        ) and "body" not in get_physical_plan(report_df)


def test_edit_history_excludes_post_body_from_ordered_scan(archive, monkeypatch):
    def checked_scan(df, *args, **kwargs):
        assert "post_body" not in df.columns
        return scan_in_order(df, *args, **kwargs)

    monkeypatch.setattr(history, "scan_in_order", checked_scan)
    assert "post_body" in history.build_edit_history(archive.messages()).columns


def test_community_filter_is_pushed_down(archive, monkeypatch):
    plans = []
    monkeypatch.setattr(
        extract, "stage", lambda df: plans.append(get_physical_plan(df)) or stage(df)
    )
    settings = extract.ExtractSettings(["Morocco"])
    listings = extract.build_current_listings(
        archive.read("forum_posts"), archive.comments(), settings
    )
    assert all(
        "EqualTo(community,Morocco)" in plan
        for plan in (plans[0], get_physical_plan(listings.posts))
    )


def test_exploded_rows_are_not_broadcast_on_underestimated_size(spark):
    exploded_df = materialize(
        spark.range(1).select(expr("explode(sequence(1L, 9999L)) AS id"))
    )
    assert "Broadcast" not in get_physical_plan(
        spark.range(10**9).join(exploded_df, "id")
    )


def test_listings_per_poll_exclude_comment_body_from_ordered_scan(
    spark, odd_dir, monkeypatch
):
    def checked_scan(df, *args, **kwargs):
        assert "body" not in df.columns
        return scan_in_order(df, *args, **kwargs)

    monkeypatch.setattr(extract, "scan_in_order", checked_scan)
    archive = Archive(spark, odd_dir)
    listings = extract.build_listings_per_poll(
        archive.read("forum_posts"), archive.comments()
    )
    assert "body" in listings.comments.columns
