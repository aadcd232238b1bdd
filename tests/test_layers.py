"""Test bronze, silver and gold transforms on single messages. Malformed inputs are synthetic."""

import json
import uuid
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests.posts import NOTICE, make_comment, messages, post
from tests.support import assert_rows_equal, get_physical_plan, collect_rows
from threadflow.plans.layers import (
    LEGACY_SILVER,
    GoldRules,
    SilverRules,
    to_bronze,
    from_storage_format,
    to_gold,
    to_silver,
    to_storage_format,
)
from threadflow.schemas import (
    LAYER_SCHEMAS,
    POST_SCHEMA,
    SchemaMismatchError,
    enforce_schema,
)
from threadflow.sources.archive import Archive

TEXT_WITH_LINK = "See https://a.example/x, then vote"


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped_post = post(
        score="12",
        title=7,
        url=["a"],
        comments=[make_comment(score=1.0, created_utc="NaN")],
    )
    expected = post(score=None, title="7", url='["a"]')
    expected["comments"] = [make_comment(score=None, created_utc=None)]
    assert_rows_equal(
        to_bronze(messages(spark, mistyped_post)).select(*POST_SCHEMA.names),
        [tuple(expected.values())],
    )


def test_payloads_that_are_not_json_objects_produce_null_fields(spark):
    valid_json = json.dumps(post(comments=[make_comment()])).encode()
    payloads = [
        None,
        b"",
        b"\xff",
        b"[1]",
        valid_json[:-1],
        valid_json + b"}",
        valid_json.replace(b" 1,", b" tru,"),
    ]
    bronze_df = to_bronze(messages(spark, *payloads)).select(
        "readable", *POST_SCHEMA.names
    )
    assert_rows_equal(bronze_df, [(False, *[None] * 7)] * len(payloads))


def test_ids_depend_on_log_position_not_payload(spark):
    first_ids, second_ids = (
        [row.id for row in to_bronze(messages(spark, payload, payload)).collect()]
        for payload in (post(), None)
    )
    assert first_ids == second_ids
    assert len({str(uuid.UUID(row_id)) for row_id in first_ids} & set(first_ids)) == 2


def test_silver_drops_exact_notices_and_strips_links(spark):
    bodies = [NOTICE, NOTICE.lstrip(), None, TEXT_WITH_LINK, "http://only.example"]
    messages_df = messages(
        spark, post(comments=[make_comment(body) for body in bodies]), post("comments")
    )
    created = datetime(2024, 1, 1, 0, 1, 3)
    assert_rows_equal(
        to_silver(to_bronze(messages_df)).select("comments.body", "created"),
        [([NOTICE.lstrip(), "See  then vote", ""], created), (None, created)],
    )


def test_notice_prefixes_and_link_pattern_are_configurable(spark):
    messages_df = messages(
        spark,
        post(comments=[make_comment(body) for body in (NOTICE, "Ad: x", "a www.b")]),
    )
    silver_df = to_silver(to_bronze(messages_df), SilverRules(["Ad:"], r"www\.\S+"))
    assert_rows_equal(silver_df.select("comments.body"), [([NOTICE, "a "],)])


def test_legacy_rules_keep_links_and_reduce_timestamp_precision(spark):
    messages_df = messages(
        spark,
        post(comments=[make_comment(TEXT_WITH_LINK)]),
        post(created_utc=1704067265.0),
    )
    assert_rows_equal(
        to_silver(to_bronze(messages_df), LEGACY_SILVER).select(
            "comments.body", "created"
        ),
        [([TEXT_WITH_LINK], datetime(2024, 1, 1)), ([], datetime(2024, 1, 1, 0, 2, 8))],
    )


def test_gold_preserves_token_order_and_duplicates(spark):
    tokens_by_body = {
        "People REALLY don't like the new tax, tax!": ["new", "tax", "tax"],
        "It isn't good": ["isn"],
        "Read https://t.co/Ab1 now": ["read", "ab1"],
        "": [],
        None: None,
    }
    gold_df = to_gold(
        to_silver(
            to_bronze(
                messages(spark, *(post(post_body=body) for body in tokens_by_body))
            )
        )
    )
    assert_rows_equal(
        gold_df.select("cleaned_post_body_tokens"),
        [(tokens,) for tokens in tokens_by_body.values()],
    )


def test_gold_tokenizes_comments_when_enabled(spark):
    messages_df = messages(
        spark, post(comments=[make_comment("See HTTP://A.example, then VOTE")])
    )
    stored_df = to_storage_format(
        to_gold(to_silver(to_bronze(messages_df)), GoldRules(tokenize_comments=True)),
        LAYER_SCHEMAS["gold"],
    )
    expected = make_comment("see http://a.example, then vote", tokens=["vote"])
    assert json.loads(stored_df.first().comments) == [expected]


def test_serialized_comments_omit_nulls_and_round_trip(spark):
    bronze_df = to_bronze(
        messages(
            spark,
            post(comments=[make_comment('"é"\n😀'), make_comment(None, score=None)]),
        )
    )
    stored_df = to_storage_format(bronze_df, LAYER_SCHEMAS["bronze"])
    assert json.loads(stored_df.first().comments)[1] == {"created_utc": 1704067270.0}
    assert collect_rows(
        from_storage_format(stored_df).select("comments")
    ) == collect_rows(bronze_df.select("comments"))


@pytest.mark.parametrize(
    "change, fault",
    [
        (lambda df: df.drop("url"), "url is missing"),
        (lambda df: df.withColumn("flair", lit("x")), "flair is not declared"),
        (lambda df: df.withColumn("score", lit("1")), "score is string, not int"),
    ],
)
def test_enforce_schema_rejects_missing_extra_and_mistyped_columns(
    spark, change, fault
):
    stored_df = to_storage_format(
        to_bronze(messages(spark, post())), LAYER_SCHEMAS["bronze"]
    )
    with pytest.raises(SchemaMismatchError, match=fault):
        enforce_schema(change(stored_df), LAYER_SCHEMAS["bronze"])


def test_layers_parse_json_once_without_shuffles_or_python_udfs(spark, sample_dir):
    messages_df = Archive(spark, sample_dir).read("post_messages")
    plan = get_physical_plan(
        to_storage_format(
            to_gold(to_silver(to_bronze(messages_df))), LAYER_SCHEMAS["gold"]
        )
    )
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan and "Python" not in plan
