"""Test the producer's payload validation rules. All invalid payloads are synthetic."""

import json

import pytest

from tests.odd_archive import write_archive
from tests.posts import SENT_AT, make_comment, post
from tests.support import assert_rows_equal, create_df, collect_rows
from threadflow.jobs import audits, extraction, layers, store
from threadflow.plans.validation import validate_payloads


def collect_validation_results(validated_df) -> list[tuple]:
    return [
        (parsed_post, {error["path"]: error["problem"] for error in errors})
        for parsed_post, errors in collect_rows(validated_df.select("post", "problems"))
    ]


def run_validation(spark, *payloads) -> list[tuple]:
    rows = [
        (json.dumps(item) if isinstance(item, dict) else item,) for item in payloads
    ]
    return collect_validation_results(
        validate_payloads(create_df(spark, rows, "payload string"), "payload")
    )


def test_numeric_fields_are_coerced_and_extra_keys_dropped(spark):
    payloads = [
        post(score="12"),
        post(score=12.0),
        post(score="0012"),
        post(created_utc="1704067263.0"),
        post(created_utc=1704067263),
        post(flair="News"),
        json.dumps(post()).replace(" 12,", " 1.2e1,"),
    ]
    assert run_validation(spark, *payloads) == [(post(), {})] * len(payloads)


def test_empty_strings_and_boundary_scores_are_valid(spark):
    payloads = [
        post(title="", post_body=""),
        post(score=2**31 - 1),
        post(score=-(2**31)),
    ]
    assert run_validation(spark, *payloads) == [(payload, {}) for payload in payloads]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integral_float_scores_with_trailing_zeros_are_valid(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    scores = [0, 10, -2_000, 1_000_000_000]
    actual = run_validation(spark, *(post(score=float(score)) for score in scores))
    assert actual == [(post(score=score), {}) for score in scores]


def test_invalid_scores_are_rejected(spark):
    scores = [12.5, 2**31, "12.0", "+1", " 1", "1\n", "", True, [1], {}]
    actual = run_validation(spark, *(post(score=score) for score in scores))
    assert actual == [(None, {"score": "invalid"})] * len(scores)


def test_invalid_timestamps_are_rejected(spark):
    timestamps = ["2024-01-01", "1e3", "NaN", "Infinity", "", False, [1.0]]
    actual = run_validation(
        spark, *(post(created_utc=timestamp) for timestamp in timestamps)
    )
    assert actual == [(None, {"created_utc": "invalid"})] * len(timestamps)


def test_all_errors_are_reported_with_field_paths(spark):
    comments = [
        make_comment(),
        None,
        "text",
        make_comment(None, score=0.5),
        {"Body": "x"},
    ]
    [(_, errors)] = run_validation(
        spark, post("url", title=7, post_body=None, comments=comments)
    )
    assert errors == {
        "title": "invalid",
        "url": "missing",
        "post_body": "null",
        "comments[1]": "null",
        "comments[2]": "invalid",
        "comments[3].body": "null",
        "comments[3].score": "invalid",
        "comments[4].body": "missing",
        "comments[4].score": "missing",
        "comments[4].created_utc": "missing",
    }


def test_malformed_or_non_object_json_is_unreadable(spark):
    valid_json = json.dumps(post())
    payloads = [
        None,
        "",
        "null",
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "}",
        valid_json + valid_json,
    ]
    assert run_validation(spark, *payloads) == [(None, {"$": "unreadable"})] * len(
        payloads
    )


VALID_PAYLOAD = json.dumps(post(comments=[make_comment()]))
TRAILING_JSON_FRAGMENTS = [
    ',"x":1',
    ',"whole":true} junk',
    ",0] junk",
    ",0",
    "]",
    ',"value":{}',
]
DUPLICATE_KEY_FRAGMENTS = ['"x":1,"x":2', '"x":{"a":1,"a":2}', '"score":"many"']


@pytest.fixture(scope="module")
def tricky_dir(tmp_path_factory) -> str:
    """Archive of otherwise valid JSON with trailing text (records 0-5) or duplicate keys (6-8)."""
    payloads = [VALID_PAYLOAD + suffix for suffix in TRAILING_JSON_FRAGMENTS] + [
        f"{{{fragment},{VALID_PAYLOAD[1:]}" for fragment in DUPLICATE_KEY_FRAGMENTS
    ]
    metadata = {"topic": "posts", "msg_partition": 0, "msg_time": SENT_AT}
    tables = {
        "pulled_records": [
            {"record_id": n, "payload": text} for n, text in enumerate(payloads)
        ],
        "post_messages": [
            {**metadata, "msg_offset": n, "msg_value": text.encode()}
            for n, text in enumerate(payloads)
        ],
        "stored_posts": [
            {"id": suffix, "comments": f'[{{"body":"a"}}]{suffix}'}
            for suffix in [" ", *TRAILING_JSON_FRAGMENTS]
        ],
    }
    return write_archive(tmp_path_factory.mktemp("tricky"), tables)


@pytest.mark.parametrize(
    ("job", "columns", "malformed", "sound"),
    [
        (layers.bronze_ingest, ["msg_offset", "title"], None, "Rail plan"),
        (layers.stream_dead_letter, ["msg_offset", "first_path"], "$", None),
        (extraction.validate_and_publish, ["record_id", "score"], None, 12),
    ],
    ids=["bronze", "dead letters", "publishing"],
)
def test_jobs_reject_trailing_text_and_accept_duplicate_keys(
    spark, tricky_dir, job, columns, malformed, sound
):
    expected = enumerate(
        [malformed] * len(TRAILING_JSON_FRAGMENTS)
        + [sound] * len(DUPLICATE_KEY_FRAGMENTS)
    )
    assert_rows_equal(job(spark, tricky_dir).select(columns), expected)


def test_reports_parse_json_consistently_regardless_of_session_config(
    spark, tricky_dir, configure
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    rejects_df = extraction.quarantine_rejects(spark, tricky_dir).drop("pulled_at")
    assert_rows_equal(
        rejects_df,
        [
            (record_id, "$", "unreadable")
            for record_id in range(len(TRAILING_JSON_FRAGMENTS))
        ],
    )
    drift_df = audits.schema_drift_report(spark, tricky_dir).filter(
        "path IN ('x', 'score')"
    )
    expected = [("score", "number", 3), ("x", "number", 1), ("x", "object", 1)]
    assert_rows_equal(drift_df.select("path", "json_type", "n_messages"), expected)
    rebuilt_df = store.layers_rebuild_from_store(spark, tricky_dir).select(
        "id", "n_comments"
    )
    assert_rows_equal(
        rebuilt_df, [(" ", 1), *((suffix, None) for suffix in TRAILING_JSON_FRAGMENTS)]
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
