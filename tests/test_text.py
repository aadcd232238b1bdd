"""Links, tokens, word lists and times."""

import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, create_df, collect_rows
from threadflow.analytics.sentiment import with_polarity
from threadflow.analytics.terms import with_terms
from threadflow.functions import text, times
from threadflow.operators.word_lists import (
    InlineWords,
    JoinedWords,
    mask_words,
    keep_words,
    remove_nested_words,
    remove_words,
    word_list,
)
from threadflow.sources.archive import Archive


def apply_column_function(spark, function, cases: dict, kind: str = "string") -> dict:
    rows = create_df(spark, [(value,) for value in cases], f"value {kind}")
    return dict(
        zip(
            cases, (row[0] for row in collect_rows(rows.select(function(col("value")))))
        )
    )


def test_tokens_are_lower_case_ascii_runs(spark):
    cases = {
        "Café économie": ["caf", "conomie"],
        "مرحبا 3lach a_b": ["3lach", "a_b"],
        "isn't TAX, tax": ["isn", "t", "tax", "tax"],
        "": [],
        None: None,
    }
    assert apply_column_function(spark, text.tokenize, cases) == cases


def test_unicode_rule_keeps_accents_and_other_scripts(spark):
    cases = {"Café, مرحبا 😀 é": ["café", "مرحبا", "é"]}
    assert (
        apply_column_function(
            spark, lambda value: text.tokenize(value, text.UNICODE_WORD_PATTERN), cases
        )
        == cases
    )


def test_links_end_at_ascii_white_space(spark):
    cases = {
        "See https://a.example/x, then vote": "See  then vote",
        "HTTP://A.example www.a.example": "HTTP://A.example www.a.example",
        "xhttpd still\tgone http": "x\tgone http",
    }
    assert apply_column_function(spark, text.strip_links, cases) == cases


def test_hosts_come_only_from_the_start_of_a_link(spark):
    cases = {
        "https://WWW.A.example./x http://www.www.b.example:80": [
            "a.example",
            "www.b.example",
        ],
        "httpd(http://hidden.example) https://www. HTTP://loud.example": [],
    }
    assert apply_column_function(spark, text.link_hosts, cases) == cases


def test_default_stop_words_equal_the_table(spark, sample_dir):
    listed = {
        row.word for row in Archive(spark, sample_dir).read("stop_words").collect()
    }
    assert text.load_default_stop_words() == listed


@settings(max_examples=3, deadline=None, database=None)
@given(st.lists(st.text("Tthe aAsnoé'_7,\n", max_size=30), min_size=40, max_size=60))
def test_terms_agree_with_the_transformers_of_spark_ml(spark, bodies):
    stop_words = sorted(text.load_default_stop_words())
    texts = create_df(spark, [(body,) for body in bodies], "body string")
    tokens = RegexTokenizer(
        inputCol="body", outputCol="words", pattern=r"\W"
    ).transform(texts)
    wanted = StopWordsRemover(inputCol="words", outputCol="kept", stopWords=stop_words)
    found = with_terms(texts, "body", InlineWords(stop_words))
    assert_rows_equal(found, wanted.transform(tokens).select("body", "kept"))


@pytest.fixture(params=[(10, InlineWords), (2, JoinedWords)], ids=["inline", "joined"])
def words(request, spark):
    max_inline, kind = request.param
    table = create_df(
        spark, [("good", 2), ("bad", -3), ("it's\\", 1)], "word string, polarity int"
    )
    listed = word_list(table, "polarity", max_inline)
    assert isinstance(listed, kind)
    return listed


def test_short_and_long_word_lists_filter_alike(spark, words):
    texts = [(["x", "good", "x", "it's\\"],), (["y"],), ([],), (None,)]
    rows = create_df(spark, texts, "tokens array<string>")
    assert_rows_equal(remove_words(rows, "tokens", words), [(["x", "x"],), *texts[1:]])
    assert_rows_equal(
        keep_words(rows, "tokens", words), [(["good", "it's\\"],), ([],), *texts[2:]]
    )
    assert_rows_equal(
        mask_words(rows, "tokens", words), [(["x", None, "x", None],), *texts[1:]]
    )


def test_listed_words_are_never_read_as_sql(spark):
    odd = ["${env:HOME}", "') OR true --", "{value}", "\\"]
    rows = create_df(spark, [([*odd, "kept"],)], "tokens array<string>")
    assert_rows_equal(remove_words(rows, "tokens", InlineWords(odd)), [(["kept"],)])


def test_short_and_long_word_lists_reach_into_comments(spark, words):
    items = [{"tokens": ["bad", "x"]}, {"tokens": None}, {"tokens": ["good"]}]
    rows = create_df(
        spark, [(items,), (None,)], "items array<struct<tokens: array<string>>>"
    )
    kept = [{"tokens": ["x"]}, {"tokens": None}, {"tokens": []}]
    assert_rows_equal(remove_nested_words(rows, "items", words), [(kept,), (None,)])


def test_negation_reverses_only_the_next_word(spark, words):
    wanted = [
        ("Good, good", 2, 4, "positive"),
        ("It isn't... good", 1, -2, "negative"),
        ("not very bad", 1, -3, "negative"),
        ("good, never good", 2, 0, "neutral"),
        ("", 0, 0, "neutral"),
        (None, None, None, None),
    ]
    texts = create_df(spark, [row[:1] for row in wanted], "body string")
    assert_rows_equal(with_polarity(texts, "body", words).drop("tokens"), wanted)


def test_epochs_outside_the_calendar_become_null(spark):
    cases = {
        1704067263.9: datetime(2024, 1, 1, 0, 1, 3),
        0.0: datetime(1970, 1, 1),
        253402300799.5: datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [-0.5, 253402300800.0, 1704067263000.0, math.inf, math.nan, None]
        ),
    }
    assert (
        apply_column_function(spark, times.epoch_to_timestamp, cases, "double") == cases
    )


def test_days_and_weeks_ignore_the_session_zone(spark):
    sunday = create_df(
        spark, [(datetime(2025, 3, 9, 23, 59, 59, tzinfo=UTC),)], "time timestamp"
    )
    periods = sunday.select(times.utc_day("time"), times.utc_week("time"))
    assert_rows_equal(periods, [(date(2025, 3, 9), date(2025, 3, 3))])
