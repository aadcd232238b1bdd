"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_rows_equal, collect_rows, run_sql
from threadflow.analytics import estimates
from threadflow.jobs import authors, authors_sql, terms, terms_sql
from threadflow.operators import similarity


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_author_estimates_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in collect_rows(run_sql(data_dir, authors_sql.ACTIVE_AUTHORS))
    }
    estimated = collect_rows(authors.approx_active_authors(spark, data_dir))
    assert len(estimated) == len(exact)
    for row in estimated:
        assert row[2:] == pytest.approx(exact[row[:2]], rel=0.05)


def test_author_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    comments_df = spark.range(600_000).selectExpr(
        "'big' AS community",
        "string(id DIV 2) AS author",
        "timestamp_seconds(id % 3 * 86400) AS created",
    )
    sketches_df = estimates.build_daily_author_sketches(comments_df)
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    last_day = estimates.estimate_active_authors(sketches_df).orderBy("day").tail(1)[0]
    assert last_day[2:] == pytest.approx((200_000, 300_000), rel=0.03)


def test_reply_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = dict(collect_rows(run_sql(data_dir, authors_sql.REPLY_DELAYS)))
    estimated = collect_rows(authors.approx_reply_delay(spark, data_dir))
    assert {row[:2] for row in estimated} == {
        (name, len(delays)) for name, delays in exact.items()
    }
    for community, n, *quantiles in estimated:
        delays, tolerance = exact[community], 0.01 * n + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def assert_phrase_estimates(estimated_df, exact: dict[str, int], total: int) -> None:
    rows = collect_rows(estimated_df)
    assert {row[0] for row in rows} >= {
        text for text, n in exact.items() if n >= 0.0004 * total
    }
    for phrase, estimate, n_total in rows:
        assert n_total == total and exact[phrase] >= 0.0002 * total
        assert abs(estimate - exact[phrase]) <= 0.0001 * total


def test_frequent_phrase_estimates_are_within_error_bounds(spark, data_dir):
    exact = dict(collect_rows(run_sql(data_dir, terms_sql.PHRASE_COUNTS)))
    assert_phrase_estimates(
        terms.approx_frequent_phrases(spark, data_dir), exact, sum(exact.values())
    )


def test_finds_frequent_phrases_when_sketch_is_at_capacity(spark):
    body_expr = (
        "if(id % 2500 < 4, 'slogan number ' || id % 2500, 'said once ' || id) AS body"
    )
    estimated_df = estimates.estimate_frequent_phrases(
        spark.range(0, 500_000, 1, 3).selectExpr(body_expr)
    )
    assert_phrase_estimates(
        estimated_df, {f"slogan number {n}": 200 for n in range(4)}, 500_000
    )


def test_finds_overlapping_audiences(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(data_dir, authors_sql.AUDIENCE_OVERLAPS))
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(authors.approx_audience_overlap(spark, data_dir))
    }
    assert estimated.keys() >= {
        pair for pair, overlap in exact.items() if overlap >= 0.2
    }
    for pair, overlap in estimated.items():
        assert exact[pair] >= 0.1 and overlap == pytest.approx(exact[pair], abs=0.05)


def test_common_member_only_pairs_sets_that_can_reach_similarity_threshold(spark):
    members_df = spark.range(2000 * 5).selectExpr(
        "id DIV 5 AS name",
        "CASE WHEN id % 5 = 0 THEN -1 WHEN id = 6 THEN 1 ELSE id END AS member",
    )
    members_df = members_df.union(spark.range(1).selectExpr("-1", "-1"))
    hashed_df = members_df.selectExpr("name", "xxhash64(member) AS hash")
    assert similarity._find_candidate_pairs(hashed_df, 0.2).count() == 2001
    similar_df = similarity.find_similar_sets(members_df, 0.2, margin=0.05)
    assert_rows_equal(
        similar_df, [(0, 1, 0.25), *((-1, name, 0.2) for name in range(2000))]
    )
