"""Test per-post term frequencies. All posts are synthetic."""

from tests.support import assert_rows_equal, create_df, get_physical_plan
from threadflow.analytics.terms import term_counts
from threadflow.operators.word_lists import InlineWords


def test_term_frequencies_are_computed_without_aggregation(spark):
    rows = [(1, 0, "old"), (1, 1, "Tax the rent, tax TAX"), (2, 0, None), (3, 0, "the")]
    rows += [(None, 0, "a b a")]
    posts_df = create_df(spark, rows, "post_id long, polled_at int, selftext string")
    counts_df = term_counts(posts_df, InlineWords(["the"]), store=lambda df: df)
    assert_rows_equal(
        counts_df, [(1, "rent", 1), (1, "tax", 3), (None, "a", 2), (None, "b", 1)]
    )
    plan = get_physical_plan(counts_df)
    assert "Aggregate" not in plan and plan.count("regexp_extract_all") == 1
