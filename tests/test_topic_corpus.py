"""Test encoding term counts as one sparse vector per post. All counts are synthetic."""

from pyspark.ml.linalg import SparseVector

from tests.support import create_df, get_physical_plan
from threadflow.models import topics


def test_encode_partially_aggregates_posts_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(topics, "materialize", lambda df: df)
    rows = [(1, "tax", 2**30), (1, "rent", 2), (1, "rare", 1), (2, "rare", 1)]
    counts_df = create_df(spark, rows, "post_id long, term string, tf long")
    vocabulary_df = create_df(
        spark, [("rent", 0), ("tax", 2**26)], "term string, term_id long"
    )
    documents_df = topics.Corpus.encode(counts_df, vocabulary_df, 2**27).documents
    plan = get_physical_plan(documents_df)
    assert plan.index("partial_collect_list") > plan.rindex(
        "Exchange hashpartitioning(post_id"
    )
    assert documents_df.collect() == [
        (1, 2**30 + 2, SparseVector(2**27, {0: 2, 2**26: 2**30}))
    ]
