"""Test that word vectors are exact and word pairs are shuffled only once. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa

from tests.support import assert_rows_equal, create_df, get_physical_plan
from threadflow.models import nearby_words, neighbours
from threadflow.operators.word_lists import InlineWords

WORDS = [f"w{i}" for i in range(60)]
TEXTS = [random.Random(seed).choices(WORDS, k=seed % 9) for seed in range(60)]


def build_word_vectors(spark):
    texts_df = create_df(
        spark, [(" ".join(tokens),) for tokens in TEXTS] + [(None,)], "body string"
    )
    return neighbours.word_vectors(
        neighbours.count_word_contexts(texts_df, InlineWords([]))
    )


def test_chunked_cooccurrence_counts_are_exact_and_respect_document_boundaries(
    monkeypatch,
):
    monkeypatch.setattr(nearby_words, "TERMS_PER_CHUNK", 40)
    table = pa.table({"terms": [None, *TEXTS, ["w1", "w1"]]})
    actual = Counter()
    for chunk in nearby_words.count_nearby(table.to_batches(4)):
        for row in chunk.to_pylist():
            for context, n in zip(
                row["contexts"].split(" "), row["counts"], strict=True
            ):
                actual[row["word"], context] += n
    assert actual == Counter(
        (word, context_word)
        for tokens in TEXTS
        for i, word in enumerate(tokens)
        for context_word in tokens[max(i - 4, 0) : i + 5]
        if context_word != word
    )


def test_similarity_search_does_not_shuffle_vectors(spark):
    vectors_df = build_word_vectors(spark)
    plan = get_physical_plan(
        neighbours.find_similar_words(
            vectors_df, create_df(spark, [("w1",)], "term string")
        )
    )
    assert "hashpartitioning" not in get_physical_plan(vectors_df)
    assert (
        "hashpartitioning(word" not in plan and "hashpartitioning(context" not in plan
    )


def test_similarities_are_exact_for_large_watch_list_without_broadcast(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_WORDS", 0)
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_SEARCHES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    vectors_df = build_word_vectors(spark)
    rows, expected = vectors_df.collect(), Counter()
    for left in rows:
        for right in rows:
            if left.context == right.context and left.word != right.word:
                expected[left.word, right.word] += left.weight * right.weight
    watch_terms_df = create_df(spark, [(word,) for word in WORDS], "term string")
    actual_df = neighbours.find_similar_words(
        vectors_df, watch_terms_df, limit=len(WORDS)
    )
    assert_rows_equal(
        actual_df.select("term", "neighbour", "similarity"),
        [(*pair, similarity) for pair, similarity in expected.items()],
    )
