"""Build word vectors from co-occurrence counts to suggest additions to the watch list.

A word's vector contains every context word with positive pointwise mutual information (PMI),
weighted by count times PMI. Vectors are stored as DataFrame rows, so the vocabulary is not limited
by the memory of a single machine.
"""

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, count, expr, posexplode

from threadflow.analytics.terms import TIE_DECIMALS, with_terms
from threadflow.models import nearby_words
from threadflow.operators.joins import broadcast_if_small, skew_join
from threadflow.operators.ordered import number_rows
from threadflow.operators.ranking import top_n_per_group
from threadflow.operators.word_lists import WordList
from threadflow.workspace import stage, task_count

TERMS_PER_TASK = 2_500_000
TERMS_PER_SEARCH = 25
# Each limit caps a broadcast at about 250 MB. Larger tables fall back to a shuffle join.
MAX_BROADCAST_WORDS = 3_000_000
MAX_BROADCAST_SEARCHES = 1_000_000

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(nearby_words)


def count_word_contexts(comments: DataFrame, stop_words: WordList) -> DataFrame:
    """Count co-occurrences (``n``) of each ``word`` and ``context`` within a symmetric window.

    Counts are pre-aggregated map-side and shuffled as one row per word rather than per pair. This
    single shuffle also partitions by word, which keeps later per-word aggregations small.
    """
    tokenized = stage(with_terms(comments, "body", stop_words).select("terms"))
    n_terms = tokenized.agg(F.sum(array_size("terms"))).first()[0] or 0
    n_partitions = max(
        math.ceil(n_terms / TERMS_PER_TASK), task_count(comments.sparkSession)
    )
    return (
        tokenized.mapInArrow(
            nearby_words.count_nearby, nearby_words.COOCCURRENCE_SCHEMA
        )
        .repartition(n_partitions, "word")
        .selectExpr(
            "word", "inline(arrays_zip(split(contexts, ' '), counts)) AS (context, n)"
        )
        .groupBy("word", "context")
        .agg(F.sum("n").alias("n"))
    )


def word_vectors(counts: DataFrame) -> DataFrame:
    """Return L2-normalized word vectors as rows of (word, context, weight, n_contexts).

    Only the counts and two per-word aggregates are staged; weights are cheaper to recompute.
    """
    counts = stage(counts)
    totals = stage(counts.groupBy("word").agg(F.sum("n").alias("n")))
    weighted = counts.withColumn("n_all", totals.select(F.sum("n")).scalar())
    totals = broadcast_if_small(totals, MAX_BROADCAST_WORDS)
    for join_key in ("word", "context"):
        weighted = skew_join(
            weighted, totals.toDF(join_key, f"n_{join_key}"), [join_key]
        )
    weighted = weighted.withColumn(
        "weight", expr("n * ln(n / n_word / n_context * n_all)")
    )
    positive_weights = weighted.filter("weight > 1e-9").select(
        "word", "context", "weight"
    )
    norms = positive_weights.groupBy("word").agg(
        expr("sqrt(sum(weight * weight)) AS length"), count("*").alias("n_contexts")
    )
    norms = broadcast_if_small(stage(norms), MAX_BROADCAST_WORDS)
    return skew_join(positive_weights, norms, ["word"]).selectExpr(
        "word", "context", "weight / length AS weight", "n_contexts"
    )


def find_similar_words(
    vectors: DataFrame, watch_terms: DataFrame, limit: int = 10, min_contexts: int = 1
) -> DataFrame:
    """Return the nearest neighbours of each watch list term by cosine similarity.

    Vectors are joined on shared contexts, so the cost is linear rather than quadratic in the
    vocabulary size. ``watched`` flags words already on the list. Words with fewer than
    ``min_contexts`` contexts are not suggested; the default excludes none.

    ``vectors`` is read twice. Query terms are batched and pivoted into columns, so that a common
    context does not fan out into one row per watch list term.
    """
    terms = watch_terms.select("term").distinct()
    term_slots = stage(
        number_rows(terms, [], ["term"], "number").selectExpr(
            "term",
            f"(number - 1) DIV {TERMS_PER_SEARCH} AS search",
            f"int((number - 1) % {TERMS_PER_SEARCH}) AS slot",
        )
    )
    slots = range(TERMS_PER_SEARCH)
    query_vectors = stage(
        vectors.join(term_slots.selectExpr("term AS word"), "word", "left_semi")
        .join(term_slots.withColumnRenamed("term", "word"), "word")
        .groupBy("search", "context")
        .agg(*(expr(f"sum(if(slot = {n}, weight, NULL)) AS weight_{n}") for n in slots))
    )
    similarities = (
        vectors.filter(f"n_contexts >= {min_contexts:d}")
        .join(broadcast_if_small(query_vectors, MAX_BROADCAST_SEARCHES), "context")
        .groupBy("search", col("word").alias("neighbour"))
        .agg(array(*(expr(f"sum(weight * weight_{n})") for n in slots)).alias("sums"))
        .select("search", "neighbour", posexplode("sums").alias("slot", "similarity"))
        .join(term_slots, ["search", "slot"])
        .filter("similarity IS NOT NULL AND neighbour != term")
    )
    order_by = [F.round("similarity", TIE_DECIMALS).desc(), "neighbour"]
    return (
        top_n_per_group(similarities, ["term"], order_by, limit)
        .join(
            terms.selectExpr("term AS neighbour", "true AS listed"), "neighbour", "left"
        )
        .selectExpr(
            "term", "rank", "neighbour", "similarity", "listed IS TRUE AS watched"
        )
    )
