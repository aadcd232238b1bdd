"""A sentiment classifier trained on hand-labelled comments.

The model is bag-of-words naive Bayes, with negated words treated as separate tokens. On this kind
of text it is as accurate as logistic regression, and training is non-iterative and deterministic.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from threadflow.analytics.sentiment import (
    NEGATIONS,
    SENTIMENTS,
    compute_confusion_matrix,
    filter_valid_labels,
)
from threadflow.functions.text import ASCII_WORD_PATTERN, digest
from threadflow.operators.joins import skew_join
from threadflow.workspace import materialize, run_concurrently, stage

# SQL for the distinct words in ``body``. The outer transform only binds the token array to a name.
_WORDS = f"""transform(
    array(regexp_extract_all(lower(body), r'{ASCII_WORD_PATTERN}', 0)),
    tokens -> array_distinct(transform(
        tokens, (word, i) -> if(get(tokens, i - 1) IN {NEGATIONS}, '-' || word, word))))[0]"""

# Empty sentinel token appended to every text. Its weights are the class priors.
_PRIOR_TOKEN = "''"
# Fixed-point scale for log probabilities, so that their sums do not depend on row order.
_UNIT = 2.0**-32


def _explode_words(texts: DataFrame, words_sql: str, *columns: str) -> DataFrame:
    return texts.selectExpr(
        *columns, f"explode(array_append({words_sql}, {_PRIOR_TOKEN})) AS word"
    )


@dataclass(frozen=True)
class SentimentModel:
    """A tokenizer expression and classifier, bundled to prevent training-serving skew.

    ``weights`` has one row per word and one column per class. It is joined and never collected,
    so the vocabulary can be any size.
    """

    words: str
    weights: DataFrame

    @classmethod
    def fit(cls, comments: DataFrame, labels: DataFrame) -> "SentimentModel":
        """Train on all words in the labelled comments, excluding the holdout set."""
        labelled = comments.join(
            filter_valid_labels(labels).filter("NOT holdout"), "comment_id"
        )
        # An unlabelled placeholder row keeps the priors in the model if the training set is empty.
        placeholder = comments.sparkSession.range(1).selectExpr("NULL", _PRIOR_TOKEN)
        counts = materialize(
            _explode_words(labelled, _WORDS, "actual")
            .union(placeholder)
            .groupBy("word")
            .agg(
                *(
                    expr(f"count_if(actual = '{name}') + 1 AS {name}")
                    for name in SENTIMENTS
                )
            )
            .withColumn("is_prior", expr(f"word = {_PRIOR_TOKEN}"))
        )
        totals = counts.groupBy("is_prior").agg(
            *(F.sum(n).alias(f"all_{n}") for n in SENTIMENTS)
        )
        weight_exprs = (
            f"bigint(ln({name} / if(is_prior, 1, all_{name})) / {_UNIT!r}D) AS {name}"
            for name in SENTIMENTS
        )
        weights = counts.join(broadcast(totals), "is_prior").selectExpr(
            "word", *weight_exprs
        )
        return cls(_WORDS, stage(weights))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        words_sql = spark.read.parquet(f"{path}/preparation").first().words
        return cls(words_sql, spark.read.parquet(f"{path}/weights"))

    def save(self, path: str) -> None:
        spark = self.weights.sparkSession
        preprocessing = spark.range(1, numPartitions=1).select(
            lit(self.words).alias("words")
        )
        run_concurrently(
            spark,
            partial(self.weights.write.parquet, f"{path}/weights"),
            partial(preprocessing.write.parquet, f"{path}/preparation"),
        )

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add the ``predicted`` class of each non-null ``body`` and the model's ``confidence``."""
        keyed = materialize(texts.withColumn("_text", digest("body")))
        sums = ", ".join(f"sum({name})" for name in SENTIMENTS)
        words = _explode_words(
            keyed.select("_text", "body").distinct(), self.words, "_text"
        )
        scores = words.join(self.weights, "word").groupBy("_text")
        argmax_sql = "int(array_position(_scores, array_max(_scores)))"
        odds_sql = f"transform(_scores, score -> exp((score - array_max(_scores)) * {_UNIT!r}D))"
        return skew_join(
            keyed, scores.agg(expr(f"array({sums}) _scores")), ["_text"]
        ).selectExpr(
            *texts.columns,
            f"element_at(array{SENTIMENTS}, {argmax_sql}) AS predicted",
            f"1 / aggregate({odds_sql}, 0D, (a, b) -> a + b) AS confidence",
        )


def with_splits(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each comment's ``actual`` label and ``split`` ('train', 'test' or 'unlabelled')."""
    split_sql = "CASE holdout WHEN true THEN 'test' WHEN false THEN 'train' ELSE 'unlabelled' END"
    labelled = comments.join(filter_valid_labels(labels), "comment_id", "left")
    return labelled.withColumn("split", expr(split_sql))


def compute_test_metrics(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision and recall, plus overall accuracy, on the test split."""
    matrix = compute_confusion_matrix(predictions.filter("split = 'test'"))
    correct_sql = "sum(if(actual = predicted, n_comments, 0))"
    return matrix.filter("actual = predicted").select(
        col("actual").alias("sentiment"),
        col("share_of_predicted").alias("precision"),
        col("share_of_actual").alias("recall"),
        matrix.selectExpr(f"try_divide({correct_sql}, sum(n_comments))")
        .scalar()
        .alias("accuracy"),
    )
