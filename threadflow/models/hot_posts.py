"""Predict whether a post will reach the hot listing from its first observation as a new post."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    log1p,
    min_by,
    sign,
    struct,
    transform,
    when,
    zeroifnull,
)

from threadflow.plans.sightings import (
    POST_KEY,
    MESSAGE_ORDER_COLUMNS,
    parse_observations,
)
from threadflow.workspace import materialize

# Features are log-scaled so that a linear model can capture votes and comments per unit of time.
FEATURE_EXPRESSIONS = (
    "score",
    "unix_seconds(msg_time) - unix_seconds(created)",
    "array_size(comments)",
    "aggregate(comments, 0L, (total, comment) -> total + coalesce(comment.score, 0))",
    "length(title)",
    "length(post_body)",
)


def get_first_observations(message_log: DataFrame) -> DataFrame:
    """Return the features and ``became_hot`` label of each post observed in the new listing.

    The features (``signals``) come from the post's first observation in that listing.
    """
    features = transform(
        expr(f"CAST(array({', '.join(FEATURE_EXPRESSIONS)}) AS ARRAY<DOUBLE>)"),
        lambda value: zeroifnull(sign(value) * log1p(F.abs(value))),
    )
    first_features = min_by(
        features, when(col("category") == "new", struct(*MESSAGE_ORDER_COLUMNS))
    )
    return (
        parse_observations(
            message_log, "category", "title", "score", "post_body", "comments"
        )
        .groupBy(*POST_KEY)
        .agg(
            expr("any(category <=> 'hot') AS became_hot"),
            first_features.alias("signals"),
        )
        .filter("signals IS NOT NULL")
    )


def predict_hot(message_log: DataFrame, train_before: datetime) -> DataFrame:
    """Train a logistic regression on posts created before the cutoff and score the rest."""
    posts = materialize(get_first_observations(message_log))
    is_train = col("created") < train_before
    # One all-zero example per class keeps the model defined with little data or only one class.
    pseudo_examples = message_log.sparkSession.range(1).selectExpr(
        f"array_repeat(0D, {len(FEATURE_EXPRESSIONS)})", "explode(array(0D, 1D))"
    )
    examples = posts.filter(is_train).selectExpr(
        "signals", "double(became_hot) AS label"
    )
    features = array_to_vector(col("signals"))
    estimator = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
    model = estimator.fit(
        examples.union(pseudo_examples).withColumn("features", features)
    )
    return model.transform(
        posts.filter(~is_train).withColumn("features", features)
    ).select(
        *POST_KEY,
        "became_hot",
        vector_to_array(col("probability"))[1].alias("probability"),
    )
