"""Topic models (latent Dirichlet allocation) over the term counts of posts."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    expr,
    from_json,
    inline,
    lit,
    posexplode_outer,
)

from threadflow.analytics.terms import index_term_counts, vocabulary
from threadflow.functions.times import epoch_to_timestamp, utc_week
from threadflow.models.topic_training import fit_topics
from threadflow.operators.joins import skew_join
from threadflow.operators.ranking import top_n_per_group
from threadflow.schemas import LONG, STRING, build_schema
from threadflow.workspace import materialize, run_concurrently, stage, task_count

log = logging.getLogger(__name__)

N_TOPICS = 10
SEED = 7
ITERATIONS = 40
# Training and scoring send the full term-topic weight matrix to every task.
MAX_WEIGHTS = 2**27
DOCUMENTS_PER_TASK = 2000

_VOCABULARY = build_schema(term=STRING, term_id=LONG)


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build the sparse vector column ``features`` via JSON, as Spark has no built-in for it."""
    struct_sql = f"named_struct('type', 0, 'size', {size}, 'indices', {indices}, 'values', {values})"
    vector_json = expr(f"to_json(struct({struct_sql} AS vector))")
    return from_json(vector_json, build_schema(vector=VectorUDT()))["vector"].alias(
        "features"
    )


@dataclass(frozen=True)
class Corpus:
    """Posts encoded as sparse count vectors (``features``) over an indexed vocabulary."""

    vocabulary: DataFrame
    width: int
    documents: DataFrame

    @classmethod
    def learn(cls, counts: DataFrame) -> "Corpus":
        """Build a corpus from the terms that occur in at least two posts."""
        terms = stage(vocabulary(counts).select(*_VOCABULARY.names))
        return cls.encode(counts, terms, max(terms.count(), 1))

    @classmethod
    def encode(cls, counts: DataFrame, terms: DataFrame, vocab_size: int) -> "Corpus":
        """Vectorize posts with a given vocabulary, dropping posts that have none of its terms."""
        # Pack id and count into one bigint, which Spark collects and sorts much faster than a struct.
        packed_counts = (
            index_term_counts(counts, terms)
            .groupBy("post_id")
            .agg(
                expr("int(sum(tf)) AS n_tokens"),
                expr(
                    "sort_array(collect_list(shiftleft(bigint(term_id), 32) + tf)) AS entries"
                ),
            )
            .repartition(task_count(counts.sparkSession), "post_id")
        )
        indices_sql = "transform(entries, entry -> shiftright(entry, 32))"
        features = _sparse_vector(
            vocab_size, indices_sql, f"transform(entries, entry -> entry % {2**32})"
        )
        return cls(
            terms,
            vocab_size,
            materialize(packed_counts.select("post_id", "n_tokens", features)),
        )


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model and the vocabulary that maps its feature indices to terms."""

    lda: LocalLDAModel
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls, corpus: Corpus, n_topics: int = N_TOPICS, seed: int = SEED
    ) -> "TopicModel":
        """Fit topics with full-batch expectation-maximization.

        Deterministic for a given input and seed. Raises ValueError if the model would be too
        large for scoring.
        """
        if corpus.width * n_topics > MAX_WEIGHTS:
            raise ValueError(
                f"{n_topics} topics of {corpus.width} terms exceed the {MAX_WEIGHTS} weights that "
                "a task can hold; ask for fewer topics or extend the stop words"
            )
        spark = corpus.documents.sparkSession
        documents = corpus.documents
        n_documents = documents.count()
        if n_documents == 0:
            log.warning("no two posts share a term, so the topics will mean nothing")
            placeholder = _sparse_vector(corpus.width, "array(0)", "array(1)")
            documents = spark.range(1).select(expr("id AS post_id"), placeholder)
            n_documents = 1
        n_partitions = min(
            math.ceil(n_documents / DOCUMENTS_PER_TASK), task_count(spark)
        )
        sorted_docs = documents.repartition(
            n_partitions, "post_id"
        ).sortWithinPartitions("post_id")
        lda = fit_topics(sorted_docs, corpus.width, n_topics, seed, ITERATIONS)
        return cls(lda, corpus.vocabulary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        terms = spark.read.schema(_VOCABULARY).parquet(f"{path}/vocabulary")
        return cls(LocalLDAModel.load(f"{path}/lda"), terms)

    def save(self, path: str) -> None:
        run_concurrently(
            self.vocabulary.sparkSession,
            partial(self.lda.save, f"{path}/lda"),
            partial(self.vocabulary.write.parquet, f"{path}/vocabulary"),
        )

    def encode(self, counts: DataFrame) -> Corpus:
        """Vectorize posts with this model's vocabulary so they can be scored."""
        return Corpus.encode(counts, self.vocabulary, self.lda.vocabSize())

    def leading_terms(self, limit: int = 10) -> DataFrame:
        """Return the most probable terms for each topic."""
        topic_terms = self._probabilities(limit).join(self.vocabulary, "term_id")
        top_terms = top_n_per_group(
            topic_terms, ["topic_id"], [desc("probability"), "term"], limit
        )
        return top_terms.select("topic_id", "rank", "term", "probability")

    def mixes(self, corpus: Corpus) -> DataFrame:
        """Return each post's topic distribution as ``weights``, which sum to 1."""
        weights = vector_to_array(col("topicDistribution")).alias("weights")
        return self.lda.transform(corpus.documents).select(
            "post_id", "n_tokens", weights
        )

    def completion_score(
        self, observed: Corpus, held_out_counts: DataFrame
    ) -> DataFrame:
        """Return one row with the log-likelihood of ``held_out_counts`` given ``observed``."""
        by_topic = expr(
            "sort_array(collect_list(struct(topic_id, probability))).probability"
        )
        terms = self._probabilities(self.lda.vocabSize()).groupBy("term_id")
        post_terms = index_term_counts(held_out_counts, self.vocabulary).join(
            self.mixes(observed), "post_id"
        )
        prob_sql = "aggregate(zip_with(weights, by_topic, (a, b) -> a * b), 0D, (a, b) -> a + b)"
        return skew_join(
            post_terms, terms.agg(by_topic.alias("by_topic")), ["term_id"]
        ).selectExpr(
            f"sum(tf * ln({prob_sql})) AS log_likelihood",
            "coalesce(sum(tf), 0) AS n_scored_tokens",
        )

    def _probabilities(self, terms_per_topic: int) -> DataFrame:
        return (
            self.lda.describeTopics(terms_per_topic)
            .select("topic", inline(arrays_zip("termIndices", "termWeights")))
            .toDF("topic_id", "term_id", "probability")
            .withColumn("term_id", col("term_id").cast("long"))
        )


def compute_weekly_trends(
    topic_distributions: DataFrame, scored_posts: DataFrame
) -> DataFrame:
    """Compute each topic's weekly share of posts and topic-weighted sentiment polarity."""
    week = utc_week(epoch_to_timestamp(col("created_utc"))).alias("week")
    agg_exprs = [
        "count(*) AS n_posts",
        "avg(polarity_sum) AS week_polarity",
        "avg(weight) AS share",
        "try_divide(sum(weight * polarity_sum), sum(weight)) AS topic_polarity",
    ]
    return (
        scored_posts.select("post_id", week, "polarity_sum")
        .filter("week IS NOT NULL")
        .join(topic_distributions, "post_id")
        .select(
            "week",
            "polarity_sum",
            posexplode_outer("weights").alias("topic_id", "weight"),
        )
        .groupBy("week", "topic_id")
        .agg(*map(expr, agg_exprs))
    )


def compare_topic_counts(
    counts: DataFrame, sizes: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Fit a model per topic count on 80% of the posts and flag the best on the held-out 20%.

    Evaluation uses document completion: topics are inferred from half of a held-out post's terms
    and scored on the other half, so larger models are not rewarded for overfitting.
    """
    is_held_out = expr(f"pmod(xxhash64({seed:d}, post_id), 5) = 0")
    is_observed = expr(f"xxhash64({seed:d}, post_id, term) < 0")
    training = Corpus.learn(counts.filter(~is_held_out))
    observed = Corpus.encode(
        counts.filter(is_held_out & is_observed), training.vocabulary, training.width
    )
    held_out_counts = counts.filter(is_held_out & ~is_observed)

    def fit_and_score(n_topics: int) -> DataFrame:
        score_df = TopicModel.fit(training, n_topics, seed).completion_score(
            observed, held_out_counts
        )
        return materialize(score_df.select(lit(n_topics).alias("n_topics"), "*"))

    scores = run_concurrently(
        counts.sparkSession, *(partial(fit_and_score, size) for size in set(sizes))
    )
    all_scores = reduce(DataFrame.union, scores)
    best_n_topics = all_scores.selectExpr(
        "min(struct(-log_likelihood, n_topics)).n_topics"
    ).scalar()
    return all_scores.withColumns(
        {
            "perplexity": expr("exp(try_divide(-log_likelihood, n_scored_tokens))"),
            "chosen": col("n_topics") == best_n_topics,
        }
    )
