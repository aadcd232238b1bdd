"""Test that topic training matches MLlib without shuffling documents. All posts are synthetic."""

import tracemalloc
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from threadflow.jobs import models
from threadflow.models import topic_steps, topics
from threadflow.models.topic_training import fit_topics


@pytest.fixture(scope="module")
def corpus(spark):
    counts_df = spark.range(1200 * 16).selectExpr(
        "id DIV 16 AS post_id",
        "string(id DIV 16 % 3 * 3000 + pmod(hash(id), 3000)) AS term",
        "if(id % 1000 = 0, 300, 1 + id % 3) AS tf",
    )
    vocabulary_df = spark.range(9000).selectExpr("string(id) AS term", "id AS term_id")
    return topics.Corpus.encode(
        counts_df.dropDuplicates(["post_id", "term"]), vocabulary_df, 9000
    )


def test_training_does_not_leak_checkpoints_or_cached_rdds(spark, corpus):
    sc = spark.sparkContext
    checkpoint_dir = Path(urlsplit(sc.getCheckpointDir()).path)
    checkpoints = set(checkpoint_dir.glob("rdd-*"))
    cached_rdd_ids = set(sc._jsc.getPersistentRDDs())
    topics.TopicModel.fit(corpus, n_topics=2)
    assert set(checkpoint_dir.glob("rdd-*")) <= checkpoints
    assert set(sc._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_topics_matrix_and_distributions_match_mllib(corpus):
    documents_df = corpus.documents.repartition(2, "post_id").sortWithinPartitions(
        "post_id"
    )
    priors = {
        "docConcentration": [topic_steps.PRIOR],
        "topicConcentration": topic_steps.PRIOR,
    }
    expected = (
        LDA(k=3, seed=7, optimizer="em", maxIter=12, **priors)
        .fit(documents_df)
        .toLocal()
    )
    actual = fit_topics(documents_df, corpus.width, n_topics=3, seed=7, iterations=12)
    assert np.allclose(
        actual.topicsMatrix().toArray(), expected.topicsMatrix().toArray(), rtol=1e-9
    )
    distributions = (
        topics.TopicModel(lda, corpus.vocabulary).mixes(corpus)
        for lda in (actual, expected)
    )
    assert np.allclose(
        *([row.weights for row in sorted(df.collect())] for df in distributions)
    )


def test_task_result_size_is_independent_of_document_count():
    def compute_term_sums(n_documents: int) -> list[np.ndarray]:
        state = topic_steps.start((4, 6), 7, 0, [([0, 5], [1.0, 2.0])] * n_documents)
        return [sums for first_term, sums in state if first_term is not None]

    (small_sums,), (large_sums,) = compute_term_sums(2), compute_term_sums(2000)
    assert small_sums.nbytes == large_sums.nbytes and large_sums.sum() == pytest.approx(
        6000
    )


def test_topic_trends_does_not_use_graph_based_lda_fit(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(LDA, "fit", lambda *_: pytest.fail("the posts became a graph"))
    trends = models.topic_trends(spark, odd_dir).toPandas()
    assert len(trends) and np.allclose(trends.groupby("week").share.sum(), 1)


def test_model_scores_match_after_save_and_load(spark, corpus, tmp_path):
    lda = fit_topics(corpus.documents, corpus.width, n_topics=3, seed=7, iterations=2)
    model = topics.TopicModel(lda, corpus.vocabulary)
    model.save(str(tmp_path))
    distributions = (
        m.mixes(corpus) for m in (model, topics.TopicModel.load(spark, str(tmp_path)))
    )
    assert np.allclose(
        *([row.weights for row in sorted(df.collect())] for df in distributions)
    )


def _stack_term_sums(state: list[tuple]) -> np.ndarray:
    return np.hstack([sums for first_term, sums in state if first_term is not None])


def test_step_does_not_allocate_full_entry_by_topic_matrix():
    n_topics, n_documents, vocab_size = 20, 500, 400
    documents = [(range(vocab_size), [1.0] * vocab_size)] * n_documents
    state = list(topic_steps.start((n_topics, vocab_size), 7, 0, documents))
    tracemalloc.start()
    state = list(
        topic_steps.step(SimpleNamespace(value=_stack_term_sums(state)), state)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.allclose(_stack_term_sums(state).sum(axis=0), n_documents)
    assert peak_bytes < n_topics * n_documents * vocab_size


def test_term_sums_are_independent_of_chunk_and_tile_size(monkeypatch):
    documents = [
        (range(n % 7, n % 7 + n % 9 + 1), [n + 1.0] * (n % 9 + 1)) for n in range(450)
    ]

    def train() -> np.ndarray:
        state = list(topic_steps.start((3, 20), 7, 0, documents))
        for _ in range(3):
            state = list(
                topic_steps.step(SimpleNamespace(value=_stack_term_sums(state)), state)
            )
        return _stack_term_sums(state)

    expected = train()
    monkeypatch.setattr(topic_steps, "ENTRIES_PER_CHUNK", 600)
    monkeypatch.setattr(topic_steps, "ENTRIES_PER_TILE", 8)
    assert np.allclose(train(), expected, rtol=1e-12)
