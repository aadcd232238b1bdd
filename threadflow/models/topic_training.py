"""Fit latent Dirichlet allocation (LDA) by expectation-maximization, without shuffling documents.

Produces the same model as MLlib's ``em`` optimizer, which keeps a graph edge per document-term pair
and shuffles every document's topics several times per iteration. Here documents stay in their
partitions as arrays, and each iteration shuffles only the per-partition topic-term counts.
"""

from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.clustering import LocalLDAModel
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from threadflow.models import topic_steps
from threadflow.sources.files import StoragePath
from threadflow.workspace import get_shared_root

STEPS_PER_CHECKPOINT = 10
# MLlib's default for randomly initializing a document's topic distribution during inference.
GAMMA_SHAPE = 100.0

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(topic_steps)


def fit_topics(
    documents: DataFrame, vocab_size: int, n_topics: int, seed: int, iterations: int
) -> LocalLDAModel:
    """Fit an LDA model to the sparse, non-empty count vectors in ``features``.

    The random initialization depends on row order.
    """
    spark = documents.sparkSession
    sc = spark.sparkContext
    get_shared_root(spark)
    vector = unwrap_udt("features")
    state = (
        documents.select(vector["indices"], vector["values"])
        .rdd.mapPartitionsWithIndex(
            partial(topic_steps.start, (n_topics, vocab_size), seed)
        )
        .coalesce(sc.defaultParallelism)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    topic_term_counts = _sum_topic_term_counts(state)
    broadcasts = []
    checkpoints = []
    for iteration in range(1, iterations + 1):
        broadcasts.append(sc.broadcast(topic_term_counts))
        prev_state = state
        state = state.mapPartitions(partial(topic_steps.step, broadcasts[-1]))
        state.persist(StorageLevel.MEMORY_AND_DISK)
        if iteration % STEPS_PER_CHECKPOINT == 0 and iteration < iterations:
            state.checkpoint()
        topic_term_counts = _sum_topic_term_counts(state)
        prev_state.unpersist()
        broadcasts[-1].unpersist()
        if state.isCheckpointed():
            # Lost partitions are recovered from this checkpoint, so anything older can be released.
            _release(broadcasts[:-1], checkpoints)
            broadcasts = broadcasts[-1:]
            checkpoints = [StoragePath(spark, state.getCheckpointFile())]
    state.unpersist()
    _release(broadcasts, checkpoints)
    return _build_lda_model(spark, topic_term_counts)


def _sum_topic_term_counts(state: RDD) -> np.ndarray:
    """Sum expected token counts across partitions into a (topics, terms) matrix."""
    slices = state.filter(lambda item: item[0] is not None)
    if (n_partitions := state.getNumPartitions()) > 1:
        slice_size = topic_steps.TERMS_PER_SLICE
        slices = slices.reduceByKey(
            add, n_partitions, lambda offset: offset // slice_size
        )
    sorted_slices = sorted(slices.collect())
    slices.cleanShuffleDependencies()
    return np.hstack([counts for _, counts in sorted_slices])


def _release(broadcasts: list, checkpoints: list[StoragePath]) -> None:
    for broadcast in broadcasts:
        broadcast.destroy()
    for checkpoint in checkpoints:
        checkpoint.remove()


def _build_lda_model(
    spark: SparkSession, topic_term_counts: np.ndarray
) -> LocalLDAModel:
    """Build a ``LocalLDAModel`` through Py4J.

    MLlib can save and apply this model, but has no Python constructor for it.
    """
    sc, (n_topics, vocab_size) = spark.sparkContext, topic_term_counts.shape
    matrix = _py2java(sc, DenseMatrix(vocab_size, n_topics, topic_term_counts.ravel()))
    priors = _py2java(sc, DenseVector([topic_steps.PRIOR] * n_topics))
    java = sc._jvm.org.apache.spark
    model = java.mllib.clustering.LocalLDAModel(
        matrix, priors, topic_steps.PRIOR, GAMMA_SHAPE
    )
    java_session = spark._jsparkSession
    return LocalLDAModel(
        java.ml.clustering.LocalLDAModel("lda", vocab_size, model, java_session)
    )
