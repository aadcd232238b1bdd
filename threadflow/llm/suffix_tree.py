"""Score texts with a probabilistic suffix tree (a variable-order Markov model).

The root predicts tokens from add-one smoothed frequencies. Every other node stores discounted
counts for the tokens that followed its context at least twice, and backs off to its parent for
the remaining probability mass. A node is retained if its distribution diverges enough from its
parent's, or if a descendant is retained. Each token is scored at its longest retained context.

Nodes, vocabulary and next-token counts all grow with the corpus, so they stay in tables on shared
storage. A token's log probability is the root's plus a delta for each retained node on its
context path, so scoring looks up the deltas one depth at a time and sums them.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    ln,
    log10,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from threadflow.llm.arrays import distinct, segment_sums
from threadflow.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    count_parallel_blocks,
    explode_copies,
)
from threadflow.llm.columns import Columns, select_id_and_text
from threadflow.llm.contexts import count_contexts
from threadflow.llm.descent import (
    KEY_DTYPE,
    NgramTraversal,
    BlockNgrams,
    BlockTokens,
    load,
    get_start_context_keys,
)
from threadflow.llm.nodes import (
    RESPONSE_DTYPE,
    NGRAM_TABLE_SCHEMA,
    ROOT_RESPONSE_DTYPE,
    build_ngram_table,
    aggregate_nodes,
)
from threadflow.llm.packets import (
    PACKET_SCHEMA,
    route_to_receivers,
    pack,
    build_records,
    unpack,
)
from threadflow.sources.tables import write_table
from threadflow.workspace import (
    generate_workspace_path,
    releasing_shuffles,
    releasing_stages,
    scratch_folder,
    stage,
    task_count,
)

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double, "
    "mean_depth double, copies long"
)

# With more blocks than tasks, score in this many sequential batches to limit peak disk usage.
SHARES = 2

_PER_TEXT_COLUMNS = (
    "doc_id",
    "no_id",
    "copies",
    "lengths",
    "n_known",
    "base_score",
    "changes",
    "depths",
)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained suffix tree: the evaluated non-root ``nodes`` and the n-gram lookup ``table``.

    ``table`` holds ``ARRAYS_SCHEMA`` rows for each ``depth``, with one block per shard.
    ``openings`` holds the back-off weights of the retained contexts of a text's first token.
    """

    nodes: DataFrame
    table: DataFrame
    openings: tuple[float, ...]
    train_tokens: int
    root_total: int
    max_depth: int
    shards: int


def _evaluate_nodes(
    node_stats: DataFrame, root_total: int, min_divergence: float
) -> DataFrame:
    """Smooth each node's distribution and test its divergence from the parent's.

    ``back_off`` is the log10 of the factor applied to the parent's probability for tokens the node
    does not store. ``scale`` is the log10 ratio of the parent's total weight to the node's.
    """
    context_count = col("uses")
    discounted_count = col("own")
    num_stored = col("kept")
    parent_total = when(col("depth") == 1, root_total).otherwise(col("parent_uses"))
    backoff_factor = (
        (context_count - discounted_count)
        / context_count
        / (1 - col("inherited") / parent_total)
    )
    divergence = (
        col("gain")
        + discounted_count * ln(parent_total / context_count)
        + (context_count - discounted_count) * ln(backoff_factor)
    )
    return node_stats.select(
        "depth",
        "context",
        "parent",
        log10(backoff_factor).alias("back_off"),
        log10(parent_total / context_count).alias("scale"),
        ((num_stored > 0) & (divergence >= min_divergence * num_stored)).alias(
            "retained"
        ),
    )


def _retain_ancestors(nodes: DataFrame, max_depth: int) -> DataFrame:
    levels = [nodes.filter(col("depth") == max_depth)]
    for depth in range(max_depth - 1, 0, -1):
        required_parents = (
            levels[-1]
            .filter("retained")
            .selectExpr("parent AS context", "true AS needed")
        )
        level = nodes.filter(col("depth") == depth).join(
            required_parents.distinct(), "context", "left"
        )
        level = level.withColumn("retained", expr("retained OR needed IS NOT NULL"))
        levels.append(level.select(nodes.columns))
    return reduce(DataFrame.union, levels)


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 10,
    min_divergence: float = 1.0,
    discount: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> SuffixTreeModel:
    """Train a suffix tree on all rows, tokenized as ASCII-lowercased words plus an end token.

    Every context of up to ``max_depth`` tokens that occurs at least ``min_count`` times is
    evaluated, regardless of corpus size. A context is retained if its count times the
    Kullback-Leibler divergence from its parent is at least ``min_divergence`` nats per stored
    token; 1 corresponds to the Akaike information criterion.

    Null text yields only an end token, and duplicate rows are counted each time. With empty input,
    the model has an empty vocabulary and assigns probability 1 to every text.
    """
    if max_depth < 1 or not 0 < discount < 1:
        raise ValueError("max_depth must be positive, and discount a fraction")
    spark = docs.sparkSession
    docs = docs.select(col("text").cast("string"))
    num_shards = count_parallel_blocks(docs, block_bytes)
    with releasing_shuffles(spark), releasing_stages(), scratch_folder(
        spark, "counts"
    ) as counts_dir:
        with releasing_stages():
            counts = write_table(
                count_contexts(docs, num_shards, max_depth, min_count), counts_dir
            )
        counts = Blocks(counts.repartition("block"), num_shards)
        with releasing_stages():
            node_stats = stage(aggregate_nodes(counts, discount))
            root_rows = node_stats.filter("depth = 0").select("uses", "kept").collect()
            num_tokens, vocab_size = root_rows[0] if root_rows else (0, 0)
            root_total = num_tokens + vocab_size + 1
            evaluated_nodes = _evaluate_nodes(
                node_stats.filter("depth > 0"), root_total, min_divergence
            )
            nodes = write_table(
                _retain_ancestors(evaluated_nodes, max_depth),
                generate_workspace_path(spark, "nodes"),
            )
        retained_nodes = nodes.filter("retained")
        path = generate_workspace_path(spark, "grams")
        build_ngram_table(
            counts, retained_nodes, discount, max_depth
        ).write.partitionBy("depth").parquet(path)
    ngram_table = spark.read.schema(NGRAM_TABLE_SCHEMA).parquet(path)
    start_nodes = retained_nodes.filter(
        col("context").isin(get_start_context_keys(max_depth))
    )
    start_backoffs = tuple(node.back_off for node in sorted(start_nodes.collect()))
    return SuffixTreeModel(
        nodes,
        ngram_table,
        start_backoffs,
        num_tokens,
        root_total,
        max_depth,
        num_shards,
    )


def _build_lookup_requests(tokens: BlockTokens, grams: BlockNgrams) -> np.ndarray:
    return distinct(grams.keys).view(KEY_DTYPE)


def _look_up_ngrams(
    lookup_keys: np.ndarray, grams: pa.Table, dtype: np.dtype
) -> np.ndarray:
    """Return the shard's stored record for each lookup key, or zeros if the n-gram is missing."""
    if not len(grams):
        return np.zeros(len(lookup_keys), dtype)
    keys, *value_columns = (load(grams, name) for name in ("key", *dtype.names))
    indices = np.searchsorted(keys, lookup_keys)
    indices = np.where(
        keys.take(indices, mode="clip") == lookup_keys, indices, len(keys)
    )
    return build_records(dtype, *value_columns).take(indices)


def _decode_lookup_responses(
    root_total: int, tokens: BlockTokens, grams: BlockNgrams, packets: pa.Table
) -> Columns:
    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(tokens.each(values, grams.depth), tokens.bounds)

    responses, _ = unpack(
        packets, RESPONSE_DTYPE if grams.depth else ROOT_RESPONSE_DTYPE
    )
    retained = grams.spread(responses["retained"])
    state_updates = {
        f"kept {grams.depth}": grams.spread(responses["kept"]),
        f"retained {grams.depth}": retained,
        "changes": sum_per_text(grams.spread(responses["change"])),
        "depths": sum_per_text(retained),
    }
    if not grams.depth:
        unigram_counts = grams.spread(responses["overall"])
        state_updates["n_known"] = sum_per_text(unigram_counts > 0)
        state_updates["base_score"] = sum_per_text(
            np.log10((unigram_counts + 1) / root_total)
        )
    return state_updates


def _compute_block_scores(
    openings: tuple[float, ...], block: int, arrays: pa.Table
) -> Columns:
    columns = {name: load(arrays, name) for name in _PER_TEXT_COLUMNS}
    return columns | {
        "doc_id": pa.array(columns["doc_id"], mask=columns["no_id"]),
        "n_tokens": columns["lengths"],
        "score": columns["base_score"] + sum(openings) + columns["changes"],
        "mean_depth": (len(openings) + columns["depths"]) / columns["lengths"],
    }


def score_texts(
    docs: DataFrame, model: SuffixTreeModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``mean_depth`` for each row.

    ``score`` is the log10 probability of the text under the tree, and ``base_score`` under its
    root alone. Known tokens are those seen in training; all others share one out-of-vocabulary
    slot. ``mean_depth`` is the mean length of the contexts used.

    Null or empty text yields only an end token. Each input row produces one output row, even with
    a null or duplicate id. Empty input returns an empty DataFrame.
    """
    spark, docs = docs.sparkSession, select_id_and_text(docs)
    total_blocks = count_parallel_blocks(docs, block_bytes)
    num_batches = SHARES if total_blocks > task_count(spark) else 1
    blocks_per_batch = math.ceil(total_blocks / num_batches)
    # Each shard serves the lookups for about one block of text, so more blocks need finer shards.
    splits_per_shard = math.ceil(blocks_per_batch / model.shards)
    start_backoffs = model.openings
    max_depth = model.max_depth

    def needs_lookup(tokens: BlockTokens, depth: int) -> np.ndarray:
        has_count, retained = (
            tokens.noted(name, depth - 1) for name in ("kept", "retained")
        )
        may_have_count = (
            tokens.shifted(retained, depth <= len(start_backoffs)) & has_count
        )
        return may_have_count | retained & (depth < max_depth)

    def serve_lookups(packets: DataFrame, depth: int) -> DataFrame:
        dtype = RESPONSE_DTYPE if depth else ROOT_RESPONSE_DTYPE

        def look_up_in_shard(
            key: tuple, request_packets: pa.Table, shard_ngrams: pa.Table
        ) -> pa.Table:
            requests, senders = unpack(request_packets, KEY_DTYPE)
            return pack(
                _look_up_ngrams(requests["key"], shard_ngrams, dtype),
                senders,
                key[0].as_py(),
                blocks_per_batch,
            )

        first_shard = col("block") * splits_per_shard
        shard = explode(sequence(first_shard, first_shard + (splits_per_shard - 1)))
        stored_ngrams = model.table.filter(col("depth") == depth)
        stored_ngrams = stored_ngrams.withColumn("shard", shard).groupBy("shard")
        requests_by_shard = route_to_receivers(
            packets, "shard", traversal.shards
        ).groupBy("shard")
        return route_to_receivers(
            requests_by_shard.cogroup(stored_ngrams).applyInArrow(
                look_up_in_shard, PACKET_SCHEMA
            ),
            "block",
            blocks_per_batch,
        )

    def score_batch(batch_index: int) -> DataFrame:
        # Blocks are assigned by the same hash modulo the block count, so batch on its upper 32 bits.
        batch_df = docs.filter(
            shiftrightunsigned(xxhash64(*docs.columns), 32) % num_batches == batch_index
        )
        with releasing_shuffles(spark), releasing_stages():
            arrays = traversal.run(
                Blocks.deal(batch_df, blocks_per_batch), max_depth, serve_lookups
            )
            text_stats = arrays.filter(col("name").isin(*_PER_TEXT_COLUMNS))
            text_stats = write_table(text_stats, generate_workspace_path(spark, "sums"))
        return Blocks(text_stats, blocks_per_batch).apply(
            partial(_compute_block_scores, start_backoffs), SCORE_SCHEMA
        )

    decode_responses = partial(_decode_lookup_responses, model.root_total)
    traversal = NgramTraversal(
        model.shards * splits_per_shard,
        needs_lookup,
        _build_lookup_requests,
        decode_responses,
    )
    return explode_copies(reduce(DataFrame.union, map(score_batch, range(num_batches))))
