"""Aggregate corpus counts into per-node test statistics and build the n-gram scoring table.

N-grams far outnumber contexts, so each block pre-aggregates its n-grams by context and only
contexts become rows. A shard receives one record per context from each block, regardless of how
many tokens follow that context.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadflow.llm.arrays import find_indices, find_run_starts, unique_hashes
from threadflow.llm.blocks import Blocks
from threadflow.llm.columns import arrow_schema, to_arrow_table
from threadflow.llm.descent import (
    ARRAYS_SCHEMA,
    KEY_DTYPE,
    group_by_shard,
    load,
    get_start_context_keys,
    pack_by_key_range,
    store,
)
from threadflow.llm.packets import (
    PACKET_SCHEMA,
    route_to_receivers,
    pack,
    build_records,
    unpack,
)

# Whether a retained node keeps the n-gram's last token, whether the n-gram is itself a retained
# node, and its combined score contribution from both roles.
RESPONSE_DTYPE = np.dtype([("kept", "?"), ("retained", "?"), ("change", "f8")])
# A unigram also carries its overall count. It is marked as kept if a deeper node could keep it.
ROOT_RESPONSE_DTYPE = np.dtype([*RESPONSE_DTYPE.descr, ("overall", "i8")])
# One block per shard and depth: its keys in ascending order, plus one array per response field.
NGRAM_TABLE_SCHEMA = f"{ARRAYS_SCHEMA}, depth int"
NODE_SUMS_SCHEMA = (
    "depth int, context long, parent long, uses long, parent_uses long, kept long, "
    "own double, inherited double, gain double"
)

_SUMS_DTYPE = np.dtype(
    [("key", "u8")]
    + [(name, "i8") for name in ("depth", "parent", "uses", "parent_uses", "kept")]
    + [(name, "f8") for name in ("own", "inherited", "gain")]
)
_RETENTION_DTYPE = np.dtype([("retained", "?"), ("offset", "f8")])
_NGRAM_DTYPE = np.dtype([("key", "u8"), ("depth", "i4"), *ROOT_RESPONSE_DTYPE.descr])


@dataclass(frozen=True)
class _CountEmitter:
    """Converts a block's n-gram counts into packets for the shards."""

    shards: int
    discount: float

    def _weights(self, arrays: pa.Table) -> tuple[np.ndarray, ...]:
        """Return each entry's depth, raw count, and smoothed counts at its node and parent."""
        depth, count, parent_count = (
            load(arrays, name) for name in ("depth", "count", "parent_count")
        )
        node_weight = np.where(count, count - self.discount, 1)
        parent_weight = np.where(
            count, parent_count + np.where(depth > 1, -self.discount, 1), 1
        )
        return depth, count, node_weight, parent_weight

    def sums(self, block: int, arrays: pa.Table) -> pa.Table:
        depth, count, node_weight, parent_weight = self._weights(arrays)
        contexts = load(arrays, "context")
        is_kept = count > 0
        columns = {
            name: load(arrays, name) for name in ("parent", "uses", "parent_uses")
        }
        columns |= {
            "kept": is_kept,
            "own": node_weight * is_kept,
            "inherited": parent_weight * is_kept,
        }
        columns["gain"] = node_weight * np.log(node_weight / parent_weight)
        starts = find_run_starts(contexts)
        sums = (
            np.add.reduceat(values.astype(_SUMS_DTYPE[name]), starts)
            for name, values in columns.items()
        )
        return pack_by_key_range(
            build_records(_SUMS_DTYPE, contexts[starts], depth[starts], *sums),
            block,
            self.shards,
        )

    def contexts(self, block: int, arrays: pa.Table) -> pa.Table:
        contexts = load(arrays, "context")
        return pack_by_key_range(
            contexts[find_run_starts(contexts)].view(KEY_DTYPE), block, self.shards
        )

    def grams(self, block: int, arrays: pa.Table, packets: pa.Table) -> pa.Table:
        depth, count, node_weight, parent_weight = self._weights(arrays)
        keys = load(arrays, "key")
        starts = find_run_starts(load(arrays, "context"))
        responses = np.repeat(
            unpack(packets, _RETENTION_DTYPE)[0], np.diff(starts, append=len(keys))
        )
        score_delta = np.where(
            depth, np.log10(node_weight / parent_weight) + responses["offset"], 0
        )
        ngrams = build_records(
            _NGRAM_DTYPE,
            keys,
            depth,
            count > 1,
            False,
            score_delta,
            count * (depth == 0),
        )
        output_idx = np.flatnonzero((depth == 0) | (count > 0) & responses["retained"])
        return pack_by_key_range(
            ngrams.take(output_idx[np.argsort(keys[output_idx])]), block, self.shards
        )


def aggregate_nodes(counts: Blocks, discount: float) -> DataFrame:
    """Return one ``NODE_SUMS_SCHEMA`` row per counted context, including the root.

    Over a context's ``kept`` tokens, ``own`` sums the node's smoothed counts, ``inherited`` sums
    the parent's, and ``gain`` sums the per-token ``own * log(own / inherited)``.
    """
    schema = arrow_schema(NODE_SUMS_SCHEMA)
    num_shards = counts.count

    def merge_partial_sums(packets: pa.Table) -> pa.Table:
        partial_sums, _ = unpack(packets, _SUMS_DTYPE)
        keys, first_idx, node_idx = unique_hashes(
            np.ascontiguousarray(partial_sums["key"])
        )
        sums = {
            "context": keys.view(np.int64),
            "depth": partial_sums["depth"][first_idx],
        }
        for name in _SUMS_DTYPE.names[2:]:
            sums[name] = np.zeros(len(keys), _SUMS_DTYPE[name])
            np.add.at(sums[name], node_idx, partial_sums[name])
        return to_arrow_table(sums, schema)

    sum_packets = route_to_receivers(
        counts.apply(_CountEmitter(num_shards, discount).sums), "shard", num_shards
    )
    return sum_packets.groupBy("shard").applyInArrow(
        merge_partial_sums, NODE_SUMS_SCHEMA
    )


def build_ngram_table(
    counts: Blocks, retained_nodes: DataFrame, discount: float, max_depth: int
) -> DataFrame:
    """Build an ``NGRAM_TABLE_SCHEMA`` table of the vocabulary, retained nodes and their tokens.

    A node adds its back-off weight to every token's score. A kept token cancels that weight and
    contributes its own instead.
    """
    schema = arrow_schema(NGRAM_TABLE_SCHEMA)
    num_shards = counts.count

    def look_up_retention(key: tuple, requests: pa.Table, nodes: pa.Table) -> pa.Table:
        contexts, source_blocks = unpack(requests, KEY_DTYPE)
        node_idx = find_indices(contexts["key"].view(np.int64), nodes["key"].to_numpy())
        offsets = np.append(nodes["offset"].to_numpy(), 0)[node_idx]
        return pack(
            build_records(_RETENTION_DTYPE, node_idx >= 0, offsets),
            source_blocks,
            key[0].as_py(),
            num_shards,
        )

    def build_shard_table(
        key: tuple, ngram_packets: pa.Table, nodes: pa.Table
    ) -> pa.Table:
        contexts, depths, back_offs = (
            nodes[n].to_numpy() for n in ("key", "depth", "back_off")
        )
        node_records = build_records(
            _NGRAM_DTYPE,
            contexts.view(np.uint64),
            depths - 1,
            False,
            True,
            back_offs,
            0,
        )
        ngrams = np.concatenate([unpack(ngram_packets, _NGRAM_DTYPE)[0], node_records])
        tables = []
        for depth in np.flatnonzero(np.bincount(ngrams["depth"])):
            depth_ngrams = ngrams.compress(ngrams["depth"] == depth)
            dtype = RESPONSE_DTYPE if depth else ROOT_RESPONSE_DTYPE
            keys, _, ngram_idx = unique_hashes(
                np.ascontiguousarray(depth_ngrams["key"])
            )
            arrays = {"key": keys}
            for name in dtype.names:
                # The trailing zero is the default value for n-grams missing from the table.
                arrays[name] = np.bincount(
                    ngram_idx, depth_ngrams[name], len(keys) + 1
                ).astype(dtype[name])
            rows = store(key[0].as_py(), arrays) | {
                "depth": np.full(len(arrays), depth)
            }
            tables.append(to_arrow_table(rows, schema))
        return pa.concat_tables(tables)

    emitter = _CountEmitter(num_shards, discount)
    nodes = retained_nodes.withColumnRenamed("context", "key")
    offsets = group_by_shard(
        nodes.selectExpr("key", "scale - back_off AS `offset`"), num_shards
    )
    requests = route_to_receivers(
        counts.apply(emitter.contexts), "shard", num_shards
    ).groupBy("shard")
    responses = route_to_receivers(
        requests.cogroup(offsets).applyInArrow(look_up_retention, PACKET_SCHEMA),
        "block",
        num_shards,
    )
    ngram_packets = route_to_receivers(
        counts.apply(emitter.grams, answers=responses), "shard", num_shards
    )
    non_start_nodes = nodes.filter(~col("key").isin(get_start_context_keys(max_depth)))
    non_start_nodes = group_by_shard(
        non_start_nodes.select("key", "depth", "back_off"), num_shards
    )
    return (
        ngram_packets.groupBy("shard")
        .cogroup(non_start_nodes)
        .applyInArrow(build_shard_table, NGRAM_TABLE_SCHEMA)
    )
