"""Pack tokenized documents into training sequences of several allowed lengths.

Uses best-fit decreasing bin packing: chunks are placed, longest first, in the open sequence with
the least remaining capacity that fits them. If none fits, a new sequence is opened at the length
with the lowest cost per token. Finally, each sequence is downsized to the cheapest length that
holds its contents (Crainic et al., 2011). Documents are hash-partitioned into blocks that are
packed independently, which takes one shuffle and produces the same sequences on any cluster.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from threadflow.llm.arrays import to_list_array, lengths_to_segment_ids, concat_ranges
from threadflow.llm.blocks import BLOCK_BYTES, ROW_BYTES, Blocks, count_blocks
from threadflow.llm.columns import Columns, select_id_and_text, sanitize_utf8
from threadflow.llm.tokens import Tokenizer

SEQUENCE_SCHEMA = (
    "sequence_id long, capacity int, n_tokens int, doc_ids array<long>, "
    "piece_starts array<long>, piece_lengths array<int>, token_ids array<int>"
)

# Training cost per sequence, in tokens: a fixed overhead, a linear term, and a quadratic attention
# term that equals the linear term at a length of 12 times a model width of 4,096.
DEFAULT_COSTS = {
    length: 64 + length + length**2 / 49152 for length in (512, 1024, 2048, 4096, 8192)
}


def _best_fit(sizes: np.ndarray, costs: Mapping[int, float]) -> np.ndarray:
    """Assign a bin to each of the descending ``sizes``, using only the capacities in ``costs``."""
    suffix_sums = np.append(np.cumsum(sizes[::-1])[::-1], 0).tolist()
    negated_sizes = (-sizes).tolist()
    bin_ids = []
    open_bins = []

    def cost_per_token(capacity: int, item_idx: int, size: int) -> float:
        first_fitting_idx = max(
            item_idx + 1, bisect_left(negated_sizes, size - capacity)
        )
        return costs[capacity] / min(capacity, size + suffix_sums[first_fitting_idx])

    for item_idx, size in enumerate(sizes.tolist()):
        best_fit_idx = bisect_left(open_bins, (size,))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            _, free_space = min(
                (cost_per_token(c, item_idx, size), c) for c in costs if c >= size
            )
            bin_id = len(open_bins)
        insort(open_bins, (free_space - size, bin_id))
        bin_ids.append(bin_id)
    return np.array(bin_ids, np.int64)


def pack_sizes(
    sizes: np.ndarray, costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and each bin's capacity. Sizes must fit the largest capacity.

    Bins that are cheap to open can be hard to fill, so packing runs once for each choice of
    minimum capacity and returns the plan with the lowest total cost after downsizing.
    """
    order = np.argsort(-sizes, kind="stable")
    lengths = sorted(costs)
    cheapest_capacities = [min(lengths[i:], key=costs.get) for i in range(len(lengths))]
    plans = []
    for min_capacity in lengths:
        bin_ids = np.empty(len(sizes), np.int64)
        bin_ids[order] = _best_fit(
            sizes[order], {c: costs[c] for c in lengths if c >= min_capacity}
        )
        capacities = np.take(
            cheapest_capacities, np.searchsorted(lengths, np.bincount(bin_ids, sizes))
        )
        plans.append((bin_ids, capacities))
    return min(plans, key=lambda plan: sum(map(costs.get, plan[1].tolist())))


@dataclass(frozen=True)
class _Packer:
    tokenizer: Tokenizer
    costs: Mapping[int, float]

    def __call__(self, block: int, docs: pa.Table) -> Columns:
        tokens, offsets = self.tokenizer.encode(docs["text"])
        max_length = max(self.costs)
        row_idx = lengths_to_segment_ids(np.asarray(docs["copies"]))
        chunks_per_doc = -(-np.diff(offsets)[row_idx] // max_length)
        doc_idx = np.repeat(row_idx, chunks_per_doc)
        starts = max_length * concat_ranges(0, chunks_per_doc)
        sizes = np.minimum(np.diff(offsets)[doc_idx] - starts, max_length)

        bin_ids, capacities = pack_sizes(sizes, self.costs)
        order = np.lexsort((-sizes, bin_ids))
        chunks_per_bin = np.bincount(bin_ids)
        tokens_per_bin = np.bincount(bin_ids, sizes).astype(np.int64)
        doc_idx = doc_idx[order]
        starts = starts[order]
        sizes = sizes[order]
        return {
            "sequence_id": (block << 32) + np.arange(len(capacities)),
            "capacity": capacities,
            "n_tokens": tokens_per_bin,
            "doc_ids": to_list_array(
                docs["doc_id"].combine_chunks().take(doc_idx), chunks_per_bin
            ),
            "piece_starts": to_list_array(starts, chunks_per_bin),
            "piece_lengths": to_list_array(sizes, chunks_per_bin),
            "token_ids": to_list_array(
                tokens[concat_ranges(offsets[doc_idx] + starts, sizes)], tokens_per_bin
            ),
        }


def _spread_copies(blocks: Blocks, block_bytes: int) -> list[DataFrame]:
    """Split off heavily duplicated rows and salt them across extra blocks to avoid skew."""
    bytes_per_copy = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
    df = blocks.rows.withColumn("most", ceil(block_bytes / 4 / bytes_per_copy))
    extra_block = (
        pmod(xxhash64("doc_id", "text", "first"), lit(blocks.count)) + blocks.count
    )
    salted_df = (
        df.filter("copies > most")
        .withColumn("first", expr("explode(sequence(0L, copies - 1, most))"))
        .withColumn("copies", expr("least(most, copies - first)"))
        .withColumn("block", extra_block.cast("int"))
    )
    return [
        subset.select(blocks.rows.columns)
        for subset in (df.filter("copies <= most"), salted_df)
    ]


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per packed sequence, with its ``capacity`` and unpadded ``token_ids``.

    ``costs`` maps each allowed sequence length to its cost. ``doc_ids``, ``piece_starts`` and
    ``piece_lengths`` give the source document and token range of each chunk, in order. Only
    documents that exceed the maximum length are split, and no tokens are dropped.

    Every text ends with the end token, so a null or empty text yields only that token. All rows
    are packed, including duplicates and rows with a null id. Chunks of equal length are ordered
    by id, then text. Empty input produces no sequences.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError("lengths and their costs must be positive")
    docs = select_id_and_text(docs).withColumn("text", sanitize_utf8(col("text")))
    blocks = Blocks.deal(docs, count_blocks(docs, block_bytes))
    packer = _Packer(tokenizer, dict(costs))
    regular_blocks, salted_blocks = (
        Blocks(df, blocks.count) for df in _spread_copies(blocks, block_bytes)
    )
    return regular_blocks.apply(packer, SEQUENCE_SCHEMA).union(
        salted_blocks.apply(packer, SEQUENCE_SCHEMA)
    )
