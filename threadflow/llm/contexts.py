"""Count the contexts in a corpus and the tokens that follow them, one depth at a time."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadflow.llm.arrays import find_run_starts, unique_hashes
from threadflow.llm.blocks import Blocks
from threadflow.llm.columns import Columns
from threadflow.llm.descent import (
    ARRAYS_SCHEMA,
    NgramTraversal,
    BlockNgrams,
    BlockTokens,
    compute_ngram_keys,
    load,
    store,
)
from threadflow.llm.packets import build_records, unpack

COUNT_REQUEST_DTYPE = np.dtype([("key", "u8"), ("count", "i8")])
# An n-gram's corpus-wide count, and whether this block is responsible for reporting it.
COUNT_RESPONSE_DTYPE = np.dtype([("count", "i8"), ("reports", "?")])


def _count_local_ngrams(tokens: BlockTokens, grams: BlockNgrams) -> np.ndarray:
    """Count a block's n-grams, weighted by the number of copies of each text.

    Sorting counts each position once, so only positions with a weight above 1 need a key lookup.
    """
    weights = load(tokens.arrays, "copies")
    weights = np.repeat(
        weights.astype(np.min_scalar_type(weights.max())), np.diff(tokens.bounds)
    )
    weights = (
        weights.take(grams.places)
        if grams.depth
        else np.bincount(tokens.numbers, weights)
    )
    keys = np.sort(grams.keys)
    repeated = np.flatnonzero(weights > 1)
    starts = find_run_starts(keys)
    keys, counts = keys.take(starts), np.diff(starts, append=len(keys))
    repeated_keys, _, inverse = unique_hashes(grams.keys.take(repeated))
    extra_counts = np.bincount(inverse, weights.take(repeated) - 1)
    counts[np.searchsorted(keys, repeated_keys)] += extra_counts.astype(np.int64)
    return build_records(COUNT_REQUEST_DTYPE, keys, counts)


def _aggregate_counts(questions: np.ndarray) -> tuple[np.ndarray, slice]:
    _, first_indices, inverse = unique_hashes(np.ascontiguousarray(questions["key"]))
    totals = build_records(
        COUNT_RESPONSE_DTYPE, np.bincount(inverse, questions["count"])[inverse], False
    )
    totals["reports"][first_indices] = True
    return totals, slice(None)


def _decode_count_responses(
    tokens: BlockTokens, grams: BlockNgrams, packets: pa.Table
) -> dict[str, np.ndarray]:
    totals, _ = unpack(packets, COUNT_RESPONSE_DTYPE)
    counts = totals["count"].astype(np.min_scalar_type(totals["count"].max(initial=0)))
    # Prune singleton n-grams, except at depth 0.
    counts *= counts > min(grams.depth, 1)
    report_mask = grams.mark_once(totals["reports"] & (counts > 0))
    return {
        f"count {grams.depth}": grams.spread(counts),
        f"reports {grams.depth}": report_mask,
    }


def _count_texts(tokens: BlockTokens) -> int:
    """Return the corpus-wide end token count, which is also the count of each start context."""
    return int(load(tokens.arrays, "count 0")[tokens.numbers[-1]])


def _may_repeat(min_count: int, tokens: BlockTokens, depth: int) -> np.ndarray:
    counts = tokens.noted("count", depth - 1)
    return tokens.shifted(counts >= min_count, _count_texts(tokens) >= min_count) & (
        counts > 1
    )


def _get_report_mask(tokens: BlockTokens, depth: int) -> np.ndarray:
    """Return a mask selecting one token for each n-gram that this block must report."""
    report_mask = tokens.noted("reports", depth)
    if depth:
        return report_mask
    positions = np.arange(len(report_mask))
    representatives = np.zeros(len(tokens.words), np.int64)
    representatives[tokens.numbers] = positions
    return report_mask & (representatives[tokens.numbers] == positions)


def _report_counts(
    max_depth: int, min_count: int, block: int, arrays: pa.Table
) -> Columns:
    tokens, parts = BlockTokens(arrays), []
    counts = uses = tokens.noted("count", 0)
    parent_counts = parent_uses = np.zeros_like(counts)
    is_context = is_ngram = _get_report_mask(tokens, 0)
    # The block that reports the end token also reports the start-of-text contexts.
    reports_end = is_ngram[tokens.bounds[1:] - 1].any()
    num_texts = _count_texts(tokens)
    for depth in range(max_depth + 1):
        if depth:
            parent_counts = counts
            counts = tokens.noted("count", depth).astype(counts.dtype)
            parent_uses = uses
            uses = tokens.shifted(parent_counts, num_texts)
            is_context = tokens.shifted(is_ngram, False)
            is_ngram = _get_report_mask(tokens, depth)
            is_context[0] = reports_end
            is_context &= uses >= min_count
        rows = np.flatnonzero(is_ngram | is_context)
        history = tokens.history(rows, depth)
        keys, contexts, parents = (
            compute_ngram_keys(window, len(rows))
            for window in (history, history[1:], history[1:-1])
        )
        depths = np.full(len(rows), depth, np.min_scalar_type(max_depth))
        parts.append({"depth": depths, "context": contexts})
        for mask, fields in (
            (
                is_ngram,
                {
                    "key": keys,
                    "count": counts[rows],
                    "parent_count": parent_counts[rows],
                },
            ),
            (
                is_context,
                {
                    "parent": parents,
                    "uses": uses[rows],
                    "parent_uses": parent_uses[rows],
                },
            ),
        ):
            parts[-1] |= {name: values * mask[rows] for name, values in fields.items()}
    entries = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    order = np.argsort(entries["context"])
    return store(block, {name: values.take(order) for name, values in entries.items()})


def count_contexts(
    docs: DataFrame, num_shards: int, max_depth: int, min_count: int
) -> DataFrame:
    """Count contexts seen at least ``min_count`` times and the tokens that repeatedly follow them.

    Returns ``ARRAYS_SCHEMA`` rows with each block's entries sorted by ``context``. One entry per
    context holds its occurrence count (``uses``), its ``parent`` (the context without its oldest
    token) and ``parent_uses``. Entries with a ``key`` hold a token's ``count`` after the context
    and its ``parent_count`` after the parent. Unused fields are zero. Entries at ``depth`` 0 cover
    the entire vocabulary, and their ``uses`` sum to the count of the root context.
    """
    # A context that occurs only once cannot be followed by the same token twice.
    min_count = max(min_count, 2)
    text_blocks = Blocks.deal(docs, num_shards)
    traversal = NgramTraversal(
        num_shards,
        partial(_may_repeat, min_count),
        _count_local_ngrams,
        _decode_count_responses,
    )
    counts_df = traversal.run(
        text_blocks,
        max_depth,
        lambda requests, _: text_blocks.answer(
            requests, COUNT_REQUEST_DTYPE, _aggregate_counts
        ),
    )
    return Blocks(counts_df, num_shards).apply(
        partial(_report_counts, max_depth, min_count), ARRAYS_SCHEMA
    )
