"""Deduplicate passages across documents using difference-cover anchors.

Every residue modulo a period is the difference of two members of a difference cover. So whatever
the offset between two copies of a passage, within one period they reach a word that is at a cover
position in both documents. Short anchors are hashed only at those positions. Anchors shared by
two documents are extended to the full surrounding windows, which are compared by 128-bit
fingerprint. All documents containing a window are compared as a group, never pairwise.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadflow.llm.arrays import (
    GOLDEN_GAMMA,
    span_coverage_mask,
    find_indices,
    mix64,
    to_list_array,
    factorize,
    find_run_starts,
    segment_sums,
)
from threadflow.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    count_parallel_blocks,
    explode_copies,
)
from threadflow.llm.columns import Columns, select_id_and_text
from threadflow.llm.packets import build_records, route_to_shards, unpack
from threadflow.llm.words import NON_SPACE, Words, hash_windows

TRIMMED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text string, copies long"
)

ANCHOR_DTYPE = np.dtype("u8")
WINDOW_DTYPE = np.dtype(
    [("high", "u8"), ("low", "u8"), ("doc_id", "i8"), ("place", "u4"), ("lost", "?")]
)
POSITION_DTYPE = np.dtype("u4")

# Anchor hashes are truncated to 48 bits for the shuffle. Collisions only cost extra comparisons.
ANCHOR_SHIFT = np.uint64(16)
MAX_DOC_ID = np.iinfo(np.int64).max


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover every residue modulo ``period``."""
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


def _mark_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose fingerprint also occurs with a smaller ``doc_id``."""
    order = np.argsort(windows["high"])
    starts = find_run_starts(windows["high"][order], windows["low"][order])
    if len(starts) != len(find_run_starts(windows["high"][order])):
        order = np.lexsort((windows["low"], windows["high"]))
        starts = find_run_starts(windows["high"][order], windows["low"][order])
    doc_ids = windows["doc_id"][order]
    group_sizes = np.diff(starts, append=len(order))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, starts), group_sizes
    )
    return is_duplicate


@dataclass(frozen=True)
class _PassageDeduplicator:
    """The three deduplication passes that run on each block of documents."""

    window: int
    period: int
    cover: tuple[int, ...]
    shards: int

    def _anchors(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the distinct anchors, and the position and anchor index of each occurrence."""
        length = self.window - self.period + 1
        positions = words.window_starts(length)
        doc_positions = positions - np.repeat(
            words.bounds[:-1], np.maximum(words.counts - length + 1, 0)
        )
        positions = positions[
            np.isin(np.arange(self.period), self.cover)[doc_positions % self.period]
        ]
        anchors, anchor_indices = factorize(
            hash_windows(hashes, range(length))[positions] >> ANCHOR_SHIFT
        )
        return anchors, positions, anchor_indices

    def post_anchors(self, block: int, docs: pa.Table) -> pa.Table:
        words = Words.split(docs["text"], NON_SPACE)
        anchors = np.sort(self._anchors(words, words.hashes())[0])
        return route_to_shards(anchors, mix64(anchors), self.shards, block)

    def extend_anchors(self, block: int, docs: pa.Table, packets: pa.Table) -> pa.Table:
        """Fingerprint the windows around shared anchors and route them to shards.

        Only the earliest document containing a window in this block sends its fingerprint.
        Duplicates found within the block are sent without one, only so that their positions are
        returned along with the other duplicates.
        """
        words = Words.split(docs["text"], NON_SPACE)
        hashes = words.hashes()
        anchors, positions, anchor_indices = self._anchors(words, hashes)
        is_shared = (np.bincount(anchor_indices) > 1) | (
            find_indices(anchors, unpack(packets, ANCHOR_DTYPE)[0]) >= 0
        )
        positions = positions[is_shared[anchor_indices]]
        is_candidate = span_coverage_mask(
            np.maximum(positions - self.period + 1, 0), positions + 1, len(words)
        )
        starts = words.window_starts(self.window)
        starts = starts[is_candidate[starts]]

        high, low = np.zeros((2, len(starts)), np.uint64)
        for offset in range(self.window):
            word_hashes = hashes[starts + offset]
            high = high * GOLDEN_GAMMA + word_hashes
            low = mix64(low ^ word_hashes)
        doc_ids = np.asarray(docs["doc_id"].fill_null(MAX_DOC_ID))[
            words.owners()[starts]
        ]
        windows = build_records(WINDOW_DTYPE, high, low, doc_ids, starts, False)
        is_duplicate = _mark_duplicate_windows(windows)
        local_duplicates = build_records(
            WINDOW_DTYPE, np.zeros(is_duplicate.sum()), 0, 0, starts[is_duplicate], True
        )
        shard_keys = np.concatenate(
            [
                low[~is_duplicate],
                (starts[is_duplicate] // 1024 + block).astype(np.uint64),
            ]
        )
        return route_to_shards(
            np.concatenate([windows[~is_duplicate], local_duplicates]),
            shard_keys,
            self.shards,
            block,
        )

    def trim(self, block: int, docs: pa.Table, packets: pa.Table) -> Columns:
        words = Words.split(docs["text"], NON_SPACE)
        duplicate_starts = unpack(packets, POSITION_DTYPE)[0].astype(np.int64)
        is_removed = span_coverage_mask(
            duplicate_starts, duplicate_starts + self.window, len(words)
        )
        return {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed, words.bounds),
            "removed": _find_marked_spans(words, is_removed),
            "text": words.join(~is_removed),
            "copies": docs["copies"],
        }


def _find_marked_spans(words: Words, mask: np.ndarray) -> pa.Array:
    """Return the spans of consecutive words selected by ``mask`` in each document."""
    doc_indices = words.owners()
    starts = find_run_starts(mask, doc_indices)
    ends = np.append(starts, len(mask))[1:][mask[starts]]
    starts = starts[mask[starts]]
    doc_offsets = words.bounds[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return to_list_array(
        spans, np.bincount(doc_indices[starts], minlength=len(words.counts))
    )


def _find_shared_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_anchors = np.sort(anchors)
    return (
        anchors,
        find_indices(
            anchors, sorted_anchors[1:][sorted_anchors[1:] == sorted_anchors[:-1]]
        )
        >= 0,
    )


def _find_duplicate_positions(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return windows["place"], windows["lost"] | _mark_duplicate_windows(windows)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int = 7, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller ``doc_id``.

    A window is ``window`` consecutive words, split on ASCII whitespace and compared without
    normalization. Duplicates are detected on the original input, before any removal. A longer
    ``period`` hashes fewer but shorter anchors and gives the same result. Returns ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` word spans, and ``text``, which holds the remaining
    words joined by spaces.

    Null text is treated as empty, and text shorter than a window keeps all its words. Rows with
    the same id are not deduplicated against each other, so duplicate rows produce duplicate
    results. Null ids sort last. Empty input returns an empty DataFrame.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window")
    docs = select_id_and_text(docs)
    blocks = Blocks.deal(docs, count_parallel_blocks(docs, block_bytes))
    deduplicator = _PassageDeduplicator(
        window, period, difference_cover(period), blocks.count
    )
    shared_anchors = blocks.answer(
        blocks.apply(deduplicator.post_anchors), ANCHOR_DTYPE, _find_shared_anchors
    )
    duplicate_positions = blocks.answer(
        blocks.apply(deduplicator.extend_anchors, answers=shared_anchors),
        WINDOW_DTYPE,
        _find_duplicate_positions,
    )
    return explode_copies(
        blocks.apply(deduplicator.trim, TRIMMED_SCHEMA, duplicate_positions)
    )
