"""MinHash join kernels: signature computation, prefix filtering and posting list merging."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from threadflow.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    distinct,
    find_indices,
    mix64,
    to_list_array,
    factorize,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
    flatten_lists,
)
from threadflow.llm.columns import Columns, compute_digests
from threadflow.llm.packets import build_records, route_to_shards, unpack
from threadflow.llm.words import (
    NON_SPACE,
    Texts,
    Words,
    concat_text_bytes,
    hash_windows,
    iter_text_slices,
)

SIGNATURE_SCHEMA = (
    "node binary, n_shingles long, centrality double, prefix array<long>, "
    "signature binary, shingles binary"
)
POSTING_DTYPE = np.dtype([("key", "u8"), ("count", "i8")])
SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHashRules:
    """MinHash settings. Texts match if their shingle Jaccard similarity is at least ``percent``.

    Shingles have ``shingle_words`` words and signatures have ``coordinates`` values. The false
    negative rate is at most ``miss_rate`` at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not self.least_collisions
        ):
            raise ValueError("these rules cannot tell near copies from other texts")

    @property
    def least_collisions(self) -> int:
        """Minimum number of signature collisions for a pair to get an exact comparison."""
        n_hashes = self.coordinates
        prob = self.percent / 100
        pmf = (
            math.comb(n_hashes, count) * prob**count * (1 - prob) ** (n_hashes - count)
            for count in range(n_hashes)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    @property
    def prefix_size(self) -> int:
        """Number of rarest keys needed so that signatures with enough collisions share one."""
        return self.coordinates - self.least_collisions + 1


def build_shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes. Fewer than ``width`` words form one shingle."""
    sets = []
    for batch in iter_text_slices(texts):
        words = Words.split(texts[batch], NON_SPACE, lower=True)
        padding = np.where(
            words.counts > 0, np.maximum(width - words.counts, 0), width - 1
        )
        hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        shingles = mix64(hash_windows(hashes, range(width)))
        offsets = lengths_to_offsets(words.counts + padding).tolist()
        sets += [
            distinct(shingles[start : stop - width + 1])
            for start, stop in pairwise(offsets)
        ]
    return sets


def compute_signatures(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Compute each set's MinHash signature as keys that encode (coordinate, minimum hash)."""
    multipliers = mix64(
        np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ) | np.uint64(1)
    min_hashes = np.full((len(sets), n_hashes), np.iinfo(np.uint64).max)
    for row, shingles in zip(min_hashes, sets):
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            hashes = shingles[start : start + SHINGLES_PER_BATCH, None] * multipliers
            np.minimum(row, hashes.min(axis=0), out=row)
    return mix64(min_hashes ^ multipliers)


@dataclass(frozen=True)
class SignatureBuilder:
    """Two per-block passes: count signature keys, then select prefixes by posting list length."""

    rules: MinHashRules
    shards: int

    def post(self, block: int, texts: pa.Table) -> pa.Table:
        sets = build_shingle_sets(texts["text"], self.rules.shingle_words)
        signatures = compute_signatures(
            [shingles for shingles in sets if len(shingles)], self.rules.coordinates
        )
        keys, counts = np.unique(signatures, return_counts=True)
        return route_to_shards(
            build_records(POSTING_DTYPE, keys, counts), keys, self.shards, block
        )

    def choose_prefixes(
        self, block: int, texts: pa.Table, packets: pa.Table
    ) -> Columns:
        """Keep the shared keys among each text's rarest. A text with none has no near duplicate."""
        sets = build_shingle_sets(texts["text"], self.rules.shingle_words)
        keys = compute_signatures(sets, self.rules.coordinates)
        shared = unpack(packets, POSTING_DTYPE)[0]
        indices = find_indices(keys.ravel(), np.ascontiguousarray(shared["key"]))
        counts = np.append(shared["count"], 1)[indices].reshape(keys.shape)
        # Break ties in posting list length by coordinate so all texts use the same order.
        rarest = np.argsort(counts, axis=1, kind="stable")[:, : self.rules.prefix_size]
        is_shared = np.take_along_axis(counts, rarest, axis=1) > 1
        prefix = np.take_along_axis(keys, rarest, axis=1)[is_shared].view(np.int64)

        def serialize_candidates(arrays) -> pa.Array:
            values = [
                a.tobytes() if has_prefix else None
                for a, has_prefix in zip(arrays, is_shared.any(axis=1))
            ]
            return pa.array(values, pa.binary())

        return {
            "node": compute_digests(texts["text"]),
            "n_shingles": [len(shingles) for shingles in sets],
            "centrality": np.log(counts).sum(axis=1),
            "prefix": to_list_array(prefix, is_shared.sum(axis=1)),
            # 16 bits suffice to count collisions: a false positive only costs an extra comparison.
            "signature": serialize_candidates(keys.astype(np.uint16)),
            "shingles": serialize_candidates(sets),
        }


def measure_lists(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return postings with total counts per key, and a mask of keys shared by multiple texts."""
    _, key_ids = factorize(np.ascontiguousarray(postings["key"]))
    postings["count"] = np.bincount(key_ids, postings["count"])[key_ids]
    return postings, postings["count"] > 1


class _Lists:
    """A ragged array of integers, stored as flat values and offsets."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values = values
        self.sizes = sizes
        self._bounds = lengths_to_offsets(sizes)

    def one(self, index: int) -> np.ndarray:
        return self.values[self._bounds[index] : self._bounds[index + 1]]

    def many(self, indices: np.ndarray) -> np.ndarray:
        return self.values[concat_ranges(self._bounds[indices], self.sizes[indices])]

    def inverted(self) -> "_Lists":
        return _Lists(
            lengths_to_segment_ids(self.sizes)[np.argsort(self.values)],
            np.bincount(self.values),
        )


def find_tile_edges(
    members: pa.Table, threshold_pct: int, min_collisions: int
) -> pa.Table:
    """Return spanning forest edges between the ``component`` values of a tile's near duplicates.

    Each member finds candidates by merging the posting lists of its prefix. Long lists are
    skipped, and their collisions are counted by comparing signatures. Members of the same
    component are also skipped, so a near-duplicate group costs about one comparison per member.
    If a tile has two ``side`` values, only pairs from opposite sides are compared.
    """
    members = members.sort_by([("side", "ascending"), ("centrality", "descending")])
    components = members["component"].combine_chunks().dictionary_encode()
    initial_labels = components.indices.to_numpy()
    labels = initial_labels.copy()
    sides = np.asarray(members["side"])
    signatures = np.frombuffer(
        concat_text_bytes(members["signature"])[0], "u2"
    ).reshape(len(members), -1)
    keys, sizes = flatten_lists(members["prefix"])
    prefixes = _Lists(factorize(keys)[1], sizes)
    postings = prefixes.inverted()
    data, offsets = concat_text_bytes(members["shingles"])
    vocabulary, shingle_ids = factorize(np.frombuffer(data, np.uint64))
    sets = _Lists(shingle_ids, np.diff(offsets) // 8)
    in_member = np.zeros(len(vocabulary), bool)

    left_size = int(np.searchsorted(sides, sides[0], "right"))
    for member in range(left_size):
        is_eligible = labels != labels[member]
        is_eligible[: member + 1 if left_size == len(members) else left_size] = False
        if not is_eligible.any():
            continue
        prefix_overlap = np.bincount(
            postings.many(prefixes.one(member)), minlength=len(members)
        )
        candidates = np.flatnonzero(is_eligible & (prefix_overlap > 0))
        candidates = candidates[
            (signatures[candidates] == signatures[member]).sum(axis=1) >= min_collisions
        ]
        in_member[sets.one(member)] = True
        overlap = segment_sums(
            in_member[sets.many(candidates)], lengths_to_offsets(sets.sizes[candidates])
        )
        in_member[sets.one(member)] = False
        is_match = 100 * overlap >= threshold_pct * (
            sets.sizes[member] + sets.sizes[candidates] - overlap
        )
        should_merge = (
            np.bincount(labels[candidates[is_match]], minlength=len(members)) > 0
        )
        labels[should_merge[labels]] = labels[member]

    edges = distinct(
        (initial_labels.astype(np.int64) << 32 | labels)[initial_labels != labels]
    )
    endpoints = [
        components.dictionary.take(ids) for ids in (edges >> 32, edges & 0xFFFFFFFF)
    ]
    return pa.table(endpoints, ["source", "target"])
