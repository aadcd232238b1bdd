"""Look up the n-grams of a corpus one depth at a time.

A context is the sequence of tokens before a token, and an n-gram is a token plus its context of a
given depth. Text blocks send n-gram lookup requests to shards, and extend an n-gram only where the
responses show that a longer one could matter. N-grams are hash-partitioned on all their tokens,
so no task holds every n-gram, or every n-gram that follows a frequent word.

Texts are tokenized once. Each depth's results are stored alongside the block's tokens, so no
depth depends on the shuffles of an earlier one.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import shiftright, shiftrightunsigned

from threadflow.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, unique_hashes
from threadflow.llm.blocks import Blocks
from threadflow.llm.columns import Columns
from threadflow.llm.packets import pack
from threadflow.llm.words import NON_SPACE, Words, iter_text_slices
from threadflow.workspace import stage

# Sentinel token that ends every text and pads the context before its first word.
END_TOKEN = np.uint64(1)
# A lookup request that contains only a key.
KEY_DTYPE = np.dtype([("key", "u8")])
# Each row holds one named, compressed array for one block.
ARRAYS_SCHEMA = "block int, name string, kind string, size long, data binary"
# Keys are computed for this many tokens at a time, so that the arrays stay in the CPU cache.
TOKENS_PER_PART = 1 << 15


def compute_ngram_keys(history: list[np.ndarray], size: int) -> np.ndarray:
    """Hash n-grams or contexts from their tokens, most recent first. An empty context has key 0.

    An n-gram has the same key as the context that it forms for the next token.
    """
    keys = np.zeros(size, np.uint64)
    for tokens in history:
        keys *= GOLDEN_GAMMA
        keys += tokens
    return keys


def get_start_context_keys(max_depth: int) -> list[int]:
    """Return the start-of-text context keys as signed 64-bit integers, as stored in Spark."""
    return [
        compute_ngram_keys([END_TOKEN] * depth, 1).view(np.int64).item()
        for depth in range(1, max_depth + 1)
    ]


def pack_by_key_range(records: np.ndarray, block: int, num_shards: int) -> pa.Table:
    """Range-partition records into packets, so requests sorted by ``key`` get sorted responses."""
    return pack(
        records,
        block,
        ((records["key"] >> 33) * num_shards >> 31).astype(np.int32),
        num_shards,
    )


def group_by_shard(rows: DataFrame, num_shards: int) -> GroupedData:
    """Group rows by the ``shard`` that owns their ``key``."""
    shard = shiftright(shiftrightunsigned("key", 33) * num_shards, 31).cast("int")
    return rows.toDF(*rows.columns).withColumn("shard", shard).groupBy("shard")


def store(block: int, arrays: Mapping[str, np.ndarray]) -> Columns:
    """Serialize and compress each array into an ``ARRAYS_SCHEMA`` row."""
    byte_planes = (
        values.view(np.uint8).reshape(-1, values.itemsize).T
        for values in arrays.values()
    )
    return {
        "block": [block] * len(arrays),
        "name": list(arrays),
        "kind": [values.dtype.str for values in arrays.values()],
        "size": [values.nbytes for values in arrays.values()],
        "data": [
            pa.Codec("zstd", 1).compress(planes.ravel(), asbytes=True)
            for planes in byte_planes
        ],
    }


def load(arrays: pa.Table, name: str) -> np.ndarray:
    """Deserialize a block's arrays with this name and sum them element-wise across depths."""

    def deserialize(row: dict) -> np.ndarray:
        dtype = np.dtype(row["kind"])
        data = pa.Codec("zstd").decompress(row["data"], row["size"])
        byte_planes = np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1)
        return np.stack(byte_planes, axis=1).ravel().view(dtype)

    return reduce(
        np.add,
        map(deserialize, arrays.filter(pc.equal(arrays["name"], name)).to_pylist()),
    )


def _encode_block(block: int, rows: pa.Table) -> Columns:
    hashes, lengths = [], []
    for part in iter_text_slices(rows["text"]):
        words = Words.split(rows["text"][part], NON_SPACE, lower=True)
        hashes.append(np.insert(words.hashes(), words.bounds[1:], END_TOKEN))
        lengths.append(words.counts + 1)
    vocab, _, token_ids = unique_hashes(np.concatenate(hashes))
    # Assign small ids to frequent words for better compression.
    order = np.argsort(
        ~np.minimum(np.bincount(token_ids), 255).astype(np.uint8), kind="stable"
    )
    ranks = np.empty(len(vocab), np.uint32)
    ranks[order] = np.arange(len(vocab))
    arrays = {
        "words": vocab[order],
        "numbers": ranks[token_ids],
        "lengths": np.concatenate(lengths),
    }
    arrays["copies"] = rows["copies"].to_numpy()
    if "doc_id" in rows.column_names:
        arrays["doc_id"] = rows["doc_id"].fill_null(0).to_numpy()
        arrays["no_id"] = rows["doc_id"].is_null().to_numpy()
    return store(block, arrays)


class BlockTokens:
    """The words and end tokens of a block; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, arrays: pa.Table):
        self.arrays = arrays
        self.words = load(arrays, "words")
        self.bounds = lengths_to_offsets(load(arrays, "lengths"))

    @cached_property
    def numbers(self) -> np.ndarray:
        """Each token's index into ``words``, the block's vocabulary of word hashes."""
        return load(self.arrays, "numbers").astype(np.intp)

    def history(self, positions: np.ndarray, depth: int) -> list[np.ndarray]:
        """Return the tokens at ``positions``, followed by those at lags 1 to ``depth``."""
        lagged = []
        for lag in range(depth + 1):
            lagged.append(
                self.words.take(self.numbers.take(positions - lag, mode="wrap"))
            )
            if lag > 1:
                lagged[-1][lagged[-2] == END_TOKEN] = END_TOKEN
        return lagged

    def keys(self, positions: np.ndarray, depth: int) -> np.ndarray:
        """Return the keys of the n-grams of this depth that end at ``positions``."""
        parts = np.array_split(positions, len(positions) // TOKENS_PER_PART + 1)
        return np.concatenate(
            [compute_ngram_keys(self.history(part, depth), len(part)) for part in parts]
        )

    def each(self, values: np.ndarray, depth: int) -> np.ndarray:
        """Return one value per token, expanding vocabulary-indexed values at depth 0."""
        return values if depth else values.take(self.numbers)

    def noted(self, name: str, depth: int) -> np.ndarray:
        """Load the value stored under ``name`` for each token's n-gram at this depth."""
        return self.each(load(self.arrays, f"{name} {depth}"), depth)

    def shifted(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        """Lag values by one token, using ``fill_value`` at the start of each text."""
        lagged = np.roll(values, 1)
        lagged[self.bounds[:-1]] = fill_value
        return lagged


@dataclass(frozen=True)
class BlockNgrams:
    """The n-grams a block looks up at one depth; the one at ``places[i]`` has key ``keys[i]``.

    ``places`` indexes into ``size`` tokens, or into the vocabulary at depth 0. Requests and
    responses have one record per distinct key, in ascending key order.
    """

    depth: int
    size: int
    places: np.ndarray
    keys: np.ndarray

    @cached_property
    def _numbered(self) -> tuple[np.ndarray, np.ndarray]:
        return unique_hashes(self.keys)[1:]

    def mark_once(self, key_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the first occurrence of each key selected by ``key_mask``."""
        (first_indices, _), mask = self._numbered, np.zeros(self.size, bool)
        mask[self.places.take(first_indices.compress(key_mask))] = True
        return mask

    def spread(self, responses: np.ndarray) -> np.ndarray:
        """Scatter per-key responses to their positions, leaving zero at all other positions."""
        (_, inverse), values = self._numbered, np.zeros(self.size, responses.dtype)
        values[self.places] = responses.take(inverse)
        return values


@dataclass(frozen=True)
class NgramTraversal:
    """Looks up all unigrams, then the longer n-grams selected by ``wanted``.

    ``ask`` builds one request per ``key``, and ``hear`` decodes the responses into arrays to store.
    """

    shards: int
    wanted: Callable[[BlockTokens, int], np.ndarray]
    ask: Callable[[BlockTokens, BlockNgrams], np.ndarray]
    hear: Callable[[BlockTokens, BlockNgrams, pa.Table], Mapping[str, np.ndarray]]

    def run(
        self, text_blocks: Blocks, max_depth: int, handle_requests: Callable
    ) -> DataFrame:
        """Run the traversal and return the blocks as staged ``ARRAYS_SCHEMA`` rows.

        ``handle_requests(packets, depth)`` performs the shard-side lookup.
        """
        arrays = stage(text_blocks.apply(_encode_block, ARRAYS_SCHEMA))
        for depth in range(max_depth + 1):
            blocks = Blocks(arrays.repartition("block"), text_blocks.count)
            responses = handle_requests(blocks.apply(partial(self._ask, depth)), depth)
            arrays = arrays.union(
                stage(
                    blocks.apply(partial(self._hear, depth), ARRAYS_SCHEMA, responses)
                )
            )
        return arrays

    def _grams(self, tokens: BlockTokens, depth: int) -> BlockNgrams:
        if depth:
            size = len(tokens.numbers)
            positions = np.flatnonzero(self.wanted(tokens, depth))
            keys = tokens.keys(positions, depth)
        else:
            size = len(tokens.words)
            positions = np.arange(size)
            keys = compute_ngram_keys([tokens.words], size)
        return BlockNgrams(depth, size, positions, keys)

    def _ask(self, depth: int, block: int, arrays: pa.Table) -> pa.Table:
        tokens = BlockTokens(arrays)
        return pack_by_key_range(
            self.ask(tokens, self._grams(tokens, depth)), block, self.shards
        )

    def _hear(
        self, depth: int, block: int, arrays: pa.Table, packets: pa.Table
    ) -> Columns:
        tokens = BlockTokens(arrays)
        return store(block, self.hear(tokens, self._grams(tokens, depth), packets))
