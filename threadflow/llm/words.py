"""Vectorized tokenization and word hashing that operate directly on Arrow buffers."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadflow.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    split_by_weight,
)

# Texts are processed in slices of this many bytes, so a kernel's arrays fit in the CPU cache.
PART_BYTES = 1 << 20

Texts = pa.Array | pa.ChunkedArray

# Lookup tables that mark which bytes are word characters. Non-ASCII bytes always are.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
LETTERS = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def iter_text_slices(texts: Texts, target_bytes: int = PART_BYTES) -> Iterator[slice]:
    """Iterate over slices of about ``target_bytes`` each, without splitting any text."""
    return split_by_weight(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 1, target_bytes
    )


def concat_text_bytes(texts: Texts, suffix: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate texts, appending ``suffix`` to each, and return the bytes and text offsets.

    Nulls are treated as empty strings.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    dtype = pa.large_binary()
    texts = texts.cast(dtype).fill_null(b"")
    joined = pc.binary_join_element_wise(
        texts, pa.scalar(b"", dtype), pa.scalar(suffix, dtype)
    )
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(joined)))
    return joined.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def bytes_to_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from a ``data`` buffer and its ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Texts, word_bytes: bytes, lower: bool = False) -> "Words":
        """Tokenize texts into runs of ``word_bytes``. ``lower`` lowercases ASCII letters only."""
        data, text_offsets = concat_text_bytes(texts, b" ")
        # Pad the buffer so that an 8-byte load is safe from any position in a word.
        data = b" " + (data.lower() if lower else data) + b" " * 8
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = np.ascontiguousarray(edges[::2])
        offsets = np.searchsorted(starts, text_offsets + 1)
        return cls(
            np.frombuffer(data, np.uint8),
            in_word,
            starts,
            edges[1::2] - starts,
            offsets,
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the text index of each word."""
        return lengths_to_segment_ids(self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def strings(self) -> pa.Array:
        return bytes_to_strings(
            self.data[self.in_word], lengths_to_offsets(self.lengths)
        )

    def join(self, word_mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``word_mask`` with single spaces."""
        lengths = self.lengths[word_mask]
        offsets = lengths_to_offsets(word_mask)[self.bounds]
        lengths += 1
        lengths[offsets[1:][np.diff(offsets) > 0] - 1] -= 1
        normalized = np.where(self.in_word, self.data, np.uint8(ord(" ")))
        edges = np.column_stack(
            [self.starts[word_mask], self.starts[word_mask] + lengths]
        ).ravel()
        run_lengths = np.diff(edges, prepend=0, append=len(normalized))
        byte_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
        return bytes_to_strings(
            normalized[byte_mask], lengths_to_offsets(lengths)[offsets]
        )

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return each word's prefix of ``n_bytes`` (at most 8), packed into an integer."""
        return self._load(self.starts, np.minimum(self.lengths, n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.heads(8) + self.lengths.astype(np.uint64) * GOLDEN_GAMMA)
        long_idx = np.flatnonzero(self.lengths > 8)
        n_blocks = (self.lengths[long_idx] - 1) // 8
        idx = np.repeat(long_idx, n_blocks)
        offset = 8 * concat_ranges(1, n_blocks)
        blocks = self._load(
            self.starts[idx] + offset, np.minimum(self.lengths[idx] - offset, 8)
        )
        blocks = mix64(mix64(blocks) + offset.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(blocks, lengths_to_offsets(n_blocks)[:-1])
        )
        return hashes

    def _load(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[positions] & _LOW_BYTES[sizes]


def hash_windows(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Hash the words at the given offsets from each word. Windows can cross text boundaries."""
    window_hashes = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        window_hashes *= GOLDEN_GAMMA
        window_hashes[: max(len(hashes) - offset, 0)] += hashes[offset:]
    return window_hashes
