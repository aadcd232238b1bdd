"""Encode texts as token ids using a byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from threadflow.llm.arrays import (
    lengths_to_offsets,
    distinct,
    to_list_array,
    concat_ranges,
)
from threadflow.llm.words import Texts, concat_text_bytes, bytes_to_strings

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# GPT-2 pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Cap the piece size because the split regex overflows its stack on multi-megabyte runs.
MAX_PIECE_BYTES = 1 << 16
# No piece contains a space after a visible ASCII character, so this separator cannot occur in one.
_PIECE_SEPARATOR = "< >"


class Tokenizer:
    """A BPE tokenizer loaded from a tiktoken rank file. The end-of-text id is the highest rank + 1.

    The file is read on the driver and serialized with the tasks. It defaults to the multilingual
    vocabulary in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, ranks_path: str | None = None):
        if ranks_path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
        path = Path(ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        self._ranks = path.read_bytes()
        self.end_of_text = 1 + max(map(int, self._ranks.split()[1::2]))
        self._encoding = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_encoding": None}

    def encoding(self) -> tiktoken.Encoding:
        fields = self._ranks.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        special_tokens = {_PIECE_SEPARATOR: self.end_of_text}
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with an end token after each text, and text offsets.

        A token never spans a visible character and the space after it, so texts are split at
        those boundaries and each distinct piece is encoded only once.
        """
        self._encoding = self._encoding or self.encoding()
        data, text_bounds = concat_text_bytes(texts)
        piece_bounds = _find_piece_bounds(np.frombuffer(data, np.uint8), text_bounds)
        pieces = bytes_to_strings(data, piece_bounds).dictionary_encode()
        unique_pieces = to_list_array(
            pieces.dictionary.cast(pa.string()), [len(pieces.dictionary)]
        )
        joined = (
            pc.binary_join(unique_pieces, _PIECE_SEPARATOR)[0].as_py()
            + _PIECE_SEPARATOR
        )
        ids = self._encoding.encode_to_numpy(joined, allowed_special="all").view(
            np.int32
        )

        ends = np.flatnonzero(ids == self.end_of_text)
        lengths = np.diff(ends, prepend=-1) - 1
        piece_indices = pieces.indices.to_numpy()
        tokens = ids[
            concat_ranges((ends - lengths)[piece_indices], lengths[piece_indices])
        ]
        bounds = lengths_to_offsets(lengths[piece_indices])[
            np.searchsorted(piece_bounds, text_bounds)
        ]
        return np.insert(tokens, bounds[1:], self.end_of_text), bounds + np.arange(
            len(bounds)
        )


def _find_piece_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    is_space_after_visible = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    bounds = distinct(
        np.concatenate([np.flatnonzero(is_space_after_visible) + 1, text_bounds])
    )
    extra_split_counts = (np.diff(bounds) - 1) // MAX_PIECE_BYTES
    forced_bounds = np.repeat(
        bounds[:-1], extra_split_counts
    ) + MAX_PIECE_BYTES * concat_ranges(1, extra_split_counts)
    for _ in range(3):
        forced_bounds -= data[forced_bounds] & 0xC0 == 0x80
    return (
        distinct(np.concatenate([bounds, forced_bounds]))
        if len(forced_bounds)
        else bounds
    )
