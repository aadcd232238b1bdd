"""Pre-aggregate word co-occurrence counts within each partition, before the shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_RADIUS = 4
TERMS_PER_CHUNK = 500_000
# Terms contain no spaces, so contexts are one space-delimited string, half the size of an array.
COOCCURRENCE_SCHEMA = "word string, contexts string, counts array<int>"


def _count_cooccurrences(texts: pa.ListArray) -> pa.RecordBatch:
    terms = texts.flatten().dictionary_encode()
    text_ids = texts.value_parent_indices().to_numpy()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    vocabulary = terms.dictionary
    pairs = []
    for lag in range(1, CONTEXT_RADIUS + 1):
        is_valid_pair = (text_ids[:-lag] == text_ids[lag:]) & (
            term_ids[:-lag] != term_ids[lag:]
        )
        left = term_ids[:-lag][is_valid_pair]
        right = term_ids[lag:][is_valid_pair]
        pairs += [left << 32 | right, right << 32 | left]
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    offsets = np.append(starts, len(pairs)).astype(np.int32)
    contexts = pa.ListArray.from_arrays(
        offsets, vocabulary.take(pairs.astype(np.uint32))
    )
    return pa.record_batch(
        {
            "word": vocabulary.take(pairs[starts] >> 32),
            "contexts": pc.binary_join(contexts, " "),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def count_nearby(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per chunk of texts, with each word's ``contexts`` and their ``counts``."""
    chunk, chunk_size = [], 0
    for batch in batches:
        chunk.append(batch["terms"].drop_null().cast(pa.list_(pa.string())))
        chunk_size += len(chunk[-1].flatten()) + len(batch)
        if chunk_size >= TERMS_PER_CHUNK:
            yield _count_cooccurrences(pa.concat_arrays(chunk))
            chunk, chunk_size = [], 0
    if chunk_size:
        yield _count_cooccurrences(pa.concat_arrays(chunk))
