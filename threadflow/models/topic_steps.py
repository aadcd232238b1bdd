"""Per-partition expectation-maximization (EM) steps for a topic model.

An entry is the count of one term in one document. A chunk of documents is a tuple of its entries
tiled by document, the same entries tiled by term, and its document-topic counts (one column per
topic). A tile groups sparse rows (documents or terms) with the same number of entries, so a step
takes a few matrix products per tile and never stores or scatters a value per entry and topic.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np

# The concentration parameter of both Dirichlet priors.
PRIOR = 1.1
DOCUMENTS_PER_DRAW = 100
ENTRIES_PER_CHUNK = 1 << 19
ENTRIES_PER_TILE = 1 << 12
TERMS_PER_SLICE = 8192


def _draw_uniform(state: int, size: int) -> tuple[np.ndarray, int]:
    """Return uniform samples and the new state of the 48-bit RNG MLlib initializes topics with."""
    powers = np.cumprod(np.full(2 * size, 0x5DEECE66D, np.uint64))
    states = (powers * state + 11 * (np.cumsum(powers) - powers + 1)) & (2**48 - 1)
    return ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2**53, int(states[-1])


def _build_tiles(row_ids: np.ndarray, col_ids: np.ndarray, counts: np.ndarray) -> tuple:
    """Return the tile shapes and the row ids, column ids and counts, concatenated in tile order."""
    sizes = np.bincount(row_ids)
    order = np.argsort(sizes[row_ids] << 32 | row_ids, kind="stable")
    nonempty, shapes = np.flatnonzero(sizes), []
    for size, n_rows in np.column_stack(np.unique_counts(sizes[nonempty])).tolist():
        max_rows = max(ENTRIES_PER_TILE // size, 1)
        shapes += [
            (min(max_rows, n_rows - offset), size)
            for offset in range(0, n_rows, max_rows)
        ]
    arrays = (
        nonempty[np.argsort(sizes[nonempty], kind="stable")],
        col_ids[order],
        counts[order],
    )
    return shapes, *(
        values.astype(np.min_scalar_type(values.max())) for values in arrays
    )


def _accumulate_topic_counts(
    tiles: tuple, own: np.ndarray, other: np.ndarray, sums: np.ndarray
) -> None:
    """Distribute each count across topics and accumulate the result into its row of ``sums``.

    Counts are split in proportion to the product of row (``own``) and column (``other``) weights.
    """
    shapes, row_ids, col_ids, counts = tiles
    weights = own.take(row_ids, axis=0)
    row = 0
    entry = 0
    for n_rows, size in shapes:
        entries = slice(entry, entry + n_rows * size)
        row_weights = weights[row : row + n_rows, None]
        col_weights = other.take(col_ids[entries].reshape(n_rows, size), axis=0)
        row_weights *= (
            counts[entries].reshape(n_rows, 1, size)
            / (row_weights @ col_weights.mT)
            @ col_weights
        )
        row, entry = row + n_rows, entries.stop
    sums[row_ids] += weights


def _iter_term_slices(topic_term_counts: np.ndarray) -> Iterator[tuple]:
    for offset in range(0, topic_term_counts.shape[1], TERMS_PER_SLICE):
        yield offset, topic_term_counts[:, offset : offset + TERMS_PER_SLICE]


def _build_chunk(batches: list[tuple]) -> tuple:
    lengths, terms, counts, doc_topic_counts = map(np.concatenate, zip(*batches))
    doc_ids = np.arange(len(lengths)).repeat(lengths)
    return (
        _build_tiles(doc_ids, terms, counts),
        _build_tiles(terms, doc_ids, counts),
        doc_topic_counts,
    )


def start(
    shape: tuple[int, int], seed: int, task: int, documents: Iterable
) -> Iterator[tuple]:
    """Randomly initialize topic assignments for a partition of (terms, counts) documents.

    Yields (None, chunk) for each document chunk, then (term offset, topic-term counts) for each
    slice of the vocabulary.
    """
    topic_term_counts = np.zeros(shape)
    rng_state = ((seed + task) ^ 0x5DEECE66D) % 2**48
    batches, n_entries = [], 0
    for batch in batched(documents, DOCUMENTS_PER_DRAW):
        lengths = np.array([len(terms) for terms, _ in batch])
        terms, counts = (
            np.fromiter(chain.from_iterable(field), np.int32) for field in zip(*batch)
        )
        samples, rng_state = _draw_uniform(rng_state, len(terms) * shape[0])
        assignments = np.ascontiguousarray(samples.reshape(len(terms), -1).T)
        assignments *= counts / assignments.sum(axis=0)
        for term_totals, topic_assignments in zip(topic_term_counts, assignments):
            np.add.at(term_totals, terms, topic_assignments)
        topic_doc_counts = np.add.reduceat(
            assignments, lengths.cumsum() - lengths, axis=1
        )
        batches.append((lengths, terms, counts, topic_doc_counts.T.copy()))
        n_entries += len(terms)
        if n_entries >= ENTRIES_PER_CHUNK:
            yield None, _build_chunk(batches)
            batches, n_entries = [], 0
    if batches:
        yield None, _build_chunk(batches)
    yield from _iter_term_slices(topic_term_counts)


def step(shared_sums, earlier: Iterable[tuple]) -> Iterator[tuple]:
    """Run one EM iteration on a partition's previous state (``earlier``).

    ``shared_sums`` is a broadcast of the previous topic-term counts, summed over all partitions.
    """
    topics = np.add(shared_sums.value.T, PRIOR - 1, order="C")
    topics /= topics.sum(axis=0)
    term_topic_counts = np.zeros(topics.shape)
    for term_offset, chunk in earlier:
        if term_offset is None:
            doc_tiles, term_tiles, doc_topic_counts = chunk
            mixtures = doc_topic_counts + (PRIOR - 1)
            doc_topic_counts = np.zeros(doc_topic_counts.shape)
            _accumulate_topic_counts(doc_tiles, mixtures, topics, doc_topic_counts)
            _accumulate_topic_counts(term_tiles, topics, mixtures, term_topic_counts)
            yield None, (doc_tiles, term_tiles, doc_topic_counts)
    yield from _iter_term_slices(term_topic_counts.T)
