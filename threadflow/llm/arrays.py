"""Small numpy helpers for the kernels that run inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers: the golden ratio, and the two of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= SPLITMIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= SPLITMIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of segments of these lengths, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start and of each length, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    fresh = np.zeros(len(columns[0]), bool)
    fresh[:1] = True
    for column in columns:
        fresh[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(fresh)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in rising order."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, and the place of each value among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def unique_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct 64-bit hashes in rising order, the first place of each, and each hash's number.

    Sorting is several times faster than ``argsort``, so the places ride in the lowest bits.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    tagged = hashes & ~low
    tagged |= np.arange(len(hashes), dtype=np.uint64)
    tagged.sort()
    tagged &= low
    order = tagged.view(np.int64)
    ordered = hashes.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered = hashes.take(order)
    starts = find_run_starts(ordered)
    numbers = np.zeros(len(hashes), np.min_scalar_type(len(hashes)))
    numbers[starts[1:]] = 1
    numbers[order] = np.cumsum(numbers, dtype=numbers.dtype)
    return ordered.take(starts), order.take(starts), numbers.astype(np.int64)


def find_indices(
    values: np.ndarray | pa.Array, among: np.ndarray | pa.Array
) -> np.ndarray:
    """The place of each value in ``among``, or -1."""
    places = pc.index_in(pa.array(values), value_set=pa.array(among))
    return places.fill_null(-1).to_numpy().astype(np.int64)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the rows in each segment; zero for an empty one."""
    kind = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), kind)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], axis=0, dtype=kind)
    return sums


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans."""
    if not len(starts):
        return np.zeros(size, bool)
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that weigh at most ``limit``, or hold a single row."""
    bounds, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """An Arrow array of lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of Arrow lists end to end, and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists), np.int64
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
