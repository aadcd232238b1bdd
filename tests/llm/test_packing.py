from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support import assert_rows_equal
from threadflow.llm.packing import pack_documents, pack_sizes
from threadflow.llm.tokens import Tokenizer

COST_BY_CAPACITY = {4: 6, 8: 10, 16: 21}


@pytest.fixture(scope="module")
def encoding():
    return Tokenizer().encoding()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def run_packing(sizes: list[int], costs: dict) -> list[tuple]:
    bin_ids, capacities = pack_sizes(np.array(sizes), costs)
    contents = [
        sorted(np.array(sizes)[bin_ids == n].tolist()) for n in range(len(capacities))
    ]
    return sorted(zip(capacities.tolist(), contents))


def test_packing_matches_hand_computed_examples():
    assert run_packing([7, 5, 4, 1], {10: 1}) == [(10, [1, 4, 5]), (10, [7])]
    assert run_packing([4, 4, 4], COST_BY_CAPACITY) == [(4, [4]), (8, [4, 4])]
    assert run_packing([13, 3, 6, 2, 1], COST_BY_CAPACITY) == [
        (4, [1]),
        (8, [2, 6]),
        (16, [3, 13]),
    ]
    assert run_packing([5, 5, 5], COST_BY_CAPACITY) == [(16, [5, 5, 5])]
    assert run_packing([3], {4: 9, 8: 5}) == [(8, [3])]


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=60))
def test_packs_all_items_in_smallest_fitting_bins_within_fixed_capacity_cost(sizes):
    bins = run_packing(sizes, COST_BY_CAPACITY)
    assert sorted(size for _, contents in bins for size in contents) == sorted(sizes)
    for capacity, contents in bins:
        assert capacity == min(
            length for length in COST_BY_CAPACITY if length >= sum(contents)
        )
    assert sum(COST_BY_CAPACITY[capacity] for capacity, _ in bins) <= COST_BY_CAPACITY[
        16
    ] * len(run_packing(sizes, {16: 1}))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab's1< >.\n\té文 　", max_size=40), max_size=5))
def test_batch_encoding_matches_per_text_encoding(tokenizer, encoding, texts):
    token_ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    actual = [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [[*encoding.encode_ordinary(text or ""), 50256] for text in texts]


def test_long_character_runs_round_trip(tokenizer, encoding):
    text = " " * 2_000_000 + "文" * 100_000
    assert encoding.decode(tokenizer.encode(pa.array([text]))[0][:-1].tolist()) == text


def test_packs_every_token_exactly_once(spark, tokenizer, encoding):
    rows = (
        [(n, generate_text(n, 5 + n * 7 % 90)) for n in range(400)]
        + make_edge_case_rows()
        + [(5, "hot")] * 900
    )
    costs = {64: 70, 128: 130, 256: 270}
    docs = documents(spark, rows)
    sequences = pack_documents(docs, tokenizer, costs, block_bytes=100_000)
    actual = Counter()
    expected = Counter()
    packed_rows = sequences.collect()
    for row in packed_rows:
        assert row.capacity == min(length for length in costs if length >= row.n_tokens)
        assert row.n_tokens == len(row.token_ids) == sum(row.piece_lengths)
        pieces = np.split(row.token_ids, np.cumsum(row.piece_lengths))
        actual.update(zip(row.doc_ids, row.piece_starts, map(tuple, pieces)))
    for doc_id, text in rows:
        token_ids = tokenizer.encode(pa.array([text], pa.string()))[0].tolist()
        assert encoding.decode(token_ids[:-1]) == (text or "")
        expected.update(
            (doc_id, pos, tuple(token_ids[pos : pos + 256]))
            for pos in range(0, len(token_ids), 256)
        )
    assert actual == expected
    assert len({row.sequence_id for row in packed_rows}) == len(packed_rows)
    assert (
        len({row.sequence_id >> 32 for row in packed_rows if row.doc_ids.count(5) > 1})
        > 3
    )
    assert sum(row.n_tokens for row in packed_rows) > 0.98 * sum(
        row.capacity for row in packed_rows
    )
    assert_rows_equal(
        pack_documents(docs.repartition(5), tokenizer, costs, 100_000), sequences
    )


def test_empty_table(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).collect() == []
