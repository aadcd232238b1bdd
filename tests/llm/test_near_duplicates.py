import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    make_unique_words,
    generate_text,
)
from tests.support import assert_rows_equal
from threadflow.llm import near_duplicates
from threadflow.llm.minhash import MinHashRules, build_shingle_sets, compute_signatures
from threadflow.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    words = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[pos : pos + 5]) for pos in range(max(len(w) - 4, bool(w)))}
        for w in words
    ]
    components = [{i} for i in range(len(rows))]
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), component_id, row[0] == component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def replace_random_words(words: list[str], n_edits: int, rng: random.Random) -> str:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"e{rng.random()}" if pos in edit_positions else w
        for pos, w in enumerate(words)
    )


def test_minhash_jaccard_estimate_is_unbiased():
    texts = [
        " ".join(make_unique_words(str(n), 74)[word_slice])
        for n in range(300)
        for word_slice in (slice(64), slice(10, 74))
    ]
    signatures = compute_signatures(build_shingle_sets(pa.array(texts), 5), 128)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 5 / 7, abs=1)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 10 / 49), rel=0.15)
    assert (MinHashRules().least_collisions, MinHashRules().prefix_size) == (71, 58)


def test_handles_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    boundary_words = make_unique_words("t", 44)
    chain_words = make_unique_words("c", 300)
    rows = [
        *make_edge_case_rows(),
        (1, " ".join(boundary_words)),
        (2, " ".join(boundary_words[:34])),
        (3, " ".join(boundary_words[11:])),
        *(
            (100 - step, " ".join(chain_words[10 * step : 10 * step + 100]))
            for step in range(20)
        ),
        (200, "Two Words"),
        (201, "two\n words"),
        (202, "two words more"),
        (203, "TWO É"),
        (204, "two é"),
        (205, generate_text("long", 70_000) + " end"),
    ]
    expected = brute_force_near_duplicates(rows)
    assert {(2, 30, 1, False), (3, 29, 3, True), (100, 96, 81, False)} <= set(expected)
    docs = documents(spark, rows)
    assert_rows_equal(group_near_duplicates(docs), expected)
    deduplicated_rows = dict.fromkeys(
        row for row, expected_row in zip(rows, expected) if expected_row[3]
    )
    assert_rows_equal(drop_near_duplicates(docs), documents(spark, deduplicated_rows))


@pytest.mark.parametrize("with_original", [True, False])
def test_skewed_group_split_across_tiles_matches_brute_force(
    spark, many_tasks, with_original
):
    rng = random.Random(5)
    words = make_unique_words("w", 100)
    edit_counts = [0, 1, 2, 3, 3, 4] if with_original else [2, 2, 3]
    rows = [
        (
            rng.randrange(10**9),
            replace_random_words(words, rng.choice(edit_counts), rng),
        )
        for _ in range(300)
    ]
    expected = brute_force_near_duplicates(rows)
    assert 10 < sum(row[3] for row in expected) < 280
    actual = group_near_duplicates(
        documents(spark, rows), tile_shingles=30_000, block_bytes=30_000
    )
    assert_rows_equal(actual, expected)


def test_tile_row_count_is_linear_in_skewed_group_size(spark, monkeypatch):
    rng = random.Random(7)
    words = make_unique_words("w", 200)
    tile_row_counts = []
    rows = [
        (doc_id, replace_random_words(words, doc_id % 3, rng)) for doc_id in range(3000)
    ]
    original_join_tiles = near_duplicates._join_tiles

    def join_tiles_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_join_tiles(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_join_tiles", join_tiles_spy)
    actual = group_near_duplicates(documents(spark, rows), tile_shingles=100_000)
    assert_rows_equal(actual.groupBy("component_id").count(), [(0, 3000)])
    assert sum(tile_row_counts) < 2 * len(rows)


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
