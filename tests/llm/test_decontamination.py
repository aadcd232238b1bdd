import itertools
import random
import re

import pytest

from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    make_unique_words,
    generate_text,
)
from tests.support import assert_rows_equal, create_df
from threadflow.llm.decontamination import (
    OverlapRules,
    drop_contaminated,
    find_contamination,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    text: str, items: list[tuple], rules: OverlapRules
) -> tuple[set, set]:
    """Return overlapping word positions and best-matching item IDs by checking every alignment."""
    words = re.findall(r"\w+", text.lower())
    best_matches = {}
    for item_id, item in items:
        item = re.findall(r"\w+", item.lower())
        width = min(len(item), rules.window)
        if width < rules.min_words:
            continue
        max_mismatches = rules.substitutions if width == rules.window else 1
        for start, offset in itertools.product(
            range(len(words) - width + 1), range(len(item) - width + 1)
        ):
            mismatches = sum(
                words[start + pos] != item[offset + pos] for pos in range(width)
            )
            if mismatches <= max_mismatches:
                best_matches[start, width] = min(
                    best_matches.get((start, width), (99, 0)), (mismatches, item_id)
                )
    covered = {start + pos for start, width in best_matches for pos in range(width)}
    return covered, {item_id for _, item_id in best_matches.values()}


@pytest.mark.parametrize(
    ("window", "substitutions"), [(13, 2), (13, 0), (8, 1), (20, 4)]
)
def test_masks_tolerate_all_allowed_substitutions(window, substitutions):
    masks = OverlapRules(window, substitutions).masks(window)
    for substituted in itertools.combinations(range(window), substitutions):
        assert any(set(mask).isdisjoint(substituted) for mask in masks)


@pytest.mark.parametrize("filter_bytes", [16, 1 << 20])
def test_overlaps_match_brute_force_regardless_of_filter_size(spark, filter_bytes):
    rng, rules = random.Random(3), OverlapRules()
    items = [
        (item_id, generate_text(f"item{item_id}", size))
        for item_id, size in enumerate([30, 22, 13, 10, 5])
    ]
    items.append((7, items[0][1].replace(" ", " other ", 1)))
    rows = []
    for doc_id in range(60):
        passages = []
        for _ in range(2):
            words = rng.choice(items)[1].split()[rng.choice([0, 0, 3]) :]
            mutated_words = [
                "zzz" if rng.random() < doc_id / 150 else word for word in words
            ]
            passages += [
                generate_text(doc_id, rng.randrange(4), "bb"),
                ", ".join(mutated_words).upper(),
            ]
        rows.append((doc_id, "\n".join(passages)))
    actual = find_contamination(
        documents(spark, rows),
        create_df(spark, items, ITEMS_SCHEMA),
        rules,
        filter_bytes,
    )
    actual = actual.collect()
    assert 20 < sum(row.contaminated for row in actual) < 55
    for row in actual:
        covered, item_ids = brute_force_contamination(rows[row.doc_id][1], items, rules)
        assert [pos for span in row.spans for pos in range(*span)] == sorted(covered)
        assert (row.contaminated, row.n_overlap_words) == (bool(covered), len(covered))
        assert row.item_ids == sorted(item_ids)


def test_short_items_match_with_at_most_one_substitution(spark):
    items = {size: make_unique_words(f"item{size}", size) for size in range(8, 13)}
    cases = [
        (
            " ".join(
                "zzz" if pos in substituted else word for pos, word in enumerate(words)
            ),
            n_substitutions < 2,
        )
        for size, words in items.items()
        for n_substitutions in range(3)
        for substituted in itertools.combinations(range(size), n_substitutions)
    ]
    docs = documents(spark, enumerate(text for text, _ in cases))
    benchmark = create_df(
        spark, [(size, " ".join(words)) for size, words in items.items()], ITEMS_SCHEMA
    )
    expected = list(enumerate(contaminated for _, contaminated in cases))
    assert_rows_equal(
        find_contamination(docs, benchmark).select("doc_id", "contaminated"), expected
    )
    clean_ids = [(doc_id,) for doc_id, contaminated in expected if not contaminated]
    assert_rows_equal(drop_contaminated(docs, benchmark).select("doc_id"), clean_ids)


def test_items_below_min_words_are_logged_and_match_when_it_is_lowered(spark, caplog):
    items = [
        (size, " ".join(make_unique_words(f"é{size}", size))) for size in (2, 7, 8)
    ]
    docs = documents(spark, items)
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    assert_rows_equal(drop_contaminated(docs, benchmark).select("doc_id"), [(2,), (7,)])
    assert drop_contaminated(docs, benchmark, OverlapRules(min_words=1)).isEmpty()
    assert caplog.text.count("benchmark items") == 1
    assert "2 benchmark items have under 8 words" in caplog.text


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    leaked_text = " ".join(make_unique_words("a", 20))
    null_id_text = " ".join(make_unique_words("b", 15))
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (2, leaked_text),
        (None, null_id_text),
        (3, None),
        (4, ""),
    ]
    contaminated_rows = [
        (1, generate_text(1, 80_000) + " " + leaked_text),
        (2, null_id_text),
        (None, leaked_text),
        (None, leaked_text),
    ]
    docs = documents(spark, make_edge_case_rows() + contaminated_rows)
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    assert_rows_equal(
        find_contamination(docs, benchmark).select(
            "doc_id", "n_overlap_words", "item_ids"
        ),
        [(doc_id, 0, []) for doc_id, _ in make_edge_case_rows()]
        + [(1, 20, [1]), (2, 15, []), (None, 20, [1]), (None, 20, [1])],
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark), documents(spark, make_edge_case_rows())
    )
    assert_rows_equal(drop_contaminated(docs, benchmark.limit(0)), docs)
    assert find_contamination(docs.limit(0), benchmark).collect() == []
