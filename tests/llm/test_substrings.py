import math
import random

import pytest

from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    make_unique_words,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan
from threadflow.llm.substrings import difference_cover, remove_repeated_passages


def brute_force_substring_dedup(rows: list[tuple], window: int = 13) -> list[tuple]:
    docs = [
        (i, math.inf if i is None else i, (text or "").encode().split())
        for i, text in rows
    ]
    min_rank_by_ngram, results = {}, []
    for _, rank, words in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[start : start + window]), rank)
    for doc_id, rank, words in docs:
        duplicate_starts = [
            s
            for s in range(len(words) - window + 1)
            if min_rank_by_ngram[tuple(words[s : s + window])] < rank
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        starts = sorted(
            pos for pos in removed_positions if pos - 1 not in removed_positions
        )
        ends = sorted(
            pos + 1 for pos in removed_positions if pos + 1 not in removed_positions
        )
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results.append(
            (doc_id, len(words), len(removed_positions), spans, deduped_text.decode())
        )
    return results


@pytest.mark.parametrize("period", range(1, 22))
def test_difference_cover_is_small_and_covers_every_shift(period):
    cover = set(difference_cover(period))
    assert len(cover) <= 1.5 * math.sqrt(period) + 1
    for shift in range(period):
        assert any((member + shift) % period in cover for member in cover)


def test_detects_single_duplicate_window_at_every_alignment(spark, many_tasks):
    rows = []
    for case in range(7 * 7 * 2):
        passage = make_unique_words(f"p{case}", 13 - case % 2)
        for copy, prefix_length in enumerate(divmod(case // 2, 7)):
            words = (
                make_unique_words(f"l{case}c{copy}", prefix_length)
                + passage
                + make_unique_words(f"t{case}c{copy}", case % 3)
            )
            rows.append((2 * case + copy, " ".join(words)))
    result_df = remove_repeated_passages(documents(spark, rows), block_bytes=2000)
    assert sum(row[2] for row in brute_force_substring_dedup(rows)) == 13 * 7 * 7
    assert_rows_equal(result_df, brute_force_substring_dedup(rows))
    assert get_physical_plan(result_df).count("ReusedExchange") == 2


@pytest.mark.parametrize(
    ("window", "period", "most_direct"),
    [(13, 7, 4096), (13, 7, 2), (13, 13, 4096), (9, 1, 4096)],
)
def test_repetitive_texts_match_brute_force(
    spark, monkeypatch, window, period, most_direct
):
    monkeypatch.setattr("threadflow.llm.packets.MOST_DIRECT", most_direct)
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "A"], [3, 1], k=rng.randrange(60)))
        for _ in range(300)
    ]
    rows = [(rng.randrange(200), text) for text in texts]
    result_df = remove_repeated_passages(
        documents(spark, rows), window, period, block_bytes=5000
    )
    assert_rows_equal(result_df, brute_force_substring_dedup(rows, window))


def test_handles_edge_case_rows_skewed_duplicates_and_empty_input(spark):
    skewed_rows = [(20_000 + i, generate_text("hot", 30)) for i in range(500)] + [
        (7, generate_text(7, 20))
    ] * 500
    tail = " ".join(generate_text("long", 70_000).split()[-60:])
    rows = [
        *make_edge_case_rows(),
        *skewed_rows,
        (1, tail),
        (2**63 - 2, generate_text("no id", 25)),
        (9100, "ka " * 20),
    ]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows)),
        brute_force_substring_dedup(rows),
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []
