import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpora import make_edge_case_rows, documents, generate_text
from tests.support import assert_rows_equal, collect_rows
from threadflow.llm.arrays import mix64, unique_hashes
from threadflow.llm.blocks import count_parallel_blocks, count_blocks
from threadflow.llm.suffix_tree import score_texts, train_suffix_tree
from threadflow.workspace import SHUFFLE_CLEANUP_CONF_KEY


def events(text: str | None, depth: int) -> list[tuple]:
    """Return (token, context) pairs, most recent context token first. None is the end token."""
    tokens = [None] * depth + (text or "").encode().lower().split() + [None]
    return [
        (tokens[i], tuple(tokens[i - depth : i][::-1]))
        for i in range(depth, len(tokens))
    ]


class ReferenceSuffixTree:
    """Naive reference implementation that stores full probability distributions in dictionaries."""

    def __init__(self, texts, depth=3, min_count=10, discount=0.75):
        self.depth, counts = depth, defaultdict(Counter)
        for token, context in (
            event for text in texts for event in events(text, depth)
        ):
            for length in range(depth + 1):
                counts[context[:length]][token] += 1
        self.seen = counts[()]
        total = self.seen.total() + len(self.seen) + 1
        self.chances = {
            (): {token: (self.seen[token] + 1) / total for token in [*self.seen, "?"]}
        }
        self.retained = {()}
        for context in sorted(counts, key=len)[1:]:
            context_count = counts[context].total()
            if context_count < min_count:
                continue
            parent_probs = self.chances[context[:-1]]
            discounted_probs = {
                token: (n - discount) / context_count
                for token, n in counts[context].items()
                if n > 1
            }
            backoff_weight = (1 - sum(discounted_probs.values())) / (
                1 - sum(map(parent_probs.get, discounted_probs))
            )
            probs = self.chances[context] = {
                t: discounted_probs.get(t, backoff_weight * p)
                for t, p in parent_probs.items()
            }
            if discounted_probs and context_count * sum(
                p * math.log(p / parent_probs[t]) for t, p in probs.items()
            ) >= len(discounted_probs):
                self.retained.update(context[: n + 1] for n in range(len(context)))

    def score(self, text: str | None) -> tuple:
        rows = []
        for token, context in events(text, self.depth):
            while context not in self.retained:
                context = context[:-1]
            vocab_token = token if token in self.seen else "?"
            log_probs = [
                math.log10(self.chances[state][vocab_token]) for state in ((), context)
            ]
            rows.append((1, token in self.seen, *log_probs, len(context)))
        *sums, total_depth = map(sum, zip(*rows))
        return *sums, total_depth / len(rows)


def generate_patterned_text(seed: int) -> str:
    """Interleave rarer words with phrases whose last word depends on up to three preceding words."""
    rng = random.Random(seed)
    phrases = ["a b c d", "E b c f", "g c h", "b b", "c"]
    return " ".join(
        f"{rng.choice(phrases)} w{int(rng.paretovariate(0.5))}" for _ in range(12)
    )


@pytest.mark.parametrize(
    ("depth", "block_bytes", "most_direct"),
    [(3, 1 << 20, 4096), (3, 3000, 4096), (3, 1 << 20, 2), (5, 1000, 4096)],
    ids=["few shards", "many shards", "grouped packets", "deep tree"],
)
def test_scores_match_reference_implementation(
    spark, many_tasks, monkeypatch, depth, block_bytes, most_direct
):
    monkeypatch.setattr("threadflow.llm.packets.MOST_DIRECT", most_direct)
    train_rows = [(n, generate_patterned_text(n)) for n in range(120)]
    train_rows += [train_rows[0], (None, None), (500, "")]
    docs_df = documents(spark, train_rows).repartition(7)
    model = train_suffix_tree(docs_df, max_depth=depth, block_bytes=block_bytes)
    reference = ReferenceSuffixTree([text for _, text in train_rows], depth)
    assert (b"c", b"b", b"a") in reference.retained and len(reference.retained) < len(
        reference.chances
    )
    assert model.nodes.count() + 1 == len(reference.chances)
    assert model.nodes.filter("retained").count() + 1 == len(reference.retained)
    assert model.train_tokens == reference.seen.total()

    rows = (
        train_rows
        + [(n, generate_patterned_text(n)) for n in range(200, 230)]
        + make_edge_case_rows()
    )
    actual = collect_rows(
        score_texts(documents(spark, rows), model, block_bytes=20_000)
    )
    expected = [(doc_id, *reference.score(text)) for doc_id, text in rows]
    actual, expected = (
        sorted(scores, key=lambda row: repr(row[:3])) for scores in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[0] == expected_row[0] and actual_row[1:] == pytest.approx(
            expected_row[1:], rel=1e-9
        )
    assert all(
        math.isclose(sum(probs.values()), 1) for probs in reference.chances.values()
    )


def test_retained_contexts_keep_growing_beyond_a_million_tokens(spark):
    retained_counts = []
    for size in (110, 220):
        texts = ["x " * 10_000] * size + [
            f"first{n} second{n}" for n in range(size)
        ] * 10
        model = train_suffix_tree(documents(spark, enumerate(texts)))
        assert model.train_tokens > size * 10_000
        # The first word uses the start-of-text context; the other tokens follow words seen ten times.
        pair_scores = score_texts(documents(spark, [(1, texts[-1])]), model).first()
        assert pair_scores.mean_depth == 1
        retained_counts.append(model.nodes.filter("retained").count())
    assert retained_counts[1] - retained_counts[0] == 2 * 110


def test_word_order_affects_score_but_not_base_score(spark):
    model = train_suffix_tree(
        documents(spark, [(n, generate_patterned_text(n)) for n in range(200)])
    )
    rows = [
        (1, generate_patterned_text(999)),
        (2, " ".join(sorted(generate_patterned_text(999).split()))),
    ]
    original, reordered = (
        score_texts(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert original.base_score == pytest.approx(reordered.base_score)
    assert original.score > original.base_score > reordered.score


def test_empty_tables(spark):
    model = train_suffix_tree(documents(spark, []))
    assert model.train_tokens == 0
    assert_rows_equal(
        score_texts(documents(spark, [(1, generate_text(1, 4))]), model),
        [(1, 5, 0, 0.0, 0.0, 0.0)],
    )
    assert score_texts(documents(spark, []), model).collect() == []


def test_training_and_scoring_clean_up_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).rglob("shuffle_*")
        }

    rows = [(n, generate_text(n, 4000)) for n in range(30)]
    existing_files = list_shuffle_files()
    docs_df = documents(spark, rows)
    scores_df = score_texts(docs_df, train_suffix_tree(docs_df))
    assert [row.n_tokens for row in scores_df.collect()] == [4001] * 30
    remaining_bytes = sum(
        file.stat().st_size for file in list_shuffle_files() - existing_files
    )
    assert remaining_bytes < sum(len(text) for _, text in rows) / 10
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY, None) is None


def test_batched_scoring_matches_unbatched_scoring(spark):
    rows = [(n, generate_patterned_text(n)) for n in range(60)] + [
        (0, generate_patterned_text(0)),
        (None, None),
    ]
    docs_df = documents(spark, rows)
    model = train_suffix_tree(docs_df, max_depth=2)
    unbatched, batched = (
        collect_rows(score_texts(docs_df, model, block_bytes).orderBy("doc_id"))
        for block_bytes in (1 << 20, 200)
    )
    assert len(unbatched) == len(rows)
    for actual_row, expected_row in zip(batched, unbatched, strict=True):
        assert actual_row[0] == expected_row[0] and actual_row[1:] == pytest.approx(
            expected_row[1:], rel=1e-12
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_packet_count_scales_with_input_size_not_task_count_squared(
    spark, monkeypatch, block_bytes
):
    docs_df = documents(spark, [(n, generate_patterned_text(n)) for n in range(200)])
    block_counts = {}
    for num_tasks in (1, 8, 200, 2000):
        monkeypatch.setattr(
            "threadflow.llm.blocks.task_count", lambda _, num_tasks=num_tasks: num_tasks
        )
        block_counts[num_tasks] = count_parallel_blocks(docs_df, block_bytes)
    min_blocks = count_blocks(docs_df, block_bytes)
    assert (block_counts[1], block_counts[8]) == (min_blocks, max(min_blocks, 8))
    assert min_blocks < block_counts[200] == block_counts[2000]
    assert block_counts[2000] ** 2 <= 128 * min_blocks


def test_many_repeated_ngrams_are_packed_into_few_rows_per_shard(spark):
    texts = [" ".join(f"w{n}" for n in range(700))] * 300 + ["w1 w0", "w5", None]
    model = train_suffix_tree(documents(spark, enumerate(texts)), max_depth=2)
    assert model.table.count() <= 13 * model.shards
    reference = ReferenceSuffixTree(texts, 2)
    eval_texts = texts[-4:]
    actual = collect_rows(
        score_texts(documents(spark, enumerate(eval_texts)), model).orderBy("doc_id")
    )
    for row, text in zip(actual, eval_texts, strict=True):
        assert row[1:] == pytest.approx(reference.score(text), rel=1e-9)


@pytest.mark.parametrize("size", [0, 1, 1024])
def test_unique_hashes_distinguishes_low_bit_differences(size):
    low_bit_hashes = np.random.default_rng(1).integers(0, 300, size, np.uint64)
    for hashes in (low_bit_hashes, mix64(low_bit_hashes)):
        expected = np.unique(hashes, return_index=True, return_inverse=True)
        assert all(map(np.array_equal, unique_hashes(hashes), expected))
