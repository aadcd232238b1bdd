"""Find benchmark passages in training texts using spaced seeds, tolerating word substitutions.

A seed hashes a window of words through a fixed mask that ignores some positions. The masks are
chosen so that any allowed set of substitutions is ignored by one of them, so no overlap is missed.
Documents and benchmark items are joined on seed, and each hit is verified word by word. A
size-limited Bloom filter discards most non-matching windows before the shuffle.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    lit,
    regexp_count,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from threadflow.llm.arrays import to_list_array, find_run_starts
from threadflow.llm.columns import (
    arrow_schema,
    to_arrow_table,
    digest,
    compute_digests,
    select_id_and_text,
    sanitize_utf8,
)
from threadflow.llm.words import ALPHANUMERIC, Words, hash_windows, iter_text_slices
from threadflow.operators.joins import skew_join
from threadflow.workspace import stage

log = logging.getLogger(__name__)

WINDOW_SCHEMA = "start long, words array<long>, seeds array<long>"

FILTER_BYTES = 32 << 20
FILTER_WORDS_PER_SEED = 4
# A seed's high bits select a 64-bit filter word; six-bit fields at these offsets select its bits.
BIT_FIELDS = (8, 14, 20, 26)


@dataclass(frozen=True)
class OverlapRules:
    """Defines an overlap as ``window`` words that match an item with at most ``substitutions``.

    Shorter items must match in full, with proportionally fewer substitutions: by default one for 8
    to 12 words. Items under ``min_words`` are too short to indicate contamination, so they are
    skipped and counted in a warning. Words are alphanumeric runs, compared case-insensitively.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if not 0 <= self.substitutions <= self.window - 2 or self.min_words < 1:
            raise ValueError(
                "a window needs two words more than it may have substitutions"
            )

    @property
    def widths(self) -> range:
        """The valid overlap widths, in words."""
        return range(min(self.min_words, self.window), self.window + 1)

    def allowed(self, width: int) -> int:
        """Return the maximum number of substitutions for an overlap of this width."""
        return max(min(self.substitutions * width // self.window, width - 2), 0)

    def masks(self, width: int) -> list[list[int]]:
        """Return the window positions hashed by each seed.

        Positions are assigned round-robin to ``allowed(width) + 2`` groups, so at least two groups
        contain no substitutions. There is one mask per pair of groups.
        """
        num_groups = 2 + self.allowed(width)
        return [
            [position for position in range(width) if position % num_groups in pair]
            for pair in combinations(range(num_groups), 2)
        ]


@dataclass(frozen=True)
class _SeedFilter:
    """A blocked Bloom filter of the benchmark's seeds, and the widths of their windows."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, seeds: DataFrame, max_bytes: int) -> "_SeedFilter":
        count, widths = seeds.agg(F.count("*"), collect_set(size("words"))).first()
        address_bits = max(
            min(FILTER_WORDS_PER_SEED * count, max_bytes // 16), 1
        ).bit_length()
        mask = " | ".join(
            f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in BIT_FIELDS
        )
        address = shiftrightunsigned("seed", 64 - address_bits).alias("address")
        filter_words = (
            seeds.groupBy(address).agg(expr(f"bit_or({mask}) AS bits")).toArrow()
        )
        bits = np.zeros(1 << address_bits, np.int64)
        bits[np.asarray(filter_words["address"])] = filter_words["bits"]
        return cls(bits.view(np.uint64), sorted(widths))

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the benchmark."""
        filter_words = self.bits.take(
            (seeds >> np.uint64(65 - len(self.bits).bit_length())).view("i8")
        )
        indices = np.flatnonzero(filter_words)
        for shift in BIT_FIELDS:
            bit = seeds[indices] >> np.uint64(shift) & np.uint64(63)
            indices = indices[filter_words[indices] >> bit & np.uint64(1) > 0]
        return indices


def _iter_seeded_windows(
    texts: pa.Array, rules: OverlapRules, seed_filter: _SeedFilter | None
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield the text indices and columns of the windows of each width.

    Without a filter, texts are treated as benchmark items and all their windows and seeds are kept.
    """
    words = Words.split(pc.utf8_lower(texts), ALPHANUMERIC)
    hashes = words.hashes()
    text_indices = words.owners()
    for width in seed_filter.widths if seed_filter else rules.widths:
        starts = words.window_starts(width)
        if not seed_filter and width < rules.window:
            starts = starts[words.counts[text_indices[starts]] == width]
        candidates = []
        for mask_index, mask in enumerate(rules.masks(width)):
            seeds = hash_windows(hashes, mask)[starts] + np.uint64(
                width << 16 | mask_index
            )
            hits = seed_filter.passing(seeds) if seed_filter else slice(None)
            candidates.append((starts[hits], seeds[hits]))
        starts, seeds = map(np.concatenate, zip(*candidates))
        order = np.argsort(starts, kind="stable")
        run_starts = find_run_starts(starts[order])
        starts = starts[order][run_starts]
        window_words = hashes[starts[:, None] + np.arange(width)].view(np.int64)
        columns = {
            "start": starts - words.bounds[text_indices[starts]],
            "words": to_list_array(window_words.ravel(), np.full(len(starts), width)),
            "seeds": to_list_array(
                seeds[order].view(np.int64), np.diff(run_starts, append=len(order))
            ),
        }
        yield text_indices[starts], columns


def _warn_short_items(benchmark: DataFrame, rules: OverlapRules) -> None:
    word_count = regexp_count(sanitize_utf8(col("text")), lit(r"[\p{Alnum}\P{ASCII}]+"))
    min_width = rules.widths[0]
    if num_short_items := benchmark.filter(
        word_count.between(1, min_width - 1)
    ).count():
        log.warning(
            "%d benchmark items have under %d words and are not searched; see min_words",
            num_short_items,
            min_width,
        )


def _build_benchmark_seeds(benchmark: DataFrame, rules: OverlapRules) -> DataFrame:
    """Return a row per distinct window and ``seed``, with its ``words`` and lowest ``item_id``."""
    ddl = f"item_id long, {WINDOW_SCHEMA}"
    schema = arrow_schema(ddl)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items in (
            batch[part] for batch in batches for part in iter_text_slices(batch["text"])
        ):
            for item_indices, columns in _iter_seeded_windows(
                items["text"], rules, None
            ):
                columns["item_id"] = items["item_id"].take(item_indices)
                yield from to_arrow_table(columns, schema).to_batches()

    return stage(
        benchmark.select(
            col("item_id").cast("long"), sanitize_utf8(col("text")).alias("text")
        )
        .mapInArrow(extract_windows, ddl)
        .groupBy("words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .select(explode("seeds").alias("seed"), "words", "item_id")
    )


def _find_candidate_windows(
    docs: DataFrame, rules: OverlapRules, seed_filter: _SeedFilter
) -> DataFrame:
    """Return the windows with a seed that passes the filter, keyed by their text's ``digest``."""
    ddl = f"digest binary, {WINDOW_SCHEMA}"
    schema = arrow_schema(ddl)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].unique()
            for part in iter_text_slices(texts):
                for text_indices, columns in _iter_seeded_windows(
                    texts[part], rules, seed_filter
                ):
                    unique_indices, inverse = np.unique(
                        text_indices, return_inverse=True
                    )
                    columns["digest"] = compute_digests(
                        texts[part].take(unique_indices)
                    ).take(inverse)
                    yield from to_arrow_table(columns, schema).to_batches()

    return stage(
        docs.select(sanitize_utf8(col("text")).alias("text")).mapInArrow(
            scan_batches, ddl
        )
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules, filter_bytes: int
) -> DataFrame:
    """Return the ``digest``, ``start``, ``end`` and ``best`` item of each verified window."""
    _warn_short_items(benchmark, rules)
    seeds = _build_benchmark_seeds(benchmark, rules)
    candidates = _find_candidate_windows(
        docs, rules, _SeedFilter.of(seeds, filter_bytes)
    )
    substitutions_sql = "size(filter(zip_with(words, item_words, (a, b) -> a != b), differs -> differs))"
    max_substitutions = lit([rules.allowed(width) for width in range(rules.window + 1)])
    # Deduplicate so that a passage shared by many documents is joined and verified only once.
    verified = (
        candidates.select("words", "seeds")
        .distinct()
        .select("words", explode("seeds").alias("seed"))
        .join(seeds.withColumnRenamed("words", "item_words"), "seed")
        .withColumn("substitutions", expr(substitutions_sql))
        .filter("size(words) = size(item_words)")
        .filter(col("substitutions") <= get(max_substitutions, size("words")))
        .groupBy("words")
        .agg(F.min(struct("substitutions", "item_id")).alias("best"))
    )
    windows = skew_join(candidates.drop("seeds"), verified, ["words"])
    return windows.selectExpr(
        "digest", "start", "start + size(words) AS end", "best"
    ).distinct()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: OverlapRules = OverlapRules(),
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return the ``doc_id``, ``contaminated`` flag and benchmark overlaps of each document.

    ``benchmark`` needs ``item_id`` and ``text`` columns. ``spans`` holds the merged word ranges of
    the matching windows, and ``n_overlap_words`` their total length. ``item_ids`` holds the closest
    item for each window, with ties broken by lowest id. An undersized Bloom filter lets more
    windows into the join, but does not change the result.

    Null and empty texts on either side never match. An item with a null id still flags a document
    but is not listed, and duplicate items count once. Each row of ``docs`` produces one output
    row, even if its id is null or duplicated. An empty benchmark flags no rows.
    """
    span_starts_sql = (
        "filter(windows, (w, i) -> i = 0 OR w.start > get(windows, i - 1).end)"
    )
    span_ends_sql = "filter(windows, (w, i) -> i = size(windows) - 1 OR get(windows, i + 1).start > w.end)"
    running_max_end_sql = "max(end) OVER (PARTITION BY digest ORDER BY start)"
    overlaps = (
        _find_overlaps(docs, benchmark, rules, filter_bytes)
        .withColumn("end", expr(running_max_end_sql))
        .groupBy("digest")
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("windows"),
            sort_array(collect_set("best.item_id")).alias("item_ids"),
        )
        .selectExpr(
            "digest",
            "item_ids",
            f"zip_with({span_starts_sql}, {span_ends_sql}, (a, b) -> struct(a.start AS start, b.end AS end)) spans",
        )
    )
    doc_digests = select_id_and_text(docs).select(
        "doc_id", digest(sanitize_utf8(col("text"))).alias("digest")
    )
    return skew_join(doc_digests, overlaps, ["digest"], "left").selectExpr(
        "doc_id",
        "spans IS NOT NULL AS contaminated",
        "coalesce(aggregate(spans, 0L, (total, s) -> total + s.end - s.start), 0) n_overlap_words",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    contaminated = stage(
        _find_overlaps(docs, benchmark, rules, FILTER_BYTES).select("digest").distinct()
    )
    return docs.join(
        contaminated,
        digest(sanitize_utf8(docs.text)) == contaminated.digest,
        "left_anti",
    )
