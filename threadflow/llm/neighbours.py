"""Search nearest neighbours in inverted lists that are scanned a few dimensions at a time.

Vectors are rotated, assigned to lists and stored in cells of bounded size, dimension by
dimension. A search first scans each query's nearest lists, which gives it a radius. In the other
probed lists, hypothesis tests abandon most vectors after a few column blocks, and the survivors
are measured exactly on the original vectors. Queries meet cells in batches, by a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    from_json,
    lit,
    pmod,
    struct,
    xxhash64,
)

from threadflow.llm.arrays import to_list_array, find_run_starts
from threadflow.llm.columns import arrow_schema, to_arrow_table
from threadflow.llm.dimension_scan import (
    Quantizer,
    top_k_per_query,
    exact_distances,
    to_matrix,
    row_slices,
    prune_candidate_pairs,
)
from threadflow.operators.ranking import top_n_per_group
from threadflow.workspace import stage

CELL_SCHEMA = (
    "list int, part int, ids array<long>, vectors binary, blocks array<binary>"
)
PROBE_SCHEMA = (
    "list int, part int, query_ids array<long>, radii array<double>, queries binary"
)
SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"

CELL_VALUES = 1 << 17
BLOCK_DIMENSIONS = 16
SAMPLE_PER_LIST = 16
RECALL_TRIALS = 500


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows with an id and a finite vector that is not zero."""
    finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return rows.select(col("vec_id").cast("long"), "embedding").filter(
        f"vec_id IS NOT NULL AND {finite} AND exists(embedding, x -> x != 0)"
    )


@dataclass(frozen=True)
class IndexLayout:
    """What every task knows of an index: its quantizer, and the size and parts of each list."""

    quantizer: Quantizer
    sizes: np.ndarray
    parts: np.ndarray
    precision: str

    @property
    def dimensions(self) -> int:
        return len(self.quantizer.centre)

    def store(self, vectors: np.ndarray) -> bytes:
        return vectors.astype(self.precision).tobytes()

    def load(self, data: pa.Scalar) -> np.ndarray:
        values = np.frombuffer(data.as_py(), self.precision)
        return values.astype(float).reshape(-1, self.dimensions)


@dataclass(frozen=True)
class VectorIndex:
    """The ``cells`` of all lists, and how many lists a query ``probes`` by default."""

    layout: IndexLayout
    cells: DataFrame
    probes: int


def _sample_vectors(
    vectors: DataFrame, count: int, size: int, dimensions: int
) -> np.ndarray:
    """Up to ``size`` distinct vectors, drawn by hash."""
    lucky = xxhash64("vec_id", "embedding") / 2.0**64 + 0.5 <= (2 * size + 32) / count
    drawn = vectors.filter(lucky).select("embedding").distinct()
    found = drawn.orderBy(xxhash64("embedding")).limit(size).toArrow()
    found = (
        found
        if len(found)
        else vectors.agg(F.min("embedding").alias("embedding")).toArrow()
    )
    return to_matrix(found["embedding"], dimensions)


def _build_cells(listed: DataFrame, layout: IndexLayout, cell_rows: int) -> DataFrame:
    schema = arrow_schema(CELL_SCHEMA)

    def store(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            b[at : at + cell_rows]
            for b in batches
            for at in range(0, len(b), cell_rows)
        ):
            vectors = to_matrix(rows["embedding"], layout.dimensions)
            columns = layout.quantizer.rotate(vectors).T
            blocks = np.split(
                columns, range(BLOCK_DIMENSIONS, len(columns), BLOCK_DIMENSIONS)
            )
            cell = {
                "list": [key[0].as_py()],
                "part": [key[1].as_py()],
                "ids": to_list_array(rows["vec_id"], [len(rows)]),
                "vectors": [layout.store(vectors)],
                "blocks": [[block.tobytes() for block in blocks]],
            }
            yield from to_arrow_table(cell, schema).to_batches()

    parts = from_json(lit(str(layout.parts.tolist())), "array<long>")[col("list")]
    dealt = listed.withColumn("part", pmod(xxhash64("vec_id", "embedding"), parts))
    return stage(dealt.groupBy("list", "part").applyInArrow(store, CELL_SCHEMA))


def build_index(
    vectors: DataFrame,
    recall: float = 0.98,
    neighbours: int = 10,
    max_sample_values: int = 1 << 22,
    cell_values: int = CELL_VALUES,
) -> VectorIndex:
    """Index every usable row of ``vec_id`` and ``embedding``.

    The lists are fitted to a sample of at most ``max_sample_values`` numbers. The sample also
    shows how many lists hold a share ``recall`` of a point's nearest ``neighbours``, and that
    many are probed. A large list is split into parts, so a hot vector makes no large task.

    Rows take no part if their id is null, or their vector is null, zero, has a null or non-finite
    component, or has not the most common length (the longer one in a tie).
    """
    vectors = filter_valid_vectors(vectors)
    lengths = vectors.groupBy(F.size("embedding").alias("dimensions")).count()
    count, dimensions = lengths.agg(F.max(struct("count", "dimensions"))).first()[
        0
    ] or (0, 1)
    vectors = vectors.filter(F.size("embedding") == dimensions)
    size = max(max_sample_values // dimensions, 1)
    sample = (
        _sample_vectors(vectors, count, size, dimensions) if count else np.zeros((1, 1))
    )
    lists = max(min(math.isqrt(count), len(sample) // SAMPLE_PER_LIST), 1)
    quantizer = Quantizer.fit(sample, lists)

    @arrow_udf("int")
    def list_of(embeddings: pa.Array) -> pa.Array:
        points = quantizer.rotate(to_matrix(embeddings, dimensions))
        return pa.array(quantizer.assign(points), pa.int32())

    listed = stage(vectors.withColumn("list", list_of("embedding")))
    sizes = np.zeros(len(quantizer.centroids), np.int64)
    for number, rows in listed.groupBy("list").count().collect():
        sizes[number] = rows
    cell_rows = max(cell_values // dimensions, 1)
    precision = "f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "f8"
    layout = IndexLayout(quantizer, sizes, -(-sizes // cell_rows), precision)
    probes = quantizer.probes_for(sample, neighbours, recall, RECALL_TRIALS)
    return VectorIndex(layout, _build_cells(listed, layout, 2 * cell_rows), probes)


@dataclass(frozen=True)
class _CellScanner:
    layout: IndexLayout
    neighbours: int
    probes: int
    confidence: float
    first_pass: bool = True

    def run(self, queries: DataFrame, cells: DataFrame) -> DataFrame:
        """Each query's best vectors in each cell of the lists that this pass probes."""
        probe_schema = arrow_schema(PROBE_SCHEMA)
        found_schema = arrow_schema(SEARCH_RESULT_SCHEMA)

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cost = max(len(self.layout.sizes), 16 * self.layout.dimensions)
            for rows in (
                batch[part]
                for batch in batches
                for part in row_slices(len(batch), cost)
            ):
                for probe in self._probes(rows):
                    yield from to_arrow_table(probe, probe_schema).to_batches()

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    to_arrow_table(self._scan(row), found_schema)
                    for row in batch.to_struct_array()
                ]
                yield from pa.concat_tables(found).combine_chunks().to_batches()

        meetings = queries.mapInArrow(route, PROBE_SCHEMA).join(cells, ["list", "part"])
        return meetings.mapInArrow(scan, SEARCH_RESULT_SCHEMA)

    def _probes(self, rows: pa.RecordBatch) -> Iterator[dict]:
        """The first pass takes the nearest lists that hold enough rows; the second, the rest."""
        layout = self.layout
        vectors = to_matrix(rows["embedding"], self.layout.dimensions)
        ranked = layout.quantizer.rank_lists(layout.quantizer.rotate(vectors))
        earlier_rows = np.cumsum(layout.sizes[ranked], axis=1) - layout.sizes[ranked]
        nearest = earlier_rows <= 8 * self.neighbours
        radii = np.asarray(rows["radius"])
        wanted = (np.arange(ranked.shape[1]) < self.probes) | np.isinf(radii)[:, None]
        query, place = np.nonzero(nearest if self.first_pass else wanted & ~nearest)
        order = np.argsort(ranked[query, place], kind="stable")
        query, lists = query[order], ranked[query, place][order]
        starts = find_run_starts(lists)
        for number, members in zip(lists[starts], np.split(query, starts[1:])):
            for part in range(layout.parts[number]):
                yield {
                    "list": [number],
                    "part": [part],
                    "query_ids": to_list_array(
                        rows["query_id"].take(members), [len(members)]
                    ),
                    "radii": to_list_array(radii[members], [len(members)]),
                    "queries": [layout.store(vectors[members])],
                }

    def _scan(self, row: pa.StructScalar) -> dict:
        ids, query_ids, radii = (
            np.asarray(row[n].values) for n in ("ids", "query_ids", "radii")
        )
        queries = self.layout.load(row["queries"])
        vectors = self.layout.load(row["vectors"])
        blocks = [
            np.frombuffer(block).reshape(-1, len(ids))
            for block in row["blocks"].as_py()
        ]
        points = self.layout.quantizer.rotate(queries)
        found = []
        for part in row_slices(len(queries), len(ids)):
            query, vector = prune_candidate_pairs(
                points[part], radii[part], blocks, self.confidence
            )
            other = query_ids[part][query] != ids[vector]
            query = query[other] + part.start
            vector = vector[other]
            scores = exact_distances(queries, vectors, query, vector)
            best = top_k_per_query(query, scores, ids[vector], self.neighbours)
            found.append((query_ids[query[best]], ids[vector[best]], scores[best]))
        return dict(
            zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))
        )


def search(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: int = 10,
    probes: int | None = None,
    confidence: float = 2.5,
) -> DataFrame:
    """Each query's nearest rows found: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    The score is the Euclidean distance of the original vectors in double precision, and ties go
    to the smaller id. More ``probes`` and a higher ``confidence`` find more of the true nearest.

    Queries have ``vec_id`` and ``embedding``, and those that could not be indexed get no result.
    Rows with the query's own id are no candidates; with fewer candidates than ``neighbours``, all
    are given. A repeated row of the index fills as many ranks, while a repeated query id is asked
    once, with its least vector. Empty tables give an empty result.
    """
    queries = filter_valid_vectors(queries).filter(
        F.size("embedding") == index.layout.dimensions
    )
    by_id = queries.groupBy(col("vec_id").alias("query_id"))
    queries = stage(by_id.agg(F.min("embedding").alias("embedding")))
    plan = _CellScanner(index.layout, neighbours, probes or index.probes, confidence)

    def nearest(found: DataFrame) -> DataFrame:
        return top_n_per_group(found, ["query_id"], ["score", "vec_id"], neighbours)

    first = stage(
        nearest(plan.run(queries.withColumn("radius", lit(math.inf)), index.cells))
    )
    radii = first.filter(col("rank") == neighbours).selectExpr(
        "query_id", "score AS radius"
    )
    bounded = queries.join(radii, "query_id", "left").fillna(math.inf, "radius")
    second = replace(plan, first_pass=False).run(bounded, index.cells)
    return nearest(first.drop("rank").union(second)).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, neighbours: int = 10
) -> float:
    """The share of the true nearest that ``search`` finds, against a full scan of every list."""
    exact = search(
        index, queries, neighbours, probes=len(index.layout.sizes), confidence=1e9
    )
    found = search(index, queries, neighbours).selectExpr(
        "query_id", "vec_id", "1 AS hit"
    )
    hits = exact.join(found.distinct(), ["query_id", "vec_id"], "left")
    return hits.agg(expr("coalesce(avg(coalesce(hit, 0)), 1D)")).first()[0]
