"""Group near duplicates with an inverted index join on their MinHash signatures.

1. Deduplicate identical texts and index each distinct text by its (coordinate, value) pairs.
2. Join only on each text's rarest keys (prefix filtering). Most texts share none and are pruned.
3. Group posting lists with the same most central text into a cell, so they are merged only once.
4. Partition cells into tiles of bounded size. Each tile counts collisions, verifies pairs above
   the match threshold on their full shingle sets, and emits a spanning forest instead of pairs.
5. In multi-tile cells, a second pass compares members outside the largest component with all
   others. This finds cross-tile matches without comparing pairs within a known component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from threadflow.llm.blocks import BLOCK_BYTES, Blocks, count_parallel_blocks
from threadflow.llm.columns import digest, select_id_and_text
from threadflow.llm.minhash import (
    POSTING_DTYPE,
    SIGNATURE_SCHEMA,
    MinHashRules,
    SignatureBuilder,
    find_tile_edges,
    measure_lists,
)
from threadflow.operators.graphs import connected_components
from threadflow.operators.joins import skew_join
from threadflow.operators.ranking import top_n_per_group
from threadflow.workspace import stage

TILE_SHINGLES = 1 << 20
# Fixed overhead per member, in shingles. Limits a tile to about a thousand members.
MEMBER_SHINGLES = 1 << 10


def _build_node_key(doc_id: Column, text: Column) -> Column:
    """Key nodes by text digest, or by ``doc_id`` for texts without words so they stay isolated."""
    id_key = concat(lit(" "), coalesce(doc_id.cast("string"), lit(""))).cast("binary")
    return when(text.cast("string").rlike(r"[^ \t-\r]"), digest(text)).otherwise(id_key)


def _compute_text_signatures(
    docs: DataFrame, rules: MinHashRules, block_bytes: int
) -> DataFrame:
    texts = docs.select("text").filter(col("text").isNotNull())
    blocks = Blocks.deal(
        texts, count_parallel_blocks(texts, block_bytes, 8 * rules.coordinates)
    )
    builder = SignatureBuilder(rules, blocks.count)
    posting_counts = blocks.answer(
        blocks.apply(builder.post), POSTING_DTYPE, measure_lists
    )
    return stage(
        blocks.apply(builder.choose_prefixes, SIGNATURE_SCHEMA, posting_counts)
    )


def _build_cells(posted: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each (``cell``, ``node``) with its ``weight`` and the cell's number of ``tiles``."""
    weight = (col("n_shingles") + MEMBER_SHINGLES).alias("weight")
    postings = posted.select(
        explode("prefix").alias("key"), "node", "centrality", weight
    )
    centres = (
        postings.groupBy("key")
        .agg(
            F.max(struct("centrality", "node")).alias("centre"),
            count("*").alias("size"),
        )
        .filter("size > 1")
    )
    node_centres = stage(
        skew_join(postings, centres, ["key"])
        .select("centre", "node", "weight")
        .distinct()
    )
    # Near duplicates missing the same shingle share a posting list that excludes their original.
    # Map each centre to its own highest-ranked centre to put them back in the original's cell.
    centre_to_cell = node_centres.groupBy(col("node").alias("centre")).agg(
        F.max("centre").node.alias("cell")
    )
    members = skew_join(
        node_centres.withColumn("centre", col("centre.node")),
        centre_to_cell,
        ["centre"],
    )
    members = members.select("cell", "node", "weight").distinct()
    tile_counts = members.groupBy("cell").agg(
        ceil(F.sum("weight") / tile_shingles).alias("tiles")
    )
    return stage(skew_join(members, tile_counts, ["cell"]))


def _join_tiles(tiles: DataFrame, posted: DataFrame, rules: MinHashRules) -> DataFrame:
    """Match within tiles and map each input component (``node``) to its merged ``component``."""
    threshold_pct = rules.percent
    min_collisions = rules.least_collisions
    edges = stage(
        skew_join(tiles, posted, ["node"])
        .groupBy("cell", "tile")
        .applyInArrow(
            lambda members: find_tile_edges(members, threshold_pct, min_collisions),
            "source binary, target binary",
        )
    )
    return stage(connected_components(edges.union(edges.select("target", "source"))))


def _relabel_components(df: DataFrame, component_map: DataFrame) -> DataFrame:
    joined = skew_join(
        df, component_map.toDF("component", "merged"), ["component"], "left"
    )
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _build_first_pass_tiles(cells: DataFrame) -> DataFrame:
    """Hash-partition each cell's members into tiles, replicating its centre to every tile."""
    return cells.selectExpr(
        "cell",
        "explode(if(node = cell, sequence(0, tiles - 1), array(pmod(xxhash64(node), tiles)))) tile",
        "0L AS side",
        "node",
        "node AS component",
    )


def _build_second_pass_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Pair each chunk outside a cell's main component with itself and every other chunk.

    The main component has the highest total weight. The ``strays`` column counts the chunks
    outside it, which are numbered first.
    """
    chunk_counts = (
        members.groupBy("cell", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            F.max(struct("weight", "component")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .filter("total > main.weight")
        .selectExpr(
            "cell",
            "main.component AS main",
            f"ceil((total - main.weight) / {tile_shingles:d}) AS strays",
            f"ceil(main.weight / {tile_shingles:d}) AS settled",
        )
    )
    side = "if(component = main, strays + pmod(lot, settled), pmod(lot, strays))"
    other_sides = "sequence(0, strays - 1 + if(component = main, 0, settled))"
    return (
        skew_join(members.withColumn("lot", xxhash64("node")), chunk_counts, ["cell"])
        .selectExpr(
            "cell",
            "node",
            "component",
            f"{side} AS side",
            f"explode({other_sides}) AS other",
        )
        .withColumn(
            "tile", expr("shiftleft(least(side, other), 32) + greatest(side, other)")
        )
        .drop("other")
    )


def _find_components(
    docs: DataFrame, rules: MinHashRules, tile_shingles: int, block_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``node``, ``n_shingles`` and its component's ``first`` row."""
    docs = select_id_and_text(docs)
    signatures = _compute_text_signatures(docs, rules, block_bytes)
    candidates = signatures.filter(size("prefix") > 0)
    cells = _build_cells(candidates, tile_shingles)
    component_map = _join_tiles(_build_first_pass_tiles(cells), candidates, rules)
    nodes = _relabel_components(
        signatures.selectExpr("node", "n_shingles", "node AS component"), component_map
    )
    large_cells = cells.filter("tiles > 1").withColumn("component", col("node"))
    if not large_cells.isEmpty():
        tiles = _build_second_pass_tiles(
            _relabel_components(large_cells, component_map), tile_shingles
        )
        nodes = _relabel_components(nodes, _join_tiles(tiles, candidates, rules))

    doc_nodes = docs.select(
        "doc_id", _build_node_key(col("doc_id"), col("text")).alias("node")
    )
    doc_nodes = stage(
        skew_join(doc_nodes, nodes, ["node"], "left")
        .withColumn("n_shingles", coalesce("n_shingles", lit(0)))
        .withColumn("component", coalesce("component", "node"))
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "node")
    return skew_join(
        doc_nodes,
        doc_nodes.groupBy("component").agg(F.min(sort_key).alias("first")),
        ["component"],
    )


def group_near_duplicates(
    docs: DataFrame,
    rules: MinHashRules = MinHashRules(),
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. Each connected component
    of near duplicates is identified by its minimum id, which is the one kept. ``tile_shingles``
    and ``block_bytes`` limit memory per task and do not affect the result.

    A null text or a text without words has no shingles and forms its own component. Duplicate
    rows produce duplicate results, and rows that share an id are grouped by their own texts. Rows
    with a null id match as usual, but ``component_id`` is null only if the component has no other
    id. Empty input produces empty output.
    """
    return _find_components(docs, rules, tile_shingles, block_bytes).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rules: MinHashRules = MinHashRules()
) -> DataFrame:
    """Keep one full row with the minimum id from each ``group_near_duplicates`` component.

    Identical rows are deduplicated. Ties are broken by content, so the result is deterministic.
    """
    components = _find_components(docs, rules, TILE_SHINGLES, BLOCK_BYTES)
    duplicate_nodes = stage(
        components.filter("node != first.node").select("node").distinct()
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), _build_node_key(docs.doc_id, docs.text).alias("node")
    )
    order = [asc_nulls_last("row.doc_id"), xxhash64(col("row").cast("string"))]
    first_per_node = top_n_per_group(keyed_docs, ["node"], order, 1)
    return first_per_node.join(duplicate_nodes, "node", "left_anti").select("row.*")
