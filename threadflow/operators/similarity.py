"""Set similarity join that avoids an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    least,
    lit,
    row_number,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    try_divide,
    xxhash64,
)

from threadflow.operators.joins import skew_join
from threadflow.operators.ranking import top_n_per_group
from threadflow.workspace import materialize, stage, task_count

SIGNATURE_SIZE = 256
# Signatures of large sets that just reach a threshold of 0.2 share at least this fraction of the
# expected members, with a failure probability of about 2e-9 per pair.
GUARANTEED_OVERLAP = 0.35
SKETCH_BITS = 12


def find_similar_sets(members: DataFrame, threshold: float, margin: float) -> DataFrame:
    """Find similar set pairs ``name_a`` < ``name_b`` and their Jaccard similarity (``overlap``).

    ``members`` holds (name, member) rows. Pairs that reach ``threshold`` are returned; those up
    to ``margin`` below it may also appear. Similarity is exact for small sets and has a standard
    error below 0.008 for large ones. Sets are only compared via fixed-size signatures and sketches.
    """
    if threshold < 0.2:
        raise ValueError("the signatures are too short for a threshold below 0.2")
    member_hashes = materialize(
        members.select("name", xxhash64("member").alias("hash")).distinct()
    )
    sketch = theta_sketch_agg("hash", SKETCH_BITS).alias("sketch")
    sketches = stage(member_hashes.groupBy("name").agg(sketch))
    pairs = _find_candidate_pairs(member_hashes, threshold).repartition(
        task_count(members.sparkSession)
    )
    for side in "ab":
        pairs = skew_join(
            pairs, sketches.toDF(f"name_{side}", f"sketch_{side}"), [f"name_{side}"]
        )
    # Intersect with the union so that both estimates use the same sample.
    union = theta_union("sketch_a", "sketch_b", SKETCH_BITS)
    intersection = theta_intersection(theta_intersection("sketch_a", "sketch_b"), union)
    jaccard = try_divide(
        theta_sketch_estimate(intersection), theta_sketch_estimate(union)
    )
    scored_pairs = materialize(
        pairs.select("name_a", "name_b", jaccard.alias("overlap"))
    )
    return scored_pairs.filter(col("overlap") >= threshold - margin)


def _find_candidate_pairs(member_hashes: DataFrame, threshold: float) -> DataFrame:
    """Find candidate pairs whose signatures share a low-frequency member (prefix filtering).

    A signature holds a set's smallest hashes (bottom-k MinHash). Similar sets share several of
    them: always for small sets, and with high probability otherwise. Each set can therefore drop
    its most frequent members, so a member common to all sets does not cause a cross join. The
    rarest shared member must be followed by enough more frequent members in both signatures.
    That bound depends on both sizes, so the sizes are part of the join key and pairs that cannot
    reach the threshold are never generated.
    """

    def build_min_overlap_sql(size_a: str, size_b: str) -> str:
        is_exact = f"greatest({size_a}, {size_b}) < {SIGNATURE_SIZE}"
        exact_bound = (
            f"greatest(({size_a} + {size_b}) / {1 + threshold!r}D, {size_a}, {size_b})"
        )
        sampled_bound = (
            f"least({size_a}, {size_b}, {GUARANTEED_OVERLAP * SIGNATURE_SIZE})"
        )
        return (
            f"round({threshold!r}D * if({is_exact}, {exact_bound}, {sampled_bound}), 9)"
        )

    signatures = top_n_per_group(
        member_hashes, ["name"], ["hash"], SIGNATURE_SIZE
    ).drop("rank")
    hash_frequencies = signatures.groupBy("hash").agg(count("*").alias("n_sets"))
    set_window = Window.partitionBy("name")
    capped_size = least("size", lit(GUARANTEED_OVERLAP * SIGNATURE_SIZE))
    prefixes = materialize(
        skew_join(signatures, hash_frequencies, ["hash"])
        .withColumn("size", count("*").over(set_window))
        .withColumn(
            "behind", row_number().over(set_window.orderBy(desc("n_sets"), "hash"))
        )
        .filter(
            (col("n_sets") > 1) & (col("behind") >= F.round(capped_size * threshold, 9))
        )
    )
    sizes = prefixes.groupBy("hash").agg(collect_set("size").alias("sizes"))
    compatible_sizes = f"explode(filter(sizes, other -> behind >= {build_min_overlap_sql('size', 'other')}))"
    candidates = skew_join(prefixes, sizes, ["hash"]).selectExpr(
        "hash", "name", "size", compatible_sizes
    )
    pairs = skew_join(
        candidates.toDF("hash", "name_a", "size_a", "size_b"),
        candidates.toDF("hash", "name_b", "size_b", "size_a"),
        ["hash", "size_a", "size_b"],
    )
    return pairs.filter("name_a < name_b").select("name_a", "name_b").distinct()
