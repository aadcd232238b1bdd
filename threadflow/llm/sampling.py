"""Draw size-limited, stratified samples of labelled texts for training classifiers."""

import pickle
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from threadflow.llm.columns import sanitize_utf8
from threadflow.workspace import stage


def build_sampling_key(text: Column) -> Column:
    """Return a text's sampling key: a struct of its hash and its size in bytes."""
    text = coalesce(text.cast("string"), lit(""))
    fields = xxhash64(text).alias("lot"), octet_length(text).alias("size")
    return struct(*fields).alias("ticket")


def _select_sampling_keys(
    sampling_keys: DataFrame, max_texts: int, max_bytes: int
) -> list[dict]:
    strata = sampling_keys.groupBy("labels").count().limit(max_texts + 1)
    num_strata = max(strata.count(), 1)
    if num_strata > max_texts:
        raise ValueError("the labels have more values than the sample has room for")
    text_quota = max_texts // num_strata
    byte_quota = max_bytes // num_strata
    is_sampled = col("lot") / 2.0**64 + 0.5 <= (2 * text_quota + 32) / col("count")
    candidates = (
        sampling_keys.join(broadcast(strata), "labels").where(is_sampled).collect()
    )
    selected_keys = []
    text_counts = Counter()
    byte_counts = Counter()
    for row in sorted(candidates, key=lambda row: row.lot):
        if (
            text_counts[row.labels] < text_quota
            and byte_counts[row.labels] + row.size <= byte_quota
        ):
            selected_keys.append({"lot": row.lot, **row.labels.asDict()})
            text_counts[row.labels] += 1
            byte_counts[row.labels] += row.size
    return selected_keys


def draw_sample(
    docs: DataFrame,
    sampling_keys: DataFrame,
    label_cols: Sequence[str],
    max_texts: int,
    max_bytes: int,
) -> DataFrame:
    """Draw a stratified sample of up to ``max_texts`` texts totalling at most ``max_bytes``.

    Returns the text hash (``lot``), the full ``text`` and the labels. ``sampling_keys`` holds the
    ``ticket`` column and ``label_cols`` for the eligible rows of ``docs``. Both limits are split
    evenly across label combinations. The sample depends only on the texts and labels, and only
    sampled texts are shuffled.
    """
    sampling_keys = stage(
        sampling_keys.select(struct(*label_cols).alias("labels"), "ticket.*").distinct()
    )
    schema = to_arrow_schema(sampling_keys.select("lot", "labels.*").schema)
    selected_keys = pa.Table.from_pylist(
        _select_sampling_keys(sampling_keys, max_texts, max_bytes), schema
    )
    selected_keys = broadcast(docs.sparkSession.createDataFrame(selected_keys))
    return (
        docs.select(build_sampling_key(col("text")).lot.alias("lot"), "text")
        .join(selected_keys, "lot", "left_semi")
        .select("lot", sanitize_utf8(col("text")).alias("text"))
        .distinct()
        .join(selected_keys, "lot")
    )


def fit_on_executor(sample: DataFrame, fit: Callable[[pa.Table], dict]) -> dict:
    """Run ``fit`` on the sample in a deterministic pseudo-random order and return its result.

    Fitting runs on an executor, so the driver holds only the resulting arrays and plain values.
    """
    schema = to_arrow_schema(sample.schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(
            [schema.empty_table(), *(pa.table(b).cast(schema) for b in batches)]
        )
        yield pa.record_batch({"fitted": [pickle.dumps(fit(table))]})

    # Samples of rare labels extend to higher hash values, so sort by the low bits to mix labels.
    sorted_df = sample.repartition(1).sortWithinPartitions(
        pmod("lot", lit(2**32)), *sample.columns
    )
    results = sorted_df.mapInArrow(fit_partition, "fitted binary").collect()
    return pickle.loads(results[0].fitted) if results else fit(schema.empty_table())
