"""Column expressions and Arrow adapters shared by the operators."""

import hashlib
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadflow.llm.words import Texts, iter_text_slices

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 byte sequences with U+FFFD."""
    return make_valid_utf8(text.cast("string"))


def digest(text: Column) -> Column:
    """Return a 16-byte hash of the text for use as a join key. Null is treated as empty."""
    return unhex(substring(sha2(coalesce(text.cast("string"), lit("")), 256), 1, 32))


def compute_digests(texts: Texts) -> pa.Array:
    """Compute the same hash as ``digest`` on Arrow data, for use inside a kernel."""
    texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return pa.array([hashlib.sha256(text).digest()[:16] for text in texts], pa.binary())


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


def apply_text_kernel(
    kernel: Callable[[pa.Array], Columns], ddl: str, text: Column
) -> Column:
    """Apply a vectorized kernel to batches of whole texts, returning one struct per text."""
    schema = arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def run_kernel(texts: pa.Array) -> pa.Array:
        tables = [
            to_arrow_table(kernel(texts[text_slice]), schema)
            for text_slice in iter_text_slices(texts)
        ]
        return (
            pa.concat_tables([schema.empty_table(), *tables])
            .to_struct_array()
            .combine_chunks()
        )

    return run_kernel(sanitize_utf8(text))
