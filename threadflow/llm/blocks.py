"""Run a distributed lookup for every word of a corpus without shuffling one row per word.

Documents are hash-partitioned by content into blocks of bounded size. Each block deduplicates its
keys and sends requests to the shards that own them; each shard receives all requests for its keys
and responds to the blocks. Both steps are ordinary Spark shuffles of ``packets``. Even a hot key
is requested only once per block. Block assignment depends only on content, so a retried task
sends the same requests.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, octet_length, pmod, xxhash64

from threadflow.llm.columns import arrow_schema, to_arrow_table
from threadflow.llm.packets import (
    PACKET_SCHEMA,
    route_to_receivers,
    pack,
    apply_per_shard,
    unpack,
)
from threadflow.workspace import task_count

BLOCK_BYTES = 8 << 20
# Per-row overhead added to the text size, to bound the rows per block when texts are short.
ROW_BYTES = 256
# Maximum packets per full block of text when blocks are made smaller to increase parallelism.
PACKETS_PER_FULL_BLOCK = 128


def count_blocks(df: DataFrame, block_bytes: int, row_bytes: int = ROW_BYTES) -> int:
    """Return the number of ``block_bytes`` blocks needed for the ``text`` column, at least one."""
    row_size = coalesce(octet_length("text"), lit(0)).cast("long") + row_bytes
    return max(math.ceil((df.agg(F.sum(row_size)).first()[0] or 0) / block_bytes), 1)


def count_parallel_blocks(
    df: DataFrame, block_bytes: int, row_bytes: int = ROW_BYTES
) -> int:
    """Like ``count_blocks``, but add blocks for parallelism when the data size justifies it.

    Every block sends a packet to every shard, and there are as many shards as blocks. Using one
    block per task would make the packet count quadratic in the task count, even for small inputs.
    """
    min_blocks = count_blocks(df, block_bytes, row_bytes)
    parallelism_cap = math.isqrt(min_blocks * PACKETS_PER_FULL_BLOCK)
    return max(min_blocks, min(parallelism_cap, task_count(df.sparkSession)))


def _count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch["hash"].unique()) == len(batch):
            yield batch.append_column("copies", pa.array(np.ones(len(batch), np.int64)))
        else:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "copies"}).to_batches()


@dataclass(frozen=True)
class Blocks:
    """Deduplicated rows with their ``block`` id and their occurrence count in ``copies``.

    All passes within one query reuse the same shuffle of the texts.
    """

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, df: DataFrame, num_blocks: int) -> "Blocks":
        """Hash rows into blocks, counting duplicates before and after the shuffle to avoid skew."""
        columns = df.columns
        hashed = df.withColumn("hash", xxhash64(*df.columns))
        partitioned = (
            hashed.mapInArrow(_count_copies, f"{hashed.schema.toDDL()}, copies long")
            .select(
                pmod("hash", lit(num_blocks)).cast("int").alias("block"),
                *columns,
                "copies",
            )
            .repartition("block")
        )
        return cls(
            partitioned.groupBy("block", *columns).agg(F.sum("copies").alias("copies")),
            num_blocks,
        )

    def answer(
        self,
        requests: DataFrame,
        dtype: np.dtype,
        handler: Callable[[np.ndarray], tuple],
    ) -> DataFrame:
        """Return response packets for the blocks, using as many shards as there are blocks.

        ``handler`` takes all of a shard's records. It returns a response for each, and a mask
        selecting the responses to send.
        """
        num_blocks = self.count

        def process_shard(shard: int, packets: pa.Table) -> pa.Table:
            records, block_ids = unpack(packets, dtype)
            responses, send_mask = handler(records)
            return pack(responses[send_mask], block_ids[send_mask], shard, num_blocks)

        return route_to_receivers(
            apply_per_shard(requests, num_blocks, process_shard), "block", num_blocks
        )

    def apply(
        self,
        kernel: Callable[..., pa.Table],
        ddl: str = PACKET_SCHEMA,
        answers: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``kernel(block, rows)``, or ``kernel(block, rows, packets)`` given ``answers``.

        Each block's rows are sorted, so their order is the same in every pass.
        """
        sort_keys = [(name, "ascending") for name in self.rows.columns[1:]]
        schema = arrow_schema(ddl)

        def process_block(key, rows, *packets):
            return to_arrow_table(
                kernel(key[0].as_py(), rows.sort_by(sort_keys), *packets), schema
            )

        grouped = self.rows.toDF(*self.rows.columns).groupBy("block")
        if answers is None:
            return grouped.applyInArrow(lambda key, rows: process_block(key, rows), ddl)
        cogrouped = grouped.cogroup(answers.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda key, rows, packets: process_block(key, rows, packets), ddl
        )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in chunks to bound the array size."""
    chunk_size = 1 << 16
    chunks = df.withColumn(
        "_first", expr(f"explode(sequence(1L, copies, {chunk_size}L))")
    )
    copy_index = expr(
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, copies)))"
    )
    return chunks.withColumn("_copy", copy_index).drop("copies", "_first", "_copy")
