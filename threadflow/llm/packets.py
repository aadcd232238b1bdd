"""Shuffle small records between document blocks and key shards, batching many per Spark row.

A packet holds the compressed records exchanged between one block and one shard. With many
thousands of both, packets would shrink to a single record each. In that case they are exchanged
between groups of about sqrt(n) blocks or shards, and a second shuffle routes each group's records
to their final receivers.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadflow.llm.arrays import find_run_starts

PACKET_SCHEMA = "block int, shard int, records int, width int, data binary"
MOST_DIRECT = 4096

_ADDRESS_COLUMNS = ("block", "shard")
_ADDRESS_BYTES = 8


def group_size(num_receivers: int) -> int:
    """Return how many blocks or shards share a packet, given the number of receivers."""
    return 1 if num_receivers <= MOST_DIRECT else math.isqrt(num_receivers) + 1


def build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns. All but the first may be scalars."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _compress(
    rows: np.ndarray, block: np.ndarray | int, shard: np.ndarray | int
) -> pa.Table:
    """Compress each (block, shard) run into a packet. Byte planes compress better than rows."""
    block, shard = (np.broadcast_to(address, len(rows)) for address in (block, shard))
    starts = find_run_starts(block, shard)
    codec = pa.Codec("zstd", 1)
    counts = np.diff(starts, append=len(rows))
    payloads = [
        codec.compress(rows[start : start + count].T.ravel(), asbytes=True)
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
    headers = block[starts], shard[starts], counts, np.full(len(starts), rows.shape[1])
    columns = [
        *(pa.array(column, pa.int32()) for column in headers),
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, [*_ADDRESS_COLUMNS, "records", "width", "data"])


def _decompress(packets: pa.Table) -> np.ndarray:
    counts = packets["records"].to_pylist()
    width = packets["width"][0].as_py()
    rows = np.empty((sum(counts), width), np.uint8)
    start = 0
    codec = pa.Codec("zstd")
    for count, payload in zip(counts, packets["data"].to_pylist()):
        byte_planes = np.frombuffer(codec.decompress(payload, count * width), np.uint8)
        rows[start : start + count] = byte_planes.reshape(width, count).T
        start += count
    return rows


def _decode_addresses(rows: np.ndarray) -> dict[str, np.ndarray]:
    return dict(zip(_ADDRESS_COLUMNS, rows[:, :_ADDRESS_BYTES].copy().view(np.int32).T))


def pack(
    records: np.ndarray,
    block: np.ndarray | int,
    shard: np.ndarray | int,
    num_receivers: int = 1,
) -> pa.Table:
    """Serialize records into packets. The records must already be sorted by receiver."""
    rows = records.view(np.uint8).reshape(-1, records.itemsize)
    receivers_per_group = group_size(num_receivers)
    if receivers_per_group > 1:
        addresses = np.empty((len(rows), 2), np.int32)
        addresses[:, 0], addresses[:, 1] = block, shard
        rows = np.hstack([addresses.view(np.uint8), rows])
    return _compress(rows, block // receivers_per_group, shard // receivers_per_group)


def unpack(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packets into records and their block ids, ordered by shard, then block."""
    if not len(packets):
        return np.zeros(0, dtype), np.zeros(0, np.int32)
    packets = packets.sort_by([("shard", "ascending"), ("block", "ascending")])
    rows = _decompress(packets)
    if rows.shape[1] == dtype.itemsize:
        return rows.ravel().view(dtype), np.repeat(packets["block"], packets["records"])
    addresses = _decode_addresses(rows)
    order = np.lexsort((addresses["block"], addresses["shard"]))
    return (
        rows[:, _ADDRESS_BYTES:].ravel().view(dtype).take(order),
        addresses["block"][order],
    )


def shard_order(
    routing_keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order shared by requests and responses, and each record's shard."""
    shard = (routing_keys % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    return np.argsort(shard, kind="stable"), shard


def route_to_shards(
    records: np.ndarray, routing_keys: np.ndarray, num_shards: int, block: int
) -> pa.Table:
    """Pack the records of ``block`` into packets, sharded by their 64-bit routing keys."""
    order, shard = shard_order(routing_keys, num_shards)
    return pack(records.take(order), block, shard[order], num_shards)


def route_to_receivers(
    packets: DataFrame, receiver_col: str, num_receivers: int
) -> DataFrame:
    """Split grouped packets so ``receiver_col`` ('block' or 'shard') identifies one receiver."""

    def split_by_receiver(group: pa.Table) -> pa.Table:
        rows = _decompress(group)
        receiver_ids = _decode_addresses(rows)[receiver_col]
        order = np.argsort(receiver_ids, kind="stable")
        addresses = {name: group[name][0].as_py() for name in _ADDRESS_COLUMNS} | {
            receiver_col: receiver_ids[order]
        }
        return _compress(rows.take(order, axis=0), **addresses)

    if group_size(num_receivers) == 1:
        return packets
    return packets.groupBy(*_ADDRESS_COLUMNS).applyInArrow(
        split_by_receiver, PACKET_SCHEMA
    )


def apply_per_shard(
    packets: DataFrame, num_shards: int, kernel: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``kernel(shard, packets)`` to each shard's packets and return the output packets."""
    packets_by_shard = route_to_receivers(packets, "shard", num_shards).groupBy("shard")
    return packets_by_shard.applyInArrow(
        lambda key, group: kernel(key[0].as_py(), group), PACKET_SCHEMA
    )
