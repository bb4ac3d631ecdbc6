"""Compressed shuffles for large volumes of small integers, such as a corpus's n-gram word ids.

Using one Spark row per record would shuffle many times the size of the corpus. Instead, each task
packs its data for a shard into one compressed binary value (a packet), and Spark shuffles those.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from callsheet.llm.arrays import run_offsets
from callsheet.llm.frames import Batches, map_batches
from callsheet.session import shuffle_width

PACKET_SCHEMA = "shard int, kind int, packet binary"

# Maximum number of packets per batch, since very small packets compress poorly.
MAX_FANOUT = 2048

_REPACKED_AT_ONCE = 750_000
_PIECE_SIZE = 1 << 16
_ESCAPE = (1 << 24) - 1


class ShardPartitioner:
    """Partitions the columns of integer matrices into shards, shuffling them as packets.

    With more than ``MAX_FANOUT`` shards the shuffle is multi-stage: each packet is first routed to
    a range of shards and then split again.
    """

    def __init__(self, count: int) -> None:
        self.count = count
        self._spans = [1]
        while self._spans[0] * MAX_FANOUT < count:
            self._spans.insert(0, self._spans[0] * MAX_FANOUT)

    def packets(
        self, kind: int, matrix: np.ndarray, keys: np.ndarray
    ) -> pa.RecordBatch:
        """Build ``PACKET_SCHEMA`` rows that route each matrix column to the shard for its key."""
        return _build_packets(kind, matrix, keys % self.count, self._spans[0])

    def deliver(self, packets_df: DataFrame) -> DataFrame:
        """Repartition by shard and sort by shard and kind, so tasks read one shard at a time."""
        n_partitions = min(self.count, 4 * shuffle_width(packets_df.sparkSession))
        for span, next_span in pairwise(self._spans):
            salt = crc32("packet") % math.ceil(n_partitions * span / self.count)
            salted_df = packets_df.repartition(
                n_partitions, "shard", salt
            ).sortWithinPartitions("shard", "kind")
            packets_df = map_batches(
                salted_df, partial(_repartition_packets, next_span), PACKET_SCHEMA
            )
        return packets_df.repartition(n_partitions, "shard").sortWithinPartitions(
            "shard", "kind"
        )


def unpack_by_shard(
    batches: Batches,
) -> Iterator[tuple[int, int, Iterator[np.ndarray]]]:
    """Yield ``(shard, kind, matrices)`` for each run of packets with the same shard and kind."""
    rows = (
        row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))
    )
    decompressor = zstandard.ZstdDecompressor()
    for (shard, kind), group in groupby(rows, key=lambda row: row[:2]):
        yield shard, kind, (
            _unpack_matrix(packet, decompressor) for *_, packet in group
        )


def pack_chunks(matrix: np.ndarray) -> pa.Array:
    """Split a matrix by column into packets small enough to store as table values."""
    compressor = zstandard.ZstdCompressor(level=1)
    chunks = (
        matrix[:, start : start + _PIECE_SIZE]
        for start in range(0, matrix.shape[1], _PIECE_SIZE)
    )
    return pa.array([_pack_matrix(chunk, compressor) for chunk in chunks], pa.binary())


def unpack_chunks(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the decoded matrix for each value in the ``packet`` column."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        yield from (
            _unpack_matrix(packet.as_py(), decompressor) for packet in batch["packet"]
        )


def coalesce_matrices(
    matrices: Iterable[np.ndarray], target_columns: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive matrices into chunks of roughly ``target_columns`` columns."""
    buffer, n_columns = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        n_columns += matrix.shape[1]
        if n_columns >= target_columns:
            yield np.hstack(buffer)
            buffer, n_columns = [], 0
    if buffer:
        yield np.hstack(buffer)


def _build_packets(
    kind: int, matrix: np.ndarray, shards: np.ndarray, span: int
) -> pa.RecordBatch:
    """Build one row per range of ``span`` shards, holding the matrix columns routed to it."""
    if span > 1:
        matrix, shards = np.vstack([matrix, shards]), shards // span
    # Downcast so that NumPy can use radix sort.
    sort_order = shards.astype(np.min_scalar_type(shards.max(initial=0))).argsort(
        kind="stable"
    )
    matrix, shards = matrix.take(sort_order, axis=1), shards[sort_order]
    bounds = run_offsets(shards)
    compressor = zstandard.ZstdCompressor(level=1)
    packets = [
        _pack_matrix(matrix[:, start:end], compressor)
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.record_batch(
        {
            "shard": shards[bounds[:-1]].astype(np.int32),
            "kind": np.full(len(packets), kind, np.int32),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _repartition_packets(span: int, batches: Batches) -> Batches:
    for _, kind, matrices in unpack_by_shard(batches):
        for matrix in coalesce_matrices(matrices, _REPACKED_AT_ONCE):
            yield _build_packets(kind, matrix[:-1], matrix[-1], span)


def _pack_matrix(matrix: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress a matrix as its three low byte planes, followed by the overflow values in full."""
    values = matrix.ravel().view(np.uint64)
    planes = (
        np.minimum(values, _ESCAPE).astype("<u4").view(np.uint8).reshape(-1, 4).T[:3]
    )
    stream = compressor.compressobj()
    parts = [np.array(matrix.shape, "<i4").tobytes()]
    for block in (*planes, values[values >= _ESCAPE]):
        parts += [
            stream.compress(block.tobytes()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join(parts) + stream.flush()


def _unpack_matrix(
    packet: bytes, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    shape = np.frombuffer(packet, "<i4", 2)
    payload = decompressor.decompressobj().decompress(packet[8:])
    low, middle, high = np.frombuffer(payload, np.uint8, 3 * shape.prod()).reshape(
        3, -1
    )
    values = high.astype(np.int64) << 16 | middle.astype(np.int64) << 8 | low
    values[values == _ESCAPE] = np.frombuffer(payload, "<i8", offset=3 * len(values))
    return values.reshape(shape)
