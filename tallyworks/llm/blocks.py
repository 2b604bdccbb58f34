"""Block-compressed shuffle for small records, one per word of a corpus.

As Spark rows, these records would be many times larger than the text. Instead, the records a task
sends to a shard are packed into a single row and compressed field by field. In memory they are a
matrix of unsigned 64-bit integers with one row per field.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import compress, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.skew import get_shuffle_partitions

BLOCK_SCHEMA = "shard long, kind int, block binary"

# Parquet write options for packed records, which are already compressed. Rows are large, so the
# page size is checked after every row.
BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

# Target number of records per unpacked chunk, for tasks that can process them incrementally.
RECORDS_AT_A_TIME = 400_000

# Maximum number of blocks a task splits its records into. Smaller blocks would compress poorly.
FAN_OUT = 1_024

# Above this many shards, each task processes multiple shards sequentially.
MAX_TASKS = 1 << 15

# Values below this take three bytes before compression. The rest are replaced by this escape
# marker and stored separately.
_ESCAPE = 0xFFFFFF

ShardInput = Iterator[tuple[int, Iterator[np.ndarray]]]
ShardFunction = Callable[[int, ShardInput], Iterable[pa.RecordBatch]]


def pack_records(records: np.ndarray) -> bytes:
    """Compress records into a block, delta-encoding non-decreasing fields."""
    delta_flags = (records[:, 1:] >= records[:, :-1]).all(axis=1)
    parts, overflow = [
        np.array(records.shape, "<u4").tobytes() + delta_flags.tobytes()
    ], []
    for field, use_delta in zip(records, delta_flags):
        values = (
            np.concatenate([field[:1], field[1:] - field[:-1]]) if use_delta else field
        )
        clipped = np.minimum(values, _ESCAPE).astype(np.uint32)
        parts += [
            plane.astype(np.uint8) for plane in (clipped, clipped >> 8, clipped >> 16)
        ]
        overflow.append(values[clipped == _ESCAPE].astype("<u8", copy=False))
    parts.append(b"".join(overflow))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, parts)))
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    return b"".join(
        [
            *(
                compressor.compress(part) + compressor.flush(flush_mode)
                for part in parts
            ),
            compressor.flush(),
        ]
    )


def unpack_records(block: bytes) -> np.ndarray:
    """Decode a block produced by ``pack_records``."""
    data = zstandard.decompress(block)
    n_fields, n_records = np.frombuffer(data, "<u4", 2).tolist()
    delta_flags = np.frombuffer(data, bool, n_fields, 8)
    planes = np.frombuffer(data, np.uint8, 3 * n_fields * n_records, 8 + n_fields)
    low, middle, high = planes.reshape(n_fields, 3, n_records).swapaxes(0, 1)
    values = high.astype(np.uint64, order="C")
    for plane in (middle, low):
        values <<= 8
        values |= plane
    values[values == _ESCAPE] = np.frombuffer(data[8 + n_fields + planes.size :], "<u8")
    for field in compress(values, delta_flags):
        np.cumsum(field, out=field)
    return values


def to_blocks(
    records: np.ndarray, shard_ids: np.ndarray | int, kind: int = 0
) -> pa.RecordBatch:
    """Pack records into one ``BLOCK_SCHEMA`` row per shard, preserving record order."""
    blocks = {
        shard: pack_records(shard_records)
        for shard, shard_records in _split_by_shard(records, shard_ids)
    }
    return pa.record_batch(
        {
            "shard": np.fromiter(blocks, np.int64),
            "kind": np.full(len(blocks), kind, np.int32),
            "block": pa.array(blocks.values(), pa.binary()),
        }
    )


class ShardRouter:
    """Route records to any number of shards using a multi-stage shuffle.

    Above ``FAN_OUT`` shards, each block first goes to an intermediate task for a range of shards.
    These tasks merge blocks from many upstream tasks and split them into narrower ranges, adding
    one shuffle for each further factor of ``FAN_OUT``.
    """

    def __init__(self, n_shards: int):
        self.shards = n_shards
        self._ranges = [1]
        while self._ranges[0] * FAN_OUT < n_shards:
            self._ranges.insert(0, self._ranges[0] * FAN_OUT)

    @property
    def hops(self) -> int:
        """The number of shuffles that a record goes through."""
        return len(self._ranges)

    def send(
        self, records: np.ndarray, shard_ids: np.ndarray, kind: int = 0
    ) -> pa.RecordBatch:
        """Pack records into ``BLOCK_SCHEMA`` rows for the first shuffle. Runs inside a task."""
        return _to_range_blocks(records, shard_ids, kind, self._ranges[0])

    def relayed(self, blocks: DataFrame) -> DataFrame:
        """Apply the intermediate shuffles that turn ``send`` output into per-shard blocks."""
        for width, next_width in pairwise(self._ranges):
            partition_key = F.col("shard") + F.spark_partition_id() % width
            blocks = _shuffle_and_map(
                blocks,
                partition_key,
                self.shards,
                partial(_split_into_subranges, next_width),
                BLOCK_SCHEMA,
            )
        return blocks


def map_shards(
    blocks: DataFrame, n_shards: int, func: ShardFunction, schema: str = BLOCK_SCHEMA
) -> DataFrame:
    """Shuffle ``blocks`` by shard and call ``func`` with each shard's id and input.

    The input yields ``(kind, chunks)`` pairs in ascending order of kind, where ``chunks`` is an
    iterator over record arrays of bounded size.
    """
    return _shuffle_and_map(blocks, F.col("shard"), n_shards, func, schema)


def choose_shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Choose enough shards to stay within ``shard_size``, or more to improve parallelism."""
    return max(
        total_size // shard_size + 1,
        min(get_shuffle_partitions(spark), 32 * total_size // shard_size),
    )


def whole(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate record chunks. A single chunk is returned without copying."""
    chunks = list(chunks)
    return chunks[0] if len(chunks) == 1 else np.hstack(chunks)


def drain_buffer(buffer: list[np.ndarray]) -> np.ndarray:
    """Concatenate the chunks in ``buffer`` and clear it, to avoid keeping two copies in memory."""
    records = whole(buffer)
    buffer.clear()
    return records


def take_in_place(records: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select the records at the distinct ``indices``, overwriting ``records`` field by field."""
    selected = records.reshape(-1)[: len(records) * len(indices)].reshape(
        len(records), len(indices)
    )
    for target, field in zip(selected, records):
        target[:] = field[indices]
    return selected


def _split_by_shard(
    records: np.ndarray, shard_ids: np.ndarray | int
) -> Iterator[tuple[int, np.ndarray]]:
    shard_ids = np.broadcast_to(shard_ids, records.shape[1])
    if not len(shard_ids):
        return
    if shard_ids.min() == (max_shard := shard_ids.max()):
        yield int(max_shard), records
        return
    downcast_ids = shard_ids.astype(np.min_scalar_type(max_shard))
    order = np.argsort(downcast_ids, kind="stable")
    downcast_ids = downcast_ids.take(order)
    records = records.take(order, axis=1)
    boundaries = np.flatnonzero(downcast_ids[1:] != downcast_ids[:-1]) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(order)]):
        yield int(downcast_ids[start]), records[:, start:end]


def _to_range_blocks(
    records: np.ndarray, shard_ids: np.ndarray, kind: int, width: int
) -> pa.RecordBatch:
    if width == 1:
        return to_blocks(records, shard_ids, kind)
    return to_blocks(
        np.vstack([records, shard_ids % width]), shard_ids - shard_ids % width, kind
    )


def _split_into_subranges(
    width: int, first: int, received: ShardInput
) -> Iterator[pa.RecordBatch]:
    for kind, chunks in received:
        for chunk in chunks:
            yield _to_range_blocks(chunk[:-1], first + chunk[-1], kind, width)


def _shuffle_and_map(
    blocks: DataFrame,
    partition_key: Column,
    n_shards: int,
    func: ShardFunction,
    schema: str,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["block"]
            )
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            rows_by_kind = groupby(shard_rows, itemgetter(1))
            yield from func(
                shard,
                (
                    (kind, _iter_record_chunks(kind_rows))
                    for kind, kind_rows in rows_by_kind
                ),
            )

    n_partitions = min(n_shards, MAX_TASKS)
    partition_id = F.pmod(partition_key, F.lit(n_partitions)).cast("int").alias("task")
    partitioned = blocks.select("shard", "kind", "block", partition_id).repartitionById(
        n_partitions, "task"
    )
    return partitioned.sortWithinPartitions("shard", "kind").mapInArrow(
        process_partition, schema
    )


def _iter_record_chunks(
    rows: Iterable[tuple[int, int, pa.Scalar]],
) -> Iterator[np.ndarray]:
    buffer, n_records = [], 0
    for _, _, block in rows:
        buffer.append(unpack_records(block.as_py()))
        n_records += buffer[-1].shape[1]
        if n_records >= RECORDS_AT_A_TIME:
            yield drain_buffer(buffer)
            n_records = 0
    if buffer:
        yield drain_buffer(buffer)
