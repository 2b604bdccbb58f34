"""Parquet tables with exactly-once batch writes.

Each write creates its own segment folder, which is committed only once Spark adds the
``_SUCCESS`` marker. Interrupted writes are therefore invisible, retried writes are skipped, and
write cost scales with the batch rather than the table. Nothing is overwritten or deleted. A table
supports one writer at a time and any number of readers.

Later segments are nested in range directories by batch ID, so finding the active segments only
lists a few small directories, regardless of the table's age.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.files import Folder
from tallyworks.operators.joins import null_safe_semi_join
from tallyworks.operators.ranking import first_per_group

MergeFunction = Callable[[DataFrame], DataFrame]

# Compact this many segments of equal batch span into one, so a read opens O(log batches) folders.
FOLDERS_PER_COMPACTION = 16

BATCHES_PER_DIRECTORY = 32

_SEGMENT_NAME_PATTERN = re.compile(r"batches=(\d+)_(\d+)_[0-9a-f]+")
_RANGE_DIR_PATTERN = re.compile(r"from_(\d+)")


class _Segment(NamedTuple):
    """A table folder and the inclusive range of batch IDs it covers."""

    first: int
    last: int
    name: str


class BatchTable:
    """An append-only table written in numbered batches.

    ``merge`` makes it a keyed table: it reduces all rows for a key to one, for example by summing
    counts or keeping the latest record, and is applied on read and during compaction. It must be
    associative and commutative.

    ``sorted_by`` names the column that reads filter on. Files are sorted by it so that Parquet
    statistics can be used to skip non-matching pages. Pass a list to sort by several columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        merge: MergeFunction | None = None,
        partition_by: Sequence[str] = (),
        sorted_by: str | list[str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge or (lambda rows: rows)
        self._partition_by = list(partition_by)
        self._sorted_by = sorted_by
        self._folder = Folder(spark, path)
        self._known: list[_Segment] = []

    def next_batch(self) -> int:
        """Return the batch ID that follows the latest committed batch."""
        return _next_batch_id(self._current())

    def is_larger_than(self, n_bytes: int) -> bool:
        """Return whether a full read would scan more than ``n_bytes``."""
        sizes = (self._folder.size_of(segment.name) for segment in self._current())
        return any(total > n_bytes for total in accumulate(sizes))

    def write(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows.

        Batch IDs must increase. ``batch_id`` defaults to the next ID.
        """
        segments = self._current()
        if batch_id is None:
            batch_id = _next_batch_id(segments)
        elif batch_id < _next_batch_id(segments):
            return self._scan([self._stored_batch(batch_id)])
        new_segment = self._write_part(rows, batch_id, batch_id)
        self._compact([*segments, new_segment])
        return self._scan([new_segment])

    def replace(self, rows: DataFrame) -> str:
        """Atomically replace the table's contents with ``rows`` and return the new segment path."""
        return f"{self.path}/{self._write_part(rows, 0, self.next_batch()).name}"

    def read(
        self, where: Column | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``where`` and ``keys`` filter rows before the merge, which avoids shuffling the rest.
        On a keyed table they must keep either none of a key's rows or all that affect its result.
        """
        df = self._scan(self._current())
        if where is not None:
            df = df.filter(where)
        if keys is not None:
            df = null_safe_semi_join(df, keys)
        return self._merge(df).select(self.schema.names)

    def _current(self) -> list[_Segment]:
        self._known = _current(self._folder, self._known)
        return self._known

    def _stored_batch(self, batch_id: int) -> _Segment:
        for segment in _iter_segments_newest_first(
            self._folder, lambda number: number <= batch_id
        ):
            if segment.first == segment.last == batch_id and _is_committed(
                self._folder, segment
            ):
                return segment
        raise ValueError(f"batch {batch_id} is older than the newest of {self.path}")

    def _write_part(self, rows: DataFrame, first: int, last: int) -> _Segment:
        segment = _Segment(
            first, last, f"{_get_range_dir(last)}batches={first}_{last}_{uuid4().hex}"
        )
        typed_df = rows.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if self._partition_by:
            typed_df = typed_df.hint("rebalance", *self._partition_by)
        if self._sorted_by:
            typed_df = typed_df.sortWithinPartitions(self._sorted_by)
        writer = typed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            f"{self.path}/{segment.name}", partitionBy=self._partition_by or None
        )
        return segment

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        if not segments:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(nulls).limit(0)
        paths = [f"{self.path}/{segment.name}" for segment in segments]
        # Spark's partition discovery only supports one root path per read.
        path_groups = [[path] for path in paths] if self._partition_by else [paths]
        scans = [
            self.spark.read.schema(self.schema).parquet(*group) for group in path_groups
        ]
        return reduce(DataFrame.unionByName, scans).select(self.schema.names)

    def _compact(self, segments: list[_Segment]) -> None:
        while len(segments) >= FOLDERS_PER_COMPACTION:
            older, candidates = (
                segments[:-FOLDERS_PER_COMPACTION],
                segments[-FOLDERS_PER_COMPACTION:],
            )
            if len({segment.last - segment.first for segment in candidates}) > 1:
                return
            merged_df = self._merge(self._scan(candidates))
            segments = [
                *older,
                self._write_part(merged_df, candidates[0].first, candidates[-1].last),
            ]


class ChangeTable:
    """A keyed table that supports upserts and deletes, keeping the latest change per key.

    ``layout`` declares extra columns that are written only for file sorting and data skipping.
    Read filters may reference them, but they are not returned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sorted_by: str | list[str] | None = None,
        layout: Sequence[str] = (),
    ):
        self._columns = StructType.fromDDL(schema).names
        self._changes = BatchTable(
            spark,
            path,
            ", ".join([schema, *layout, "deleted boolean, batch_id bigint"]),
            merge=lambda changes_df: first_per_group(
                changes_df, keys, [F.desc("batch_id")]
            ),
            sorted_by=sorted_by,
        )

    def next_batch(self) -> int:
        """Return the batch ID that follows the latest committed batch."""
        return self._changes.next_batch()

    def is_larger_than(self, n_bytes: int) -> bool:
        """Return whether a full read would scan more than ``n_bytes``."""
        return self._changes.is_larger_than(n_bytes)

    def write(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert one row per key, or delete the key if the optional ``deleted`` column is true."""
        if batch_id is None:
            batch_id = self.next_batch()
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", F.lit(False))
        self._changes.write(
            changes_df.withColumn("batch_id", F.lit(batch_id)), batch_id
        )

    def read(
        self, where: Column | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, filtered as in ``BatchTable.read``."""
        return (
            self._changes.read(where, keys)
            .filter(~F.col("deleted"))
            .select(self._columns)
        )


def snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows`` and return the stored rows."""
    table = BatchTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the active segment folders of the table at ``path``, oldest first."""
    return [f"{path}/{segment.name}" for segment in _current(Folder(spark, path))]


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the folders that new reads and writes no longer use, for a retention job to delete."""
    folder = Folder(spark, path)
    active_segments = _current(folder)
    latest_batch_id = _next_batch_id(active_segments) - 1
    older = _iter_segments_newest_first(folder, lambda number: number < latest_batch_id)
    return [
        f"{path}/{segment.name}"
        for segment in sorted(older)
        if segment not in active_segments
    ]


def _get_range_dir(number: int) -> str:
    """Return the relative path of the range directory for a batch ID.

    The path has one level per nonzero higher-order digit of the ID in base ``BATCHES_PER_DIRECTORY``.
    """
    range_sizes = [BATCHES_PER_DIRECTORY**power for power in (4, 3, 2, 1)]
    range_starts = dict.fromkeys(number - number % size for size in range_sizes)
    return "".join(f"from_{start}/" for start in range_starts if start)


def _iter_segments_newest_first(
    folder: Folder, batch_filter: Callable[[int], bool], range_dir: str = ""
) -> Iterator[_Segment]:
    """Yield segments, committed or not, whose last batch ID passes ``batch_filter``.

    Among segments that end at the same batch, the one with the widest range comes first.
    """
    names = folder.names(range_dir or ".")
    range_starts = [
        int(match[1]) for match in map(_RANGE_DIR_PATTERN.fullmatch, names) if match
    ]
    for start in filter(batch_filter, sorted(range_starts, reverse=True)):
        yield from _iter_segments_newest_first(
            folder, batch_filter, f"{range_dir}from_{start}/"
        )
    matches = filter(None, map(_SEGMENT_NAME_PATTERN.fullmatch, names))
    segments = [
        _Segment(int(match[1]), int(match[2]), range_dir + match[0])
        for match in matches
    ]
    segments.sort(key=lambda segment: (-segment.last, segment.first))
    yield from (segment for segment in segments if batch_filter(segment.last))


def _current(
    folder: Folder, cached_segments: Sequence[_Segment] = ()
) -> list[_Segment]:
    """Return the committed segments that are not superseded by a wider one, oldest first.

    A segment's predecessors never change, so the search stops at the first cached segment.
    """
    active = []
    for segment in _iter_segments_newest_first(
        folder, lambda number: not active or number < active[0].first
    ):
        if segment in cached_segments:
            return [*cached_segments[: cached_segments.index(segment) + 1], *active]
        if _is_committed(folder, segment):
            active.insert(0, segment)
    return active


def _is_committed(folder: Folder, segment: _Segment) -> bool:
    return folder.holds(f"{segment.name}/_SUCCESS")


def _next_batch_id(segments: list[_Segment]) -> int:
    return segments[-1].last + 1 if segments else 0
