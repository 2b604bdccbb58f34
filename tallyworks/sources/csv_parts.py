"""Parallel reads of large CSV files with multiline records.

Spark reads such a file in a single task because it cannot tell whether a split starts inside a
quoted field. The quote count of the preceding splits determines this, so a large file is first
rewritten to the shared folder as part files that end on record boundaries and repeat the header.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyworks.files import Folder
from tallyworks.sinks.scratch import new_scratch_path, materialize

# Any other suffix may indicate compression, and a compressed file must be read from its start.
_UNCOMPRESSED_SUFFIXES = {"", ".csv", ".txt"}

# Matches an optional byte order mark, any empty lines, and the first record with its line ending.
_HEADER_PATTERN = re.compile(
    rb'(?:\xef\xbb\xbf)?+[\r\n]*+(?:[^"\r\n]++|"[^"]*+")++(?:\r?\n|\r(?!\Z))'
)
_MAX_HEADER_BYTES = 1 << 20

_SPLIT_ASSIGNMENT_SCHEMA = "_file string, _split long, _part int, _open_part int, _closed_at long, _header binary"


def read_multiline(
    spark: SparkSession, path: str, options: Mapping[str, object]
) -> DataFrame:
    """Read CSV with Spark's ``multiLine`` parser, assuming a header and quotes escaped by doubling.

    Files no larger than ``spark.sql.files.maxPartitionBytes`` are read in place.
    """

    def read(location: str, schema=None) -> DataFrame:
        return spark.read.options(**options).csv(location, schema, multiLine=True)

    source_df = read(path)
    headers = _read_large_file_headers(spark, path)
    if not headers:
        return source_df
    file_path = F.col("_metadata.file_path")
    result_df = source_df.filter(~file_path.isin(list(headers)))
    for line_sep in "\n\r":
        if files := [
            name
            for name, header in headers.items()
            if header.endswith(line_sep.encode())
        ]:
            lines_df = spark.read.text(path, lineSep=line_sep).filter(
                file_path.isin(files)
            )
            result_df = result_df.union(
                read(_write_parts(lines_df, headers, line_sep), source_df.schema)
            )
    return result_df


def _read_large_file_headers(spark: SparkSession, path: str) -> dict[str, bytes]:
    """Return the raw header bytes of each splittable file that exceeds the partition size."""
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    large_files_df = (
        spark.read.format("binaryFile").load(path).filter(F.col("length") > max_bytes)
    )
    headers = {}
    for location, file_path in large_files_df.select(
        "path", "_metadata.file_path"
    ).collect():
        if PurePosixPath(location).suffix.lower() in _UNCOMPRESSED_SUFFIXES:
            folder, _, name = location.rpartition("/")
            if header_match := _HEADER_PATTERN.match(
                Folder(spark, f"{folder}/").head(name, _MAX_HEADER_BYTES)
            ):
                headers[file_path] = header_match[0]
    return headers


def _write_parts(
    text_df: DataFrame, headers: Mapping[str, bytes], line_sep: str
) -> str:
    """Write a part file for each split of a text scan and return the output folder."""
    spark = text_df.sparkSession
    partition_columns = text_df.columns[1:]
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    metadata_columns = {
        "_file": F.col("_metadata.file_path"),
        "_split": F.col("_metadata.file_block_start"),
        "_line": F.monotonically_increasing_id(),
        "_is_odd": n_quotes % 2 == 1,
    }
    # Materialize, because a second scan may be split differently if executors are added or removed.
    lines_df = materialize(text_df.withColumns(metadata_columns))
    splits_df = lines_df.groupBy("_file", "_split").agg(
        F.count_if("_is_odd"), F.min(F.when(F.col("_is_odd"), F.col("_line")))
    )
    assignments = list(_assign_splits_to_parts(splits_df.collect(), headers))
    assignments_df = spark.createDataFrame(assignments, _SPLIT_ASSIGNMENT_SCHEMA)

    is_before_close = F.col("_closed_at").isNull() | (
        F.col("_line") <= F.col("_closed_at")
    )
    part_id = F.coalesce(F.when(is_before_close, F.col("_open_part")), F.col("_part"))
    assigned_lines_df = lines_df.join(
        F.broadcast(assignments_df.drop("_header")), ["_file", "_split"]
    )
    headers_df = (
        assignments_df.dropna(subset="_header")
        .join(lines_df.select("_file", *partition_columns).distinct(), "_file")
        .select(
            "_part", F.col("_header").cast("string").alias("value"), *partition_columns
        )
    )
    output_dir = new_scratch_path(spark, "csv_parts")
    (
        assigned_lines_df.withColumn("_part", part_id)
        .unionByName(headers_df, allowMissingColumns=True)
        .repartitionById(len(assignments), "_part")
        .sortWithinPartitions(*partition_columns, F.asc_nulls_first("_split"), "_line")
        .select(text_df.columns)
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(partition_columns)
        .text(output_dir, lineSep=line_sep)
    )
    return output_dir


def _assign_splits_to_parts(
    splits: Iterable[Row], headers: Mapping[str, bytes]
) -> Iterator[tuple]:
    """Yield each split's part ID, the part ID and last line of any open record, and the header.

    Only the first and last lines of a multiline record have an odd number of quotes. An open record
    therefore starts in the most recent split with such a line and ends at the next such line.
    """
    for index, (file_path, offset, n_odd_lines, first_odd_line) in enumerate(
        sorted(splits)
    ):
        header = headers[file_path] if offset >= len(headers[file_path]) else None
        if offset == 0:
            part_id, open_part_id = index, None
        elif header:
            part_id = index
        yield file_path, offset, part_id, open_part_id, first_odd_line, header
        if n_odd_lines:
            ends_open = (n_odd_lines + (open_part_id is not None)) % 2
            open_part_id = part_id if ends_open else None
