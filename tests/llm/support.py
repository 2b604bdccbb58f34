"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "id row count token shard kind block bucket buckets size key words position found findings "
    "score kept epoch weight n_tokens spans start end index length part own seed draw fingerprint"
).split()

_SEPARATORS = [" "] * 12 + ["  ", "\n", "\t", " \r\n", "\x0b", "\x0c"]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES}
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def random_words(rng: Random, n: int, distinct: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(distinct)}" for _ in range(n)]


def join_with_random_whitespace(rng: Random, words: Iterable[str]) -> str:
    return "".join(word + rng.choice(_SEPARATORS) for word in words)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null or blank text, unusual whitespace and extreme, null or duplicate ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "no break   wide \U0001f600 É é nul\x00byte " + "x" * 100),
        (2**63 - 1, "highest id"),
        (-(2**63), "lowest id"),
        (None, "a row without an id"),
        (9005, "said twice"),
        (9005, "said twice"),
        (9005, "another text"),
    ]


def max_text_by_id(rows: Iterable[tuple]) -> dict:
    """Return the lexicographically largest text for each non-null id."""
    rows_with_id = [row for row in rows if row[0] is not None]
    return dict(
        sorted(rows_with_id, key=lambda row: (row[0], row[1] is not None, row[1]))
    )


def collect_by_key(df: DataFrame) -> dict:
    """Collect rows as dictionaries keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[df.columns[0]]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def compute_degrees_and_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict:
    """Map each id to its degree and the minimum id in its connected component."""
    component_ids = {id: id for id in ids}
    degrees = dict.fromkeys(component_ids, 0)
    for a, b in edges:
        degrees[a] += 1
        degrees[b] += 1
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return {id: (degrees[id], component_ids[id]) for id in component_ids}
