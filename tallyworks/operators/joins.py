"""Skew-resistant joins and null-safe joins."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.skew import hot_group_predicate, salt_columns
from tallyworks.session import cached

MAX_BROADCAST_ROWS = 1_000_000

Probe = Callable[[DataFrame], DataFrame]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size with one row per key, salting hot keys.

    If given, ``sized_by`` is used to detect skew. It should have the same hot keys and be cheaper
    to compute, such as ``rows`` before a shuffle.
    """
    is_hot = hot_group_predicate(rows if sized_by is None else sized_by, keys)
    if is_hot is None:
        return rows.join(table, list(keys), how)
    salt, all_salts = salt_columns(rows, is_hot)
    salted = rows.withColumn("_salt", salt)
    replicated = table.withColumn("_salt", all_salts)
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_small(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a narrow table by broadcast, falling back to ``lookup_join`` above ``max_rows``."""
    if table.offset(max_rows).isEmpty():
        return rows.join(F.broadcast(table), list(keys), "left")
    return lookup_join(rows, table, keys)


@contextmanager
def prepared_for_joins(rows: DataFrame, key: str) -> Iterator[Probe]:
    """Yield a reusable function that inner-joins ``rows`` to a table with one row per ``key``.

    ``rows`` is salted, partitioned, sorted and cached once, so each join in a loop shuffles only
    the other table.
    """
    is_hot = hot_group_predicate(rows, [key])
    keys = [key]
    if is_hot is not None:
        salt, all_salts = salt_columns(rows, is_hot)
        rows, keys = rows.withColumn("_salt", salt), [key, "_salt"]

    def probe(table: DataFrame) -> DataFrame:
        replicated = table if is_hot is None else table.withColumn("_salt", all_salts)
        return prepared.join(replicated, keys).drop("_salt")

    with cached(rows.repartition(*keys).sortWithinPartitions(*keys)) as prepared:
        # Materialise the cache so that the planner knows its partitioning and does not reshuffle it.
        prepared.write.format("noop").mode("append").save()
        yield probe


def null_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match a row of ``keys`` on all its columns, treating nulls as equal."""
    return _match(rows, keys, "left_semi")


def null_safe_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match no row of ``keys`` on all its columns, treating nulls as equal."""
    return _match(rows, keys, "left_anti")


def _match(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    aliases = {name: f"_other_{name}" for name in keys.columns}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(keys.withColumnsRenamed(aliases), conditions, how)
