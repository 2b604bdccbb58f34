"""Temporal reachability using breadth-first search over time-respecting paths."""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import MAX_BROADCAST_ROWS, Probe, prepared_for_joins
from tallyworks.session import cached
from tallyworks.sinks.scratch import materialize, materialize_with_metrics

# Compact the arrivals into one table at this interval to keep query plans small.
_HOPS_PER_COMPACTION = 8

_FEW_ROWS = 100

_MIN_TIME = -(2**63)

log = logging.getLogger(__name__)


def find_reachable(transfers: DataFrame, sources: DataFrame) -> DataFrame:
    """Find all vertices reachable from ``sources`` via transfers with non-decreasing times.

    ``transfers`` has a ``time`` column and ``senders`` and ``receivers`` arrays; a transfer
    connects every sender to every receiver. ``sources`` has a ``vertex`` column. Returns the
    reachable non-source vertices with their minimum ``hops`` and earliest arrival ``time``, which
    may come from different paths.

    Each hop expands only vertices whose earliest arrival just improved, and joins on the transfer
    id to avoid a cross product of senders and receivers. A small frontier skips stored blocks with
    no matching vertex and writes no table, so narrow chains are cheap. Once the visited set is very
    large, a hop shuffles only the vertices it revisits, unless its candidates are too many to
    broadcast.
    """
    transfers = materialize(
        transfers.withColumn("transfer", F.monotonically_increasing_id())
    )
    departures = transfers.select(
        F.explode("senders").alias("vertex"), F.col("time").alias("leaves"), "transfer"
    )
    destinations = (
        transfers.drop("senders")
        .repartition("transfer")
        .sortWithinPartitions("transfer")
    )
    with prepared_for_joins(departures, "vertex") as join_departures, cached(
        destinations
    ):
        return _search(sources, join_departures, destinations)


def _search(
    sources: DataFrame, join_departures: Probe, destinations: DataFrame
) -> DataFrame:
    initial_frontier = sources.select(
        "vertex", F.lit(0).alias("hops"), F.lit(_MIN_TIME).alias("time")
    )
    frontier, frontier_size = _materialise_frontier(initial_frontier, may_be_few=True)
    arrivals, n_arrivals = frontier, frontier_size
    for hops in count(1):
        is_small = frontier_size <= _FEW_ROWS
        outgoing = _prune_by_keys(
            join_departures(frontier), frontier, "vertex", is_small
        )
        traversed = outgoing.filter(F.col("leaves") >= F.col("time")).select("transfer")
        traversed, is_small = _localise_if_small(traversed, is_small)
        incoming = _prune_by_keys(destinations, traversed, "transfer", is_small).join(
            traversed, "transfer", "semi"
        )
        candidates = incoming.select(F.explode("receivers").alias("vertex"), "time")
        candidates, is_small = _localise_if_small(candidates, is_small)
        visited = _prune_by_keys(arrivals, candidates, "vertex", is_small)
        if not is_small and n_arrivals > MAX_BROADCAST_ROWS:
            visited, candidates = _prune_arrivals_and_candidates(visited, candidates)
        frontier, frontier_size = _materialise_frontier(
            _improved(visited, candidates, hops), is_small
        )
        log.info("hop %d: %d vertices to go on from", hops, frontier_size)
        if not frontier_size:
            return _aggregate_arrivals(arrivals).filter(F.col("hops") > 0)
        arrivals = arrivals.unionByName(frontier)
        n_arrivals = n_arrivals + frontier_size
        if hops % _HOPS_PER_COMPACTION == 0:
            arrivals = materialize(
                _aggregate_arrivals(arrivals).sortWithinPartitions("vertex")
            )


def _localise_if_small(df: DataFrame, may_be_few: bool) -> tuple[DataFrame, bool]:
    """Convert ``df`` to a local relation if small; return it and whether it was converted."""
    if may_be_few and len(head := df.limit(_FEW_ROWS + 1).toArrow()) <= _FEW_ROWS:
        return df.sparkSession.createDataFrame(head, df.schema), True
    return df, False


def _materialise_frontier(
    frontier: DataFrame, may_be_few: bool
) -> tuple[DataFrame, int]:
    """Truncate the frontier's lineage and return the frontier with its row count."""
    frontier, is_small = _localise_if_small(frontier, may_be_few)
    if is_small:
        return frontier, len(frontier.collect())
    materialized, metrics = materialize_with_metrics(frontier, n=F.count("*"))
    return materialized, metrics["n"]


def _prune_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, is_small: bool
) -> DataFrame:
    """If ``keys_df`` is small, filter ``df`` to its keys using predicate pushdown."""
    return (
        df.filter(F.col(key).isin([row[key] for row in keys_df.collect()]))
        if is_small
        else df
    )


def _prune_arrivals_and_candidates(
    arrivals: DataFrame, offers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the arrivals to compare against, and the earliest candidate for each vertex."""
    earliest = offers.groupBy("vertex").agg(F.min("time").alias("time"))
    earliest, metrics = materialize_with_metrics(earliest, n=F.count("*"))
    if metrics["n"] <= MAX_BROADCAST_ROWS:
        arrivals = arrivals.join(
            F.broadcast(earliest.select("vertex")), "vertex", "semi"
        )
    return arrivals, earliest


def _aggregate_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("vertex").agg(
        F.min("hops").alias("hops"), F.min("time").alias("time")
    )


def _improved(arrivals: DataFrame, offers: DataFrame, hops: int) -> DataFrame:
    """Return the candidates that reach an unvisited vertex or improve its earliest arrival."""
    visited = arrivals.select("vertex", F.col("time").alias("known"))
    return (
        offers.unionByName(visited, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(F.min("time").alias("time"), F.min("known").alias("known"))
        .filter(F.col("known").isNull() | (F.col("time") < F.col("known")))
        .select("vertex", F.lit(hops).alias("hops"), "time")
    )
