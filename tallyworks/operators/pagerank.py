"""PageRank with a guaranteed relative error bound for every vertex."""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import Probe, lookup_join, prepared_for_joins
from tallyworks.sinks.scratch import materialize, materialize_with_metrics

# Power iterations per Spark action; a multiple of the common cycle lengths.
_STEPS_PER_ROUND = 6

# Extrapolation speeds up convergence but does not guarantee it, so later rounds skip it.
_EXTRAPOLATION_ROUNDS = 6

# Relative score change treated as noise, since floating-point sums depend on summation order.
_NOISE_FLOOR = 1e-7

log = logging.getLogger(__name__)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank for a graph of distinct ``(source, target)`` edges.

    Returns ``vertex``, ``n_in``, ``n_out`` and ``score``. Dangling vertices distribute their score
    to all vertices. Scores sum to 1, and each has a relative error of at most ``tolerance``.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    edges = materialize(edges.select("source", "target"))
    vertices, metrics = materialize_with_metrics(
        _compute_degrees(edges), n=F.count("*")
    )
    if not metrics["n"]:
        return vertices.select("vertex", "n_in", "n_out", F.lit(0.0).alias("score"))
    with prepared_for_joins(
        materialize(_transition_weights(edges, vertices, damping)), "id"
    ) as join_weights:
        scores = _iterate(vertices.select("id"), join_weights, damping, tolerance)
    return vertices.join(scores, "id").select("vertex", "n_in", "n_out", "score")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("end", "vertex")
    )
    return (
        endpoints.groupBy("vertex")
        .agg(
            F.count_if(F.col("end") == 1).alias("n_in"),
            F.count_if(F.col("end") == 0).alias("n_out"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )


def _transition_weights(
    edges: DataFrame, vertices: DataFrame, damping: float
) -> DataFrame:
    """Return damped weights from ``id`` to ``target_id``, plus a zero-weight self-loop per vertex."""
    sources = vertices.select(
        F.col("vertex").alias("source"),
        "id",
        F.try_divide(F.lit(damping), "n_out").alias("share"),
    )
    targets = vertices.select(
        F.col("vertex").alias("target"), F.col("id").alias("target_id")
    )
    indexed_edges = lookup_join(edges, sources, ["source"], "inner")
    indexed_edges = lookup_join(
        indexed_edges, targets, ["target"], "inner", sized_by=edges
    )
    return indexed_edges.select("id", "target_id", "share").union(
        vertices.select("id", "id", F.lit(0))
    )


def _iterate(
    vertices: DataFrame, join_weights: Probe, damping: float, tolerance: float
) -> DataFrame:
    """Iteratively solve score = 1 + inflow, then normalize the scores to sum to 1.

    If an iteration changes no score by more than e, each has a relative error of at most e.
    Normalization can double that error.
    """
    score, delta = F.col("score"), F.col("gain")
    scores = vertices.withColumns({"score": F.lit(1.0), "gain": F.lit(0.0)})
    for round_num in count(1):
        updated = scores
        for _ in range(_STEPS_PER_ROUND):
            updated = _step(updated, join_weights)
        updated, metrics = materialize_with_metrics(
            updated.join(scores.toDF("id", "old_score", "old_gain"), "id"),
            total=F.sum(score),
            mean_gain=F.avg(delta),
            movement=F.max(F.abs(delta) - _NOISE_FLOOR * score),
        )
        log.info("spell %d: scores still move by %.2g", round_num, metrics["movement"])
        if metrics["movement"] <= 0.45 * tolerance:
            return updated.select("id", (score / metrics["total"]).alias("score"))
        next_score = (
            _extrapolate_scores(damping, metrics["mean_gain"])
            if round_num <= _EXTRAPOLATION_ROUNDS
            else score
        )
        scores = updated.select("id", next_score.alias("score"), delta)


def _step(scores: DataFrame, join_weights: Probe) -> DataFrame:
    """Run one power iteration, returning each vertex's new ``score`` and its change as ``gain``."""
    next_score = 1 + F.sum(F.col("score") * F.col("share"))
    current_score = F.max(F.when(F.col("share") == 0, F.col("score")))
    return (
        join_weights(scores.select("id", "score").hint("merge"))
        .groupBy(F.col("target_id").alias("id"))
        .agg(next_score.alias("score"), (next_score - current_score).alias("gain"))
    )


def _extrapolate_scores(damping: float, mean_delta: float) -> Column:
    """Extrapolate the scores to remove the two slowest-decaying error components.

    In a closed cycle, a score's delta decays by exactly the damping factor per iteration, so it
    can be summed as a geometric series (Haveliwala et al., "Computing PageRank using Power
    Extrapolation", 2003). The total score also grows until the mass lost equals the mass added;
    rescaling moves it to that equilibrium.
    """
    score = F.col("score")
    delta = F.col("gain")
    decay = damping**_STEPS_PER_ROUND
    in_closed_cycle = F.abs(delta - decay * F.col("old_gain")) < 0.1 * F.abs(delta)
    extrapolated = F.when(
        in_closed_cycle, (score - decay * F.col("old_score")) / (1 - decay)
    ).otherwise(score)
    return 1 + (extrapolated - 1) / (1 - min(mean_delta, decay))
