"""Find strings within edit distance 1 without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.skew import get_shuffle_partitions
from tallyworks.sinks.scratch import checkpoint

# Patterns are generated from chunks of this many characters; the rest of the string is hashed.
PIECE_LENGTH = 32


def find_best_neighbours(df: DataFrame, text: str, weight: str) -> DataFrame:
    """Match each distinct string to the highest-weight string within edit distance 1.

    Strings that are their own best match are omitted. An edit inserts, deletes or substitutes one
    code point. Ties in ``weight`` go to the string that sorts first.
    Returns ``text``, ``weight``, ``neighbour`` and ``neighbour_weight``.

    Two strings are within one edit if and only if they share a pattern: a string with one wildcard
    matching zero or one character. It is therefore enough to find the best string per pattern.
    A pattern matches at most one string per code point, so it always fits in one task.
    """
    ranked = checkpoint(
        df.select(text, weight)
        .orderBy(F.desc(weight), text)
        .withColumn("rank", F.monotonically_increasing_id())
    )
    # Each string explodes into dozens of patterns, so even small inputs benefit from every core.
    repartitioned = ranked.repartition(get_shuffle_partitions(df.sparkSession), "rank")
    pattern_window = Window.partitionBy("around", "hole", "piece")
    best_matches = checkpoint(
        _deletion_patterns(repartitioned, F.col(text))
        .select("rank", F.min("rank").over(pattern_window).alias("best"))
        .filter(F.col("best") < F.col("rank"))
        .groupBy("rank")
        .agg(F.min("best").alias("best"))
    )
    neighbours = ranked.toDF("neighbour", "neighbour_weight", "best")
    return (
        lookup_join(best_matches, neighbours, ["best"], "inner")
        .join(ranked, "rank")
        .select(text, weight, "neighbour", "neighbour_weight")
    )


def _deletion_patterns(ranked: DataFrame, text: Column) -> DataFrame:
    """Generate every deletion of 0 or 1 characters, as its position and the remaining text."""
    start = F.col("start")
    n_deleted = F.col("cut")
    offset = F.col("offset")
    chunk = F.col("piece")
    length = F.length(text)
    context = F.concat(
        F.left(text, start), F.substr(text, start + PIECE_LENGTH + n_deleted + 1)
    )
    chunks = (
        ranked.withColumn(
            "cut", F.explode(F.sequence(F.lit(0), F.least(length, F.lit(1))))
        )
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), length - n_deleted, F.lit(PIECE_LENGTH))),
        )
        .select(
            "rank",
            "start",
            "cut",
            F.when(context != "", F.unhex(F.sha2(context, 256))).alias("around"),
            F.substr(text, start + 1, n_deleted + PIECE_LENGTH).alias("piece"),
        )
    )
    last_offset = F.least(F.length(chunk) - n_deleted, F.lit(PIECE_LENGTH - 1))
    return chunks.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), last_offset))
    ).select(
        "rank",
        "around",
        (start + offset).alias("hole"),
        F.concat(F.left(chunk, offset), F.substr(chunk, offset + n_deleted + 1)).alias(
            "piece"
        ),
    )
