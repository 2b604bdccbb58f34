"""Jobs that identify spelling variants of the same merchant in free-text merchant names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.skew import apply_with_single_shuffle
from tallyworks.operators.spelling import find_best_neighbours


def merchant_key(name: Column) -> Column:
    """Lowercase a name, collapse whitespace and strip a trailing store number like ' #12'."""
    normalised = F.trim(F.regexp_replace(F.lower(name), r"[ \t-\r]+", " "))
    return F.regexp_replace(normalised, r" #[0-9]+\z", "")


def group_name_variants(transactions: DataFrame) -> DataFrame:
    """Group names by ``merchant_key``, with the most common spelling and distinct id count."""
    name = F.col("merchant_name")
    named = transactions.select("id", name).dropna()
    spellings = (
        apply_with_single_shuffle(
            named, ["id"], _name_occurrences, for_hot=_name_occurrences_for_hot_ids
        )
        .groupBy(name)
        .agg(F.sum("n_own").alias("n_own"), F.sum("n_ids").alias("n_ids"))
    )
    return (
        spellings.groupBy(merchant_key(name).alias("merchant_key")).agg(
            F.min_by(name, F.struct(-F.col("n_own"), name)).alias("usual_name"),
            F.count("*").alias("n_spellings"),
            F.sum("n_ids").alias("n_ids"),
        )
        # A filter on the key itself would be pushed down to the scan, and run on every row.
        .filter(merchant_key(F.col("usual_name")) != "")
    )


def match_typos(transactions: DataFrame, min_ratio: int = 5) -> DataFrame:
    """Match each name to the most common name at Levenshtein distance 1.

    The match must have at least ``min_ratio`` times as many distinct ids. Matches are not chained.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or names would match each other both ways"
        )
    named = transactions.filter(F.col("merchant_name").isNotNull())
    name_counts = named.groupBy("merchant_name").agg(
        F.count_distinct("id").alias("n_ids")
    )
    return (
        find_best_neighbours(name_counts, "merchant_name", "n_ids")
        .filter(F.col("neighbour_weight") >= min_ratio * F.col("n_ids"))
        .withColumnsRenamed(
            {"neighbour": "matched_name", "neighbour_weight": "matched_n_ids"}
        )
    )


def _name_occurrences(named: DataFrame) -> DataFrame:
    """Count each id once per spelling in ``n_own`` and once per merchant key in ``n_ids``.

    Merchant keys are expensive, so they are computed only for the few ids with multiple rows.
    """
    name = F.col("merchant_name")
    is_repeated = F.count("*").over(Window.partitionBy("id")) > 1
    previous_name = F.lag(name).over(Window.partitionBy("id", "key").orderBy(name))
    return (
        named.withColumn("is_repeated", is_repeated)
        .withColumn("key", F.when(F.col("is_repeated"), merchant_key(name)))
        .select(
            name,
            (~previous_name.eqNullSafe(name)).cast("int").alias("n_own"),
            previous_name.isNull().cast("int").alias("n_ids"),
        )
    )


def _name_occurrences_for_hot_ids(named: DataFrame) -> DataFrame:
    name, one = F.col("merchant_name"), F.lit(1)
    spellings = named.distinct()
    name_per_key = spellings.groupBy("id", merchant_key(name)).agg(
        F.min(name).alias("merchant_name")
    )
    return spellings.select(name, one.alias("n_own")).unionByName(
        name_per_key.select(name, one.alias("n_ids")), allowMissingColumns=True
    )
