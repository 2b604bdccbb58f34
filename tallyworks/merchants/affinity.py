"""Merchant similarity based on shared customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ranking import top_per_group
from tallyworks.payments.transactions import completed
from tallyworks.sinks.scratch import materialize


def find_similar_merchants(
    transactions: DataFrame, k: int = 5, min_shared: int = 5
) -> DataFrame:
    """Return each merchant's top ``k`` other merchants by Jaccard similarity of their card sets.

    A pair must share at least ``min_shared`` cards. A card used at m merchants generates O(m^2)
    pairs, and a pooled card is used at nearly all of them. Every qualifying pair shares at least
    one card outside the ``min_shared - 1`` most widely used, so these hot cards are excluded from
    the self-join. They are collected per merchant and added to the shared counts afterwards.
    """
    merchant_cards = materialize(
        completed(transactions).select("merchant_name", "card_id").dropna().distinct()
    )
    ranked_cards = (
        merchant_cards.groupBy("card_id").count().orderBy(F.desc("count"), "card_id")
    )
    is_hot_card = F.col("card_id").isin(
        [row["card_id"] for row in ranked_cards.take(min_shared - 1)]
    )
    merchants = materialize(
        merchant_cards.groupBy("merchant_name")
        .agg(
            F.count("*").alias("n"),
            F.collect_list(F.when(is_hot_card, F.col("card_id"))),
        )
        .filter(F.col("n") >= min_shared)
        .withColumn("id", F.monotonically_increasing_id())
        .toDF("merchant_name", "n", "busy", "id")
    )
    with_merchant_ids = lookup_join(
        merchant_cards.filter(~is_hot_card), merchants, ["merchant_name"], "inner"
    )
    pairs = _count_pairs(materialize(with_merchant_ids.select("card_id", "id")))

    other_merchants = merchants.toDF(
        "other_merchant", "other_n", "other_busy", "other_id"
    )
    n_shared = F.col("n_counted") + F.size(F.array_intersect("busy", "other_busy"))
    similarity = n_shared / (F.col("n") + F.col("other_n") - n_shared)
    name_cols = ["merchant_name", "other_merchant"]
    symmetric_pairs = F.stack(F.lit(2), *name_cols, *reversed(name_cols))
    scored_pairs = (
        pairs.join(merchants, "id")
        .join(other_merchants, "other_id")
        .filter(n_shared >= min_shared)
        .select(
            symmetric_pairs.alias(*name_cols),
            n_shared.alias("n_shared"),
            similarity.alias("similarity"),
        )
    )
    top_matches = top_per_group(
        scored_pairs, ["merchant_name"], [F.desc("similarity"), "other_merchant"], k
    )
    return top_matches.select(
        "merchant_name", "place", "other_merchant", "n_shared", "similarity"
    )


def _count_pairs(merchant_cards: DataFrame) -> DataFrame:
    pairs = lookup_join(
        merchant_cards,
        merchant_cards.withColumnRenamed("id", "other_id"),
        ["card_id"],
        "inner",
    )
    canonical_pairs = pairs.filter(F.col("id") < F.col("other_id"))
    return canonical_pairs.groupBy("id", "other_id").agg(
        F.count("*").alias("n_counted")
    )
