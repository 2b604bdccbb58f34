"""Card cancellation prediction from first-month activity. Days count from the order date."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.cards.instances import get_latest_instances
from tallyworks.cards.shipping import DELIVERED, RETURNED, SHIPPED
from tallyworks.functions.times import to_day, days_between
from tallyworks.models.classification import TEST, TRAIN, with_predicted_probability
from tallyworks.payments.transactions import DECLINED
from tallyworks.sinks.scratch import checkpoint

OBSERVED_DAYS = 30
HORIZON_DAYS = 180
MIN_TRAIN_AGE_DAYS = 300

_SHIPPING_EVENTS = [SHIPPED, DELIVERED, RETURNED]
_EVENTS = ["made", "activated", "used", DECLINED, *_SHIPPING_EVENTS]


def score_cancellations(
    cards: DataFrame, instances: DataFrame, shipping: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Predict the probability of cancellation by day 180 for cards not cancelled by day 30.

    Cards at least 300 days old form the training set, and those 180 to 299 days old the test set.
    Cards 30 to 179 days old are 'new' and have no label yet. Features use no events after day 30.
    """
    order_dates = cards.select(
        F.col("id").alias("card_id"), to_day("creation_date").alias("ordered")
    )
    early_events = _aggregate_early_events(
        order_dates, _count_daily_events(instances, shipping, transactions)
    )
    features = _feature_columns()
    labelled = _label_cards(order_dates, instances)
    examples = checkpoint(
        labelled.join(early_events, "card_id", "left")
        .withColumns(features)
        .select(*labelled.columns, *features)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return with_predicted_probability(examples, assembler, prior_deviation=2.0).drop(
        *features
    )


def _label_cards(order_dates: DataFrame, instances: DataFrame) -> DataFrame:
    age = F.col("age")
    lifetime = days_between("ordered", "deactivation_date")
    split = (
        F.when(age >= MIN_TRAIN_AGE_DAYS, TRAIN)
        .when(age >= HORIZON_DAYS, TEST)
        .otherwise("new")
    )
    label = F.when(
        age >= HORIZON_DAYS, F.coalesce(lifetime <= HORIZON_DAYS, F.lit(False))
    )
    as_of_date = order_dates.select(F.max("ordered")).scalar()
    return (
        order_dates.withColumn("age", days_between("ordered", as_of_date))
        .join(get_latest_instances(instances), "card_id", "left")
        .filter(
            (age >= OBSERVED_DAYS) & (lifetime.isNull() | (lifetime > OBSERVED_DAYS))
        )
        .select("card_id", split.alias("split"), label.alias("label"))
    )


def _count_daily_events(
    instances: DataFrame, shipping: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count events per card, kind and day. Pre-aggregating limits join skew from busy cards."""

    def to_events(df: DataFrame, key: str, kind: Column, time_col: str) -> DataFrame:
        return df.select(
            key, kind.alias("kind"), to_day(time_col).alias("day"), F.lit(1).alias("n")
        )

    def count_events(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key, "kind", "day").agg(F.sum("n").alias("n"))

    status = F.col("status")
    shipping_events = to_events(
        shipping.filter(status.isin(_SHIPPING_EVENTS)),
        "card_instance_id",
        status,
        "creation_date",
    )
    instance_to_card = instances.select(
        F.col("id").alias("card_instance_id"), "card_id"
    )
    transaction_kind = F.when(status == DECLINED, DECLINED).otherwise("used")
    return count_events(
        count_events(shipping_events, "card_instance_id")
        .join(instance_to_card, "card_instance_id")
        .drop("card_instance_id")
        .unionByName(to_events(instances, "card_id", F.lit("made"), "creation_date"))
        .unionByName(
            to_events(instances, "card_id", F.lit("activated"), "activation_date")
        )
        .unionByName(to_events(transactions, "card_id", transaction_kind, "tx_date")),
        "card_id",
    )


def _aggregate_early_events(
    order_dates: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Return the count and first day of each event kind per card in the observation window."""
    days_since_order = days_between("ordered", "day")
    return (
        daily_counts.join(order_dates, "card_id")
        .filter(days_since_order <= OBSERVED_DAYS)
        .groupBy("card_id")
        .pivot("kind", _EVENTS)
        .agg(
            F.sum("n").alias("count"),
            F.min(F.greatest(days_since_order, F.lit(0))).alias("day"),
        )
    )


def _feature_columns() -> dict[str, Column]:
    features = {}
    for kind in _EVENTS:
        features[f"was_{kind}"] = F.col(f"{kind}_count").isNotNull().cast("double")
        features[f"often_{kind}"] = F.log1p(F.zeroifnull(f"{kind}_count"))
        features[f"weeks_until_{kind}"] = F.zeroifnull(f"{kind}_day") / 7
    return features
