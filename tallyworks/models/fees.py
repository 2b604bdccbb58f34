"""Fee prediction for ledger transactions."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.ledger.records import RECORD_KEY, entries, deduplicate_entries
from tallyworks.models.classification import TEST, TRAIN
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordered import with_rolling_aggregates, with_position
from tallyworks.sinks.scratch import checkpoint

# Typical sizes in bytes of a transaction's fixed overhead, one input and one output.
FRAME_BYTES = 10
INPUT_BYTES = 148
OUTPUT_BYTES = 34

RECENT_BLOCKS = 5


def log_size() -> Column:
    """Return the log of a record's estimated size in bytes, on which fees are based."""
    return F.ln(
        FRAME_BYTES
        + INPUT_BYTES * F.col("n_inputs")
        + OUTPUT_BYTES * F.col("n_outputs")
    )


def predict_fees(pages: DataFrame, train_percent: int = 80) -> DataFrame:
    """Predict ``expected_fee`` for each fee-paying transaction, holding out the latest blocks.

    The log fee is regressed on the transaction's size, its input and output counts, and the fee
    rate per byte in the preceding blocks. Features use no fees from the transaction's own block.
    """
    fee_records = checkpoint(
        deduplicate_entries(entries(pages))
        .filter(F.col("fee") > 0)
        .select(*RECORD_KEY, "fee", "n_inputs", "n_outputs")
    )
    recent_fee_rate = F.col("recent_price")
    features = F.array(
        log_size(),
        F.log1p("n_inputs"),
        F.log1p("n_outputs"),
        F.zeroifnull(recent_fee_rate),
        recent_fee_rate.isNull().cast("double"),
    )
    examples = lookup_join(
        fee_records, _block_features(fee_records, train_percent), ["block_height"]
    ).withColumns({"features": array_to_vector(features), "label": F.ln("fee")})
    if fee_records.isEmpty():
        predictions = examples.withColumn("prediction", F.lit(0.0))
    else:
        estimator = LinearRegression(solver="normal", regParam=1e-4)
        predictions = estimator.fit(examples.filter(F.col("split") == TRAIN)).transform(
            examples
        )
    return predictions.select(
        *RECORD_KEY, "split", "fee", F.exp("prediction").alias("expected_fee")
    )


def _block_features(fee_records: DataFrame, train_percent: int) -> DataFrame:
    """Return each block's split and the preceding blocks' median log fee rate (robust to spikes)."""
    fee_rates = fee_records.groupBy("block_height").agg(
        F.avg(F.ln("fee") - log_size()).alias("price")
    )
    blocks = with_position(fee_rates, ["block_height"])
    is_train = 100 * F.col("position") < train_percent * fee_rates.count()
    recent_rates = with_rolling_aggregates(
        blocks, RECENT_BLOCKS, {"recent_price": F.percentile("price", 0.5)}
    )
    split = F.when(is_train, TRAIN).otherwise(TEST).alias("split")
    return checkpoint(recent_rates.select("block_height", "recent_price", split))
