"""Jobs that fit and apply the models on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.models.anomalies import score_anomalies
from tallyworks.models.cancellations import score_cancellations
from tallyworks.models.declines import score_declines
from tallyworks.models.fees import predict_fees
from tallyworks.models.segments import segment_cards
from tallyworks.sources.schemas import CARD_TABLES
from tallyworks.sources.tables import read_table, read_tables


def decline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each transaction's decline probability, holding out the latest 90 days."""
    return score_declines(
        *read_tables(spark, data_dir, "card_transactions", "usd_rates")
    )


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each card's probability of cancellation within 180 days from its first 30 days."""
    return score_cancellations(*read_tables(spark, data_dir, *CARD_TABLES))


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into four segments by spending behaviour."""
    return segment_cards(
        *read_tables(spark, data_dir, "card_transactions", "usd_rates")
    )


def fee_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ledger transaction's fee, holding out the latest 20 percent of blocks."""
    return predict_fees(read_table(spark, data_dir, "block_pages"))


def ledger_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger transaction's anomaly score and top contributing feature."""
    return score_anomalies(read_table(spark, data_dir, "block_pages"))
