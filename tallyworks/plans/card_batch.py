"""Batch job that builds the five card reports from CSV exports and an exchange rate document."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyworks.cards import cancellation, lifecycle
from tallyworks.functions.times import days_between
from tallyworks.merchants import counts
from tallyworks.payments import spending
from tallyworks.rates.replies import read_rate_document
from tallyworks.session import run_concurrently
from tallyworks.sinks.catalog import publish, publish_all, read_published
from tallyworks.sinks.tables import snapshot
from tallyworks.sources.csv_exports import read_export_folder
from tallyworks.sources.schemas import EXPORT_SCHEMAS

RATE_DOCUMENT = "rates.json"
REPORTS = (
    "card_lifecycle",
    "slow_cards",
    "cancelled_cards",
    "tx_by_merchant_status",
    "top_spenders",
)


def read_inputs(
    spark: SparkSession,
    export_dir: str,
    *,
    rates: str | None = None,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Read the CSV exports, keyed by file stem, and the rate document as ``usd_rates``.

    ``rates`` is the path or URL of the rate document, if it is not in ``export_dir``.
    """
    tables = read_export_folder(spark, export_dir, multiline=multiline)
    if missing := [f"{stem}.csv" for stem in EXPORT_SCHEMAS if stem not in tables]:
        raise FileNotFoundError(f"{export_dir} lacks {', '.join(missing)}")
    return {
        **tables,
        "usd_rates": read_rate_document(
            spark, rates or f"{export_dir}/{RATE_DOCUMENT}"
        ),
    }


def run(
    spark: SparkSession,
    export_dir: str,
    output: str,
    *,
    rates: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Publish the five reports under ``output`` and return their control totals.

    All exports are fully parsed and staged as Parquet first, so a malformed line fails the run
    before any report changes and no input is parsed twice. Each report is then replaced
    atomically, which makes reruns safe, even after an interruption. Control totals are collected
    during the write.
    """
    inputs = read_inputs(spark, export_dir, rates=rates, multiline=multiline)
    loads = [
        partial(snapshot, df, f"{output}/inputs/{stem}") for stem, df in inputs.items()
    ]
    tables = dict(zip(inputs, run_concurrently(spark, *loads), strict=True))

    observations = {name: Observation() for name in REPORTS}
    base_reports = {
        name: _observe_totals(name, df, observations[name])
        for name, df in _build_base_reports(tables).items()
    }
    reports = dict(zip(base_reports, publish_all(base_reports, output), strict=True))
    slow_cards = lifecycle.find_slow_start_cards(reports["card_lifecycle"])
    publish(
        _observe_totals("slow_cards", slow_cards, observations["slow_cards"]),
        "slow_cards",
        output,
    )
    return reduce(
        DataFrame.union,
        [_control_total_row(spark, name, observations[name]) for name in REPORTS],
    )


def build_reports(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the five reports, keyed by name, from ``read_inputs`` tables without writing them."""
    reports = _build_base_reports(tables)
    return {
        **reports,
        "slow_cards": lifecycle.find_slow_start_cards(reports["card_lifecycle"]),
    }


def preview(
    spark: SparkSession, output: str, report_name: str, limit: int = 10
) -> DataFrame:
    """Return a published report's first rows, in rank order for rankings, else by ``card_id``."""
    ranking_orders = {
        "tx_by_merchant_status": counts.busiest_first(),
        "top_spenders": spending.spend_ranking_order(),
    }
    order_by = ranking_orders.get(report_name, ["card_id"])
    return read_published(spark, report_name, output).orderBy(*order_by).limit(limit)


def _build_base_reports(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    instances = tables["card_instance"]
    transactions = tables["transactions"]
    return {
        "card_lifecycle": lifecycle.build_milestones(
            tables["card"], instances, tables["card_instance_shipping"], transactions
        ),
        "cancelled_cards": cancellation.get_cancelled_cards(instances),
        "tx_by_merchant_status": counts.by_merchant_and_status(transactions),
        "top_spenders": spending.top_cards(transactions, tables["usd_rates"]),
    }


def _observe_totals(
    report_name: str, df: DataFrame, observation: Observation
) -> DataFrame:
    """Attach ``observation`` to collect the row count and control total when ``df`` is written."""
    return df.observe(
        observation,
        F.count("*").alias("n_rows"),
        F.zeroifnull(F.sum(_control_value(report_name)))
        .cast("double")
        .alias("control_total"),
    )


def _control_total_row(
    spark: SparkSession, report_name: str, observation: Observation
) -> DataFrame:
    metrics = observation.get
    return spark.range(1, numPartitions=1).select(
        F.lit(report_name).alias("report"),
        F.lit(metrics["n_rows"]).cast("bigint").alias("n_rows"),
        F.lit(metrics["control_total"]).alias("control_total"),
    )


def _control_value(report_name: str) -> Column:
    """Return the per-row value summed into a report's control total to detect content changes."""
    return {
        "card_lifecycle": F.array_size(F.array_compact(F.array(*lifecycle.MILESTONES))),
        "slow_cards": days_between("activation_date", "first_used_date"),
        "cancelled_cards": F.col("n_days_active"),
        "tx_by_merchant_status": F.col("n"),
        "top_spenders": F.col("total_spent"),
    }[report_name]
