"""Data quality checks for card exports: referential integrity, date consistency and duplicates."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.sinks.tables import snapshot


class TableChecks(NamedTuple):
    """A table and its data quality checks.

    ``rows`` holds the table's distinct rows with their ``n_copies`` and any joined lookup columns.
    ``failures`` maps each check name to an expression counting how many copies of a row fail it.
    """

    table: DataFrame
    rows: DataFrame
    failures: Mapping[str, Column]


def run_quality_checks(
    cards: DataFrame,
    instances: DataFrame,
    shipping: DataFrame,
    transactions: DataFrame,
    output: str,
) -> DataFrame:
    """Run all checks and return the checked and failed row counts for each.

    Failing rows are written to ``<output>/failing_rows`` as JSON strings, with the check name and
    the number of failing copies each one represents.
    """
    checks = [
        _check_cards(cards, instances),
        _check_instances(instances, cards),
        _check_shipping(shipping, instances),
        _check_transactions(transactions, cards),
    ]
    failing_rows = reduce(DataFrame.union, map(_get_failing_rows, checks))
    failing_rows = snapshot(failing_rows, f"{output}/failing_rows")
    failure_counts = failing_rows.groupBy("check_name").agg(
        F.sum("n_failed").alias("n_failed")
    )
    row_counts = reduce(DataFrame.union, map(_count_checked_rows, checks))
    return row_counts.join(failure_counts, "check_name", "left").fillna({"n_failed": 0})


def _check_cards(cards: DataFrame, instances: DataFrame) -> TableChecks:
    lookup = instances.select(
        F.col("card_id").alias("id"), F.lit(True).alias("found")
    ).distinct()
    rows = cards.join(lookup, "id", "left").withColumn("n_copies", F.lit(1))
    return TableChecks(
        cards, rows, {"card_without_instance": _failure_count(F.isnull("found"))}
    )


def _check_instances(instances: DataFrame, cards: DataFrame) -> TableChecks:
    created_at = F.col("creation_date")
    deactivated_at = F.col("deactivation_date")
    rows = lookup_join(instances, _build_card_lookup(cards), ["card_id"]).withColumn(
        "n_copies", F.lit(1)
    )
    failures = {
        "instance_without_card": _failure_count(F.isnull("found")),
        "activated_before_creation": _failure_count(
            F.col("activation_date") < created_at
        ),
        "deactivated_before_creation": _failure_count(deactivated_at < created_at),
        "reason_date_mismatch": _failure_count(
            deactivated_at.isNull() != F.isnull("deactivation_reason")
        ),
    }
    return TableChecks(instances, rows, failures)


def _check_shipping(shipping: DataFrame, instances: DataFrame) -> TableChecks:
    lookup = instances.select(
        F.col("id").alias("card_instance_id"), F.lit(True).alias("found")
    )
    rows = lookup_join(
        _count_duplicates(shipping), lookup, ["card_instance_id"], sized_by=shipping
    )
    return TableChecks(
        shipping, rows, {"shipping_without_instance": _failure_count(F.isnull("found"))}
    )


def _check_transactions(transactions: DataFrame, cards: DataFrame) -> TableChecks:
    distinct_tx = _count_duplicates(transactions)
    rows = lookup_join(
        distinct_tx, _build_card_lookup(cards), ["card_id"], sized_by=transactions
    )
    failures = {
        "tx_without_card": _failure_count(F.isnull("found")),
        "tx_before_card": _failure_count(F.col("tx_date") < F.col("ordered_date")),
        "tx_copy": F.col("n_copies") - 1,
    }
    return TableChecks(transactions, rows, failures)


def _build_card_lookup(cards: DataFrame) -> DataFrame:
    return cards.select(
        F.col("id").alias("card_id"),
        F.col("creation_date").alias("ordered_date"),
        F.lit(True).alias("found"),
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))


def _failure_count(is_failure: Column) -> Column:
    return F.when(is_failure, F.col("n_copies"))


def _get_failing_rows(checked: TableChecks) -> DataFrame:
    check_results = [
        F.struct(
            F.lit(name).alias("check_name"), n_failed.cast("bigint").alias("n_failed")
        )
        for name, n_failed in checked.failures.items()
    ]
    row_json = F.to_json(
        F.struct(*checked.table.columns), {"ignoreNullFields": "false"}
    )
    return (
        checked.rows.select("*", F.inline(F.array(*check_results)))
        .filter(F.col("n_failed") > 0)
        .select("check_name", row_json.alias("row"), "n_failed")
    )


def _count_checked_rows(checked: TableChecks) -> DataFrame:
    check_names = F.explode(F.lit(list(checked.failures))).alias("check_name")
    return checked.table.agg(F.count("*").alias("n_rows")).select(check_names, "n_rows")
