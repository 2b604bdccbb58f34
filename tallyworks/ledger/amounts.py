"""Reconcile transaction input and output amounts and build per-address statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.addresses import filter_valid_addresses
from tallyworks.functions.numbers import array_sum_long
from tallyworks.ledger.records import RECORD_KEY, SIDES, deduplicate_entries
from tallyworks.operators.ordered import total, with_running_aggregates
from tallyworks.sinks.catalog import publish_all
from tallyworks.sinks.scratch import checkpoint, materialize


def audit_amounts(
    pages_df: DataFrame, amounts_df: DataFrame, output_dir: str
) -> DataFrame:
    """Check that each record's inputs equal its outputs plus its fee, and return its audit status.

    Balanced records and minting records (no inputs) are published with their amounts to
    ``audited_records``. The rest go to ``amount_quarantine`` with the first failed check.
    """
    entry = F.col("entry")
    columns = {name: entry[name] for name in ("fee", "outputs_value")}
    for side, (array_field, _) in SIDES.items():
        columns[f"n_{array_field}"] = F.zeroifnull(F.array_size(entry[array_field]))
        columns[f"{side}_amounts"] = _side_amounts(side)
    totals = {
        f"{side}_total": array_sum_long(F.col(f"{side}_amounts")) for side in SIDES
    }
    records_df = _join_record_amounts(pages_df, amounts_df, columns).withColumns(totals)
    audited_df = checkpoint(records_df.withColumn("verdict", _audit_status()))
    is_valid = F.col("verdict").isin("balanced", "no_inputs")
    valid_df, invalid_df = publish_all(
        {
            "audited_records": audited_df.filter(is_valid),
            "amount_quarantine": audited_df.filter(~is_valid),
        },
        output_dir,
    )
    return valid_df.union(invalid_df).select(*RECORD_KEY, *totals, "verdict")


def statements(pages_df: DataFrame, amounts_df: DataFrame) -> DataFrame:
    """Compute amounts received and spent per address and block, with a running balance.

    Each input or output is attributed to its first valid address. Balances cover only collected
    blocks, so they can be negative if the block that funded an address is missing.
    """
    amount = F.zeroifnull("amount")
    block_totals_df = (
        _get_address_movements(pages_df, amounts_df)
        .groupBy("address", "block_height")
        .agg(
            F.sum(F.when(~F.col("is_input"), amount).otherwise(0)).alias("received"),
            F.sum(F.when(F.col("is_input"), amount).otherwise(0)).alias("spent"),
            F.count_if(F.isnull("amount")).alias("n_unvalued"),
        )
    )
    net_change = F.col("received") - F.col("spent")
    running_aggs = {"balance": total(net_change)}
    balances_df = with_running_aggregates(
        materialize(block_totals_df), ["address"], ["block_height"], running_aggs
    )
    return balances_df.withColumn("balance", F.zeroifnull("balance") + net_change)


def _join_record_amounts(
    pages_df: DataFrame, amounts_df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Return deduplicated records with ``columns`` built from ``entry`` and its amounts (``worth``)."""
    entries_df = pages_df.join(amounts_df, "fetch_id", "left").select(
        "fetch_id", "page", "entries", F.posexplode("txs").alias("pos", "entry")
    )
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    enriched_df = entries_df.withColumn("worth", F.get("entries", "pos"))
    return deduplicate_entries(
        enriched_df.select(
            "fetch_id", "entry.block_height", "page", "pos", *aliased_columns
        )
    )


def _side_amounts(side: str) -> Column:
    return F.coalesce(F.col("worth")[f"{side}_amounts"], F.array())


def _audit_status() -> Column:
    n_inputs = F.size("input_amounts")
    n_outputs = F.size("output_amounts")
    values = F.concat(
        "input_amounts", "output_amounts", F.array("fee", "outputs_value")
    )
    return (
        F.when(n_inputs + n_outputs == 0, "no_amounts")
        .when(
            (n_inputs != F.col("n_inputs")) | (n_outputs != F.col("n_outputs")),
            "misaligned",
        )
        .when(F.exists(values, lambda value: value.isNull() | (value < 0)), "bad_value")
        .when(
            ~F.col("output_total").eqNullSafe(F.col("outputs_value")), "outputs_differ"
        )
        .when(n_inputs == 0, "no_inputs")
        .when(F.col("input_total") == F.try_add("outputs_value", "fee"), "balanced")
        .otherwise("inputs_differ")
    )


def _get_address_movements(pages_df: DataFrame, amounts_df: DataFrame) -> DataFrame:
    address_lists = [
        F.coalesce(F.col("entry")[array_field][field], F.array())
        for array_field, field in SIDES.values()
    ]
    columns = {"lists": F.concat(*address_lists), "n_inputs": F.size(address_lists[0])}
    columns |= {f"{side}_amounts": _side_amounts(side) for side in SIDES}
    records_df = _join_record_amounts(pages_df, amounts_df, columns)

    def build_movement(addresses: Column, index: Column) -> Column:
        is_input = index < F.col("n_inputs")
        output_amount = F.get("output_amounts", index - F.col("n_inputs"))
        return F.struct(
            F.get(addresses, 0).alias("address"),
            is_input.alias("is_input"),
            F.when(is_input, F.get("input_amounts", index))
            .otherwise(output_amount)
            .alias("amount"),
        )

    validated_df = records_df.withColumn(
        "lists", filter_valid_addresses(F.col("lists"), trim=True)
    )
    movements_df = validated_df.select(
        "block_height", F.inline(F.transform("lists", build_movement))
    )
    return movements_df.dropna(subset=["address"])
