"""Validation, decoding and activity metrics for ledger addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.addresses import inspect_address
from tallyworks.ledger.records import (
    SIDES,
    get_address_records,
    explode_addresses,
    entries,
    deduplicate_entries,
    with_valid_addresses,
)


def audit_addresses(pages_df: DataFrame) -> DataFrame:
    """Return each distinct raw address with its validation status and input and output counts."""
    status = inspect_address(F.col("address"))["verdict"].alias("verdict")
    return _get_distinct_raw_addresses(pages_df).select(
        "address", status, "n_inputs", "n_outputs"
    )


def directory(pages_df: DataFrame) -> DataFrame:
    """Return each valid address with its decoded payload and version (the first payload byte)."""
    payload = F.col("payload")
    first_byte = F.conv(F.hex(F.substring(payload, 1, 1)), 16, 10).cast("int")
    return (
        _get_distinct_raw_addresses(pages_df)
        .select(F.inline(F.array(inspect_address(F.col("address")))))
        .filter(F.col("verdict") == "valid")
        .distinct()
        .select(
            F.col("trimmed").alias("address"),
            F.when(F.length(payload) > 0, first_byte).alias("version_byte"),
            F.length(payload).alias("n_bytes"),
            F.translate(F.hex(payload), "ABCDEF", "abcdef").alias("payload_hex"),
        )
    )


def summarize_validity_by_block(pages_df: DataFrame) -> DataFrame:
    """Count valid addresses, and records with only invalid addresses, per block and side.

    Validation runs before deduplication so that only counts are shuffled, not address arrays.
    """

    def size_columns(suffix: str) -> dict[str, Column]:
        return {f"{side}_{suffix}": F.array_size(f"{side}_addresses") for side in SIDES}

    def counts_struct(side: str) -> Column:
        n_total = F.col(f"{side}_listed")
        n_valid = F.col(f"{side}_valid")
        return F.struct(
            F.lit(side).alias("side"), n_total.alias("listed"), n_valid.alias("valid")
        )

    validated_df = with_valid_addresses(
        entries(pages_df).withColumns(size_columns("listed"))
    )
    return (
        deduplicate_entries(validated_df.withColumns(size_columns("valid")))
        .select("block_height", F.inline(F.array(*map(counts_struct, SIDES))))
        .groupBy("block_height", "side")
        .agg(
            F.sum("listed").alias("n_addresses"),
            F.sum("valid").alias("n_valid"),
            F.try_divide(F.sum("valid"), F.sum("listed")).alias("valid_share"),
            F.count_if((F.col("listed") > 0) & (F.col("valid") == 0)).alias(
                "n_emptied"
            ),
        )
    )


def summarize_activity(pages_df: DataFrame) -> DataFrame:
    """Aggregate send and receive counts, block activity and fees sent for each valid address."""
    is_input = F.col("is_input")
    return (
        explode_addresses(get_address_records(pages_df), "block_height", "fee")
        .groupBy("address")
        .agg(
            F.count_if(is_input).alias("n_sent"),
            F.count_if(~is_input).alias("n_received"),
            F.count_distinct("block_height").alias("n_blocks"),
            F.min("block_height").alias("first_height"),
            F.max("block_height").alias("last_height"),
            F.zeroifnull(F.sum(F.when(is_input, F.col("fee")))).alias("sent_fees"),
        )
    )


def _get_distinct_raw_addresses(pages_df: DataFrame) -> DataFrame:
    """Count inputs and outputs per distinct raw address, so each is decoded only once."""
    return (
        explode_addresses(entries(pages_df))
        .filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(
            F.count_if("is_input").alias("n_inputs"),
            F.count_if(~F.col("is_input")).alias("n_outputs"),
        )
    )
