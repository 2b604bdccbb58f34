"""Flatten feed pages into one record per ledger transaction.

The feed has no transaction id, so records are keyed by block height, page and position.
Pages are often fetched more than once; deduplication keeps the earliest fetch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.addresses import filter_valid_addresses

RECORD_KEY = ["block_height", "page", "pos"]

# Nested field path to each side's addresses within an entry.
SIDES = {"input": ("inputs", "prev_addresses"), "output": ("outputs", "addresses")}

RECORD_COLUMNS = {
    "block_height": "bigint",
    "page": "int",
    "pos": "int",
    "fee": "bigint",
    "block_time": "bigint",
    "transaction_value": "bigint",
    "input_addresses": "array<string>",
    "output_addresses": "array<string>",
}
RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_COLUMNS.items())

_NUMERIC_FIELDS = ["block_height", "block_time", "fee", "outputs_value"]


def extract_addresses(entry: Column, side: str) -> Column:
    """Return an entry's unvalidated addresses for one side, in order. The array is never null."""
    side_field, address_field = SIDES[side]
    return F.coalesce(
        F.flatten(F.array_compact(entry[side_field][address_field])), F.array()
    )


def transaction_value(entry: Column) -> Column:
    """Return the output value plus the fee, or null if either is null or the sum overflows."""
    return F.try_add(entry["outputs_value"], entry["fee"])


def explode_numeric_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per entry, with its position, numeric fields and page columns.

    Numeric fields are selected before exploding so that the scan prunes the address lists, which
    make up nearly all of a page's bytes.
    """
    numeric_entries = F.arrays_zip(
        *[F.col(f"txs.{name}").alias(name) for name in _NUMERIC_FIELDS]
    )
    return _explode_entries(pages, numeric_entries).drop("entry")


def entries(pages: DataFrame) -> DataFrame:
    """Like ``explode_numeric_entries``, but add input/output counts and unvalidated addresses."""
    entry = F.col("entry")
    side_cols = {}
    for side, (side_field, _) in SIDES.items():
        side_cols[f"n_{side_field}"] = F.zeroifnull(F.array_size(entry[side_field]))
        side_cols[f"{side}_addresses"] = extract_addresses(entry, side)
    return _explode_entries(pages, F.col("txs")).withColumns(side_cols).drop("entry")


def filter_keyed_entries(entries: DataFrame) -> DataFrame:
    """Drop entries with a null block height or page, since they cannot be deduplicated."""
    return entries.filter(F.col("block_height").isNotNull() & F.col("page").isNotNull())


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by ``RECORD_KEY``, keeping the lowest ``fetch_id``. Drops null keys.

    Partial aggregation collapses duplicates before the shuffle, and unused columns are pruned.
    """
    non_key_cols = [name for name in entries.columns if name not in RECORD_KEY]
    return (
        filter_keyed_entries(entries)
        .groupBy(*RECORD_KEY)
        .agg(*[F.min_by(name, "fetch_id").alias(name) for name in non_key_cols])
    )


def with_valid_addresses(records: DataFrame) -> DataFrame:
    """Keep only valid addresses, preserving their order, formatting and duplicates."""
    return _replace_addresses(records, filter_valid_addresses(_both_sides()))


def with_address_sets(records: DataFrame) -> DataFrame:
    """Keep the distinct valid addresses of each side, with trailing whitespace trimmed."""
    valid = filter_valid_addresses(_both_sides(), trim=True)
    return _replace_addresses(
        records, F.array(*[F.array_distinct(valid[i]) for i in (0, 1)])
    )


def clean_records(pages: DataFrame, page_id: str = "fetch_id") -> DataFrame:
    """Return one record per entry with its value and valid addresses, without deduplicating."""
    return with_valid_addresses(entries(pages)).select(page_id, *RECORD_COLUMNS)


def get_fee_records(pages: DataFrame) -> DataFrame:
    """Return deduplicated transactions without address columns."""
    return deduplicate_entries(explode_numeric_entries(pages))


def get_address_records(pages: DataFrame) -> DataFrame:
    """Return deduplicated transactions with their input and output address sets."""
    return with_address_sets(deduplicate_entries(entries(pages)))


def explode_addresses(records: DataFrame, *columns: str) -> DataFrame:
    """Explode records into one row per ``address``, with ``is_input`` and the given columns."""
    return records.select(
        *columns,
        F.array_size("input_addresses").alias("n_listed_inputs"),
        F.posexplode(F.concat("input_addresses", "output_addresses")).alias(
            "place", "address"
        ),
    ).select(
        *columns,
        "address",
        (F.col("place") < F.col("n_listed_inputs")).alias("is_input"),
    )


def _explode_entries(pages: DataFrame, entry_array: Column) -> DataFrame:
    entry = F.col("entry")
    return (
        pages.select("*", F.posexplode(entry_array).alias("pos", "entry"))
        .drop("txs")
        .withColumns({name: entry[name] for name in _NUMERIC_FIELDS})
        .withColumn("transaction_value", transaction_value(entry))
    )


def _both_sides() -> Column:
    return F.array("input_addresses", "output_addresses")


def _replace_addresses(records: DataFrame, address_lists: Column) -> DataFrame:
    return (
        records.withColumn("sides", address_lists)
        .withColumns(
            {
                "input_addresses": F.col("sides")[0],
                "output_addresses": F.col("sides")[1],
            }
        )
        .drop("sides")
    )
