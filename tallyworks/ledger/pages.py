"""Page-level validation and statistics for the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import rounded_mean, array_sum_decimal
from tallyworks.ledger.records import SIDES
from tallyworks.operators.ranking import top_per_group
from tallyworks.sinks.catalog import publish_all
from tallyworks.sinks.scratch import checkpoint

PAGE_KEY = ["block_height", "page"]


def n_entries() -> Column:
    """Return the length of ``txs``, or 0 if it is null. Reads only one nested field."""
    return F.zeroifnull(F.array_size("txs.block_height"))


def first_entry_field(field: str) -> Column:
    """Return a field of the page's first entry. That entry determines the page's block."""
    return F.get(f"txs.{field}", 0)


def filter_keyed_pages(pages: DataFrame) -> DataFrame:
    """Add ``block_height`` and drop pages with a null block height or page number."""
    return pages.withColumn("block_height", first_entry_field("block_height")).dropna(
        subset=PAGE_KEY
    )


def with_validation_status(pages: DataFrame) -> DataFrame:
    """Add ``n_txs``, the block height range and ``verdict`` (the first failed check, or 'ok')."""
    heights = F.col("txs.block_height")
    page = F.col("page")
    status = (
        F.when(page.isNull() | (page != F.col("requested_page")), "wrong_page")
        .when(F.col("n_txs") == 0, "empty")
        .when(F.col("min_height") != F.col("max_height"), "mixed_blocks")
        .when(F.exists(heights, F.isnull), "no_height")
        .when(F.isnull("page_total") | (F.col("page_total") < page), "bad_total")
        .otherwise("ok")
    )
    height_range = {
        "min_height": F.array_min(heights),
        "max_height": F.array_max(heights),
    }
    return pages.withColumns({"n_txs": n_entries(), **height_range}).withColumn(
        "verdict", status
    )


def validate_and_publish(pages: DataFrame, output: str) -> DataFrame:
    """Publish ``sound_pages`` and ``page_quarantine``, and return each page's validation status."""
    validated = with_validation_status(pages)
    is_ok = F.col("verdict") == "ok"
    tables = {
        "sound_pages": validated.filter(is_ok),
        "page_quarantine": validated.filter(~is_ok),
    }
    valid, quarantined = publish_all(tables, output)
    return valid.union(quarantined).select(
        "fetch_id", "n_txs", "min_height", "max_height", "verdict"
    )


def fee_stats(pages: DataFrame) -> DataFrame:
    """Compute the entry count, total fees and mean fee per non-empty page, without a shuffle.

    If the total overflows 64 bits it is null, but the mean is still exact.
    """
    page_totals = pages.filter(n_entries() > 0).select(
        "fetch_id",
        first_entry_field("block_height").alias("block_height"),
        "page",
        n_entries().cast("bigint").alias("n"),
        array_sum_decimal(F.col("txs.fee")).alias("total"),
        F.array_size(F.array_compact("txs.fee")).alias("n_fees"),
    )
    return page_totals.withColumns(
        {
            "total_fees": F.col("total").try_cast("bigint"),
            "avg_fee": rounded_mean("total", "n_fees"),
        }
    ).drop("total", "n_fees")


def find_replay_conflicts(pages: DataFrame) -> DataFrame:
    """Find pages fetched more than once and the first fetch, if any, where their content changed.

    Contents are compared by SHA-256 digest to avoid shuffling page bodies.
    """
    versions = checkpoint(
        filter_keyed_pages(pages)
        .groupBy(*PAGE_KEY, _content_digest().alias("digest"))
        .agg(F.count("*").alias("n_fetches"), F.min("fetch_id").alias("fetch_id"))
        .drop("digest")
    )
    fetch_stats = versions.groupBy(*PAGE_KEY).agg(
        F.sum("n_fetches").alias("n_fetches"),
        F.count("*").alias("n_versions"),
        F.min("fetch_id").alias("first_fetch_id"),
    )
    second_versions = (
        top_per_group(versions, PAGE_KEY, ["fetch_id"], 2)
        .filter(F.col("place") == 2)
        .select(*PAGE_KEY, F.col("fetch_id").alias("first_changed_fetch_id"))
    )
    return fetch_stats.filter(F.col("n_fetches") > 1).join(
        second_versions, PAGE_KEY, "left"
    )


def _content_digest() -> Column:
    """Hash ``txs`` field by field, so a null struct equals one whose fields are all null."""

    def normalize_entry(entry: Column) -> Column:
        numeric_cols = [
            entry[name]
            for name in ("fee", "block_time", "block_height", "outputs_value")
        ]
        address_cols = [
            entry[side_field][address_field]
            for side_field, address_field in SIDES.values()
        ]
        return F.struct(
            F.array(*numeric_cols).alias("numbers"),
            F.array(*address_cols).alias("addresses"),
        )

    return F.unhex(F.sha2(F.to_json(F.transform("txs", normalize_entry)), 256))
