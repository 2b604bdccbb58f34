"""Parse raw feed responses into typed pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    is_json_text_or_null,
    is_single_object,
    json_count,
    parse_with_sentinel,
    unwrap_parsed,
)
from tallyworks.functions.numbers import array_sum_long
from tallyworks.functions.times import to_day
from tallyworks.ledger.pages import first_entry_field
from tallyworks.ledger.records import SIDES, extract_addresses
from tallyworks.sinks.catalog import publish_all
from tallyworks.sinks.scratch import checkpoint
from tallyworks.sources.schemas import page_entries_type


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and, when 'ok', its ``page``, ``page_total`` and ``txs``.

    Failure outcomes, in order of precedence: 'rate_limited', 'http_error', 'bad_json', 'no_list',
    'bad_paging' and 'bad_record' (a type mismatch in the list). Supports streaming DataFrames.
    """
    body = F.col("body")
    # Addresses are read as variants, because a string column would accept any JSON value.
    parsed = parse_with_sentinel(body, _data_field_schema(page_entries_type("variant")))
    # A schema mismatch invalidates the typed parse. Reparse only then, to classify the error.
    matches_schema = F.col("fenced.misfit").isNull()
    is_object = F.when(
        matches_schema, is_single_object(body, F.col("fenced"))
    ).otherwise(is_json_object(body))
    untyped = F.from_json(
        body, _data_field_schema("array<string>"), STRICT_JSON_OPTIONS
    )
    envelope = F.when(matches_schema, _extract_envelope(F.col("typed"))).otherwise(
        _extract_envelope(F.col("untyped"))
    )
    outcome = (
        F.when(F.col("http_status") == 429, "rate_limited")
        .when(F.col("http_status") != 200, "http_error")
        .when(~is_object, "bad_json")
        .when(~F.col("envelope.has_list"), "no_list")
        .when(F.isnull("envelope.page") | F.isnull("envelope.page_total"), "bad_paging")
        .when(
            ~matches_schema | ~F.forall("typed.data.list", _has_only_string_addresses),
            "bad_record",
        )
        .otherwise("ok")
    )
    page_cols = {
        "page": F.col("envelope.page"),
        "page_total": F.col("envelope.page_total"),
        "txs": F.col("typed.data.list").cast(page_entries_type()),
    }
    return (
        responses.withColumn("fenced", parsed)
        .withColumns(
            {
                "typed": unwrap_parsed(F.col("fenced")),
                "untyped": F.when(~matches_schema, untyped),
            }
        )
        .withColumn("envelope", envelope)
        .withColumn("outcome", outcome)
        .select(
            *responses.columns,
            "outcome",
            *[
                F.when(F.col("outcome") == "ok", value).alias(name)
                for name, value in page_cols.items()
            ],
        )
    )


def sift(responses: DataFrame, output: str) -> DataFrame:
    """Publish ``feed_pages`` and ``feed_quarantine``, and return a summary row per response."""
    is_ok = F.col("outcome") == "ok"
    parsed = checkpoint(
        parse_responses(responses).withColumn("body", F.when(~is_ok, F.col("body")))
    )
    tables = {
        "feed_pages": parsed.filter(is_ok).drop("body", "http_status"),
        "feed_quarantine": parsed.filter(~is_ok).select(*responses.columns, "outcome"),
    }
    pages, quarantined = publish_all(tables, output)
    return pages.select(
        "response_id",
        "outcome",
        "page",
        "page_total",
        F.array_size("txs.fee").alias("n_txs"),
        first_entry_field("block_height").alias("first_height"),
        array_sum_long(F.col("txs.fee")).alias("total_fees"),
    ).unionByName(
        quarantined.select("response_id", "outcome"), allowMissingColumns=True
    )


def summarize_feed_health(responses: DataFrame) -> DataFrame:
    """Aggregate response outcomes and transaction counts by fetch day."""
    outcome = F.col("outcome")
    return (
        parse_responses(responses)
        .groupBy(to_day("fetched_at").alias("fetch_day"))
        .agg(
            F.count("*").alias("n_replies"),
            F.count_if(outcome == "rate_limited").alias("n_rate_limited"),
            F.count_if(outcome == "http_error").alias("n_http_errors"),
            F.count_if(~outcome.isin("ok", "rate_limited", "http_error")).alias(
                "n_malformed"
            ),
            F.avg((outcome == "ok").cast("int")).alias("ok_share"),
            F.zeroifnull(F.sum(F.array_size("txs"))).alias("n_txs"),
        )
    )


def _data_field_schema(list_type: str) -> str:
    return f"data struct<page: variant, page_total: variant, list: {list_type}>"


def _extract_envelope(response: Column) -> Column:
    data = response["data"]
    return F.struct(
        json_count(data["page"]).alias("page"),
        json_count(data["page_total"]).alias("page_total"),
        data["list"].isNotNull().alias("has_list"),
    )


def _has_only_string_addresses(entry: Column) -> Column:
    addresses = F.concat(*[extract_addresses(entry, side) for side in SIDES])
    return F.forall(addresses, is_json_text_or_null)
