"""Parse the rate service's JSON responses into tables of currency units per US dollar."""

from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    json_number,
)
from tallyworks.operators.ranking import first_per_group
from tallyworks.sinks.catalog import publish_all

BASE_CURRENCY = "USD"
REQUEST_TIMEOUT_SECONDS = 30

_RESPONSE_SCHEMA = "base string, date string, rates map<string, variant>"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into ``rate_date`` and ``rates``, with any validation error in ``problem``."""
    payload = F.col("reply")
    error_code = (
        F.when(~is_json_object(F.col("body")), "bad_json")
        .when(payload["rates"].isNull(), "no_rates")
        .when(~payload["base"].eqNullSafe(BASE_CURRENCY), "wrong_base")
        .when(F.col("rate_date").isNull(), "bad_date")
    )
    return (
        responses.withColumn(
            "reply", F.from_json("body", _RESPONSE_SCHEMA, STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "rate_date",
            F.when(
                payload["date"].rlike(_DATE_PATTERN), payload["date"].try_cast("date")
            ),
        )
        .withColumns({"rates": payload["rates"], "problem": error_code})
        .drop("reply")
    )


def explode_quotes(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses, which must have distinct dates, into one row per date and symbol.

    If a response repeats a symbol, the last value is kept. Non-numeric values become null.
    """
    entries = parsed.select(
        "rate_date", F.posexplode("rates").alias("place", "symbol", "value")
    )
    return entries.groupBy("symbol", "rate_date").agg(
        F.max_by(json_number(F.col("value")), "place").alias("dollar")
    )


def current_rates(responses: DataFrame) -> DataFrame:
    """Return the latest valid response's rates as is, without filling gaps from older responses."""
    latest_first = [F.desc("rate_date"), F.desc("fetched_at"), F.desc("response_id")]
    latest_response = _valid_responses(responses).orderBy(*latest_first).limit(1)
    return explode_quotes(latest_response).select("symbol", "dollar", "rate_date")


def rate_history(responses: DataFrame) -> DataFrame:
    """Return each positive quote, valid from its date until the symbol's next quote.

    Corrections arrive as new responses, so only the last one fetched for each date is used.
    """
    latest_first = [F.desc("fetched_at"), F.desc("response_id")]
    latest_per_date = first_per_group(
        _valid_responses(responses), ["rate_date"], latest_first
    )
    next_date = F.lead("rate_date").over(
        Window.partitionBy("symbol").orderBy("rate_date")
    )
    return (
        explode_quotes(latest_per_date)
        .filter(F.col("dollar") > 0)
        .select(
            "symbol",
            F.col("rate_date").alias("valid_from"),
            next_date.alias("valid_to"),
            "dollar",
        )
    )


def load_history(responses: DataFrame, output: str) -> DataFrame:
    """Publish and return ``daily_rates``; invalid responses go to ``rate_quarantine``."""
    invalid_responses = parse_responses(responses).filter(F.col("problem").isNotNull())
    tables = {
        "daily_rates": rate_history(responses),
        "rate_quarantine": invalid_responses.select(*responses.columns, "problem"),
    }
    return publish_all(tables, output)[0]


def read_rate_document(spark: SparkSession, location: str) -> DataFrame:
    """Read ``(symbol, dollar)`` from one JSON document, whose base and date are optional.

    ``location`` is a path or the URL of a rate service. A URL is fetched once, so that every task
    converts at the same rates.
    """
    document = parse_responses(_read_body(spark, location))
    base = F.coalesce(F.get_json_object("body", "$.base"), F.lit(BASE_CURRENCY))
    is_valid = (
        is_json_object(F.col("body"))
        & F.col("rates").isNotNull()
        & (base == BASE_CURRENCY)
    )
    if [row[0] for row in document.select(is_valid).take(2)] != [True]:
        # Strip the query string, which may contain an access key.
        redacted_location = location.partition("?")[0]
        raise ValueError(
            f"{redacted_location} is not one JSON object with rates per {BASE_CURRENCY}"
        )
    return explode_quotes(document).select("symbol", "dollar")


def _read_body(spark: SparkSession, location: str) -> DataFrame:
    if not location.startswith(("http://", "https://")):
        return spark.read.text(location, wholetext=True).toDF("body")
    with urlopen(location, timeout=REQUEST_TIMEOUT_SECONDS) as response:
        return spark.createDataFrame([(response.read().decode(),)], "body string")


def _valid_responses(responses: DataFrame) -> DataFrame:
    return parse_responses(responses).filter(F.col("problem").isNull())
