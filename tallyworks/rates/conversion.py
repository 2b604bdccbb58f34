"""Converting ``transaction_amount`` from ``transaction_currency`` to US dollars.

A rate is the units of a currency per dollar. Currencies match exactly. An amount without a
usable rate converts to null, never to zero, so that the loss stays visible.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.bisection import with_bucket_index
from tallyworks.operators.joins import lookup_small
from tallyworks.sinks.scratch import checkpoint

CURRENCY_COLUMN = "transaction_currency"


def convert_at_current_rates(
    df: DataFrame, rates: DataFrame, output_col: str = "amount_usd"
) -> DataFrame:
    """Add the USD amount as ``output_col``, using the lookup table ``rates (symbol, dollar)``."""
    rate_lookup = rates.select(
        F.col("symbol").alias(CURRENCY_COLUMN), F.col("dollar").alias("_rate")
    )
    return (
        lookup_small(df, rate_lookup, [CURRENCY_COLUMN])
        .withColumn(output_col, F.try_divide("transaction_amount", "_rate"))
        .select(*df.columns, output_col)
    )


def convert_at_dated_rates(
    df: DataFrame, history: DataFrame, date_col: str = "tx_day"
) -> DataFrame:
    """Add ``rate_date``, ``dollar`` and ``amount_usd`` using the rate valid on each row's date.

    A binary search finds the latest quote date, in any currency, on or before each row's date.
    The validity periods in ``history`` are exploded over quote dates only. This turns the as-of
    join into an equi-join with a table whose size is independent of the gaps between quotes.
    """
    history = checkpoint(history)
    quote_dates = history.select("valid_from").distinct()
    n_dates = quote_dates.count()
    bounds = quote_dates.agg(F.sort_array(F.collect_list("valid_from")))

    def with_date_index(table: DataFrame, output_col: str, input_col: str) -> DataFrame:
        return with_bucket_index(
            table,
            output_col,
            F.col(input_col),
            bounds.scalar(),
            n_dates,
            strictly=False,
        )

    next_start = F.lead("_first", 1, n_dates + 1).over(
        Window.partitionBy("symbol").orderBy("_first")
    )
    periods = with_date_index(history, "_first", "valid_from").withColumn(
        "_last", next_start - 1
    )
    rate_lookup = periods.select(
        F.col("symbol").alias(CURRENCY_COLUMN),
        F.explode(F.sequence("_first", "_last")).alias("_day"),
        F.col("valid_from").alias("rate_date"),
        "dollar",
    )
    return lookup_small(
        with_date_index(df, "_day", date_col), rate_lookup, [CURRENCY_COLUMN, "_day"]
    ).select(
        *df.columns,
        "rate_date",
        "dollar",
        F.try_divide("transaction_amount", "dollar").alias("amount_usd"),
    )
