"""Entry points for the exchange rate loads, run on a folder of Parquet tables.

Jobs write their tables under ``output``, which defaults to a new scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.rates import replies
from tallyworks.sinks.catalog import publish
from tallyworks.sinks.scratch import new_scratch_path
from tallyworks.sources.tables import read_table


def usd_rates_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the latest valid rates as the lookup table ``current_usd_rates``."""
    responses = read_table(spark, data_dir, "rate_responses")
    return publish(replies.current_rates(responses), "current_usd_rates", output)


def daily_rates_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the rate history with validity periods."""
    responses = read_table(spark, data_dir, "rate_responses")
    return replies.load_history(
        responses, output or new_scratch_path(spark, "daily_rates")
    )
