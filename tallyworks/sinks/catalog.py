"""Publish results as catalog tables."""

import logging
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyworks.files import Folder
from tallyworks.session import run_concurrently
from tallyworks.sinks.tables import BatchTable, current_folders

log = logging.getLogger(__name__)


def publish(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``rows`` under ``folder``, register them as catalog table ``name`` and return them.

    The table location is switched only after the write completes, so readers see either the old
    result or the new one. ``folder`` defaults to a new folder in the warehouse.
    """
    spark = rows.sparkSession
    folder = (
        folder
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/tallyworks/{uuid4().hex}"
    )
    table = BatchTable(spark, f"{folder}/{name}", rows.schema)
    # Use an absolute path, since the catalog resolves relative paths against its warehouse.
    location = _quote_literal(Folder(spark, table.replace(rows)).absolute())
    target = f"{_quote_identifier(spark.catalog.currentDatabase())}.{_quote_identifier(name)}"
    stored_df = table.read()
    schema_ddl = stored_df.schema.toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {target} ({schema_ddl}) USING parquet LOCATION {location}"
    )
    if spark.table(target).dtypes != stored_df.dtypes:
        raise ValueError(f"the catalog already has a table {target} with other columns")
    spark.sql(f"ALTER TABLE {target} SET LOCATION {location}")
    log.info("published %s at %s", target, location)
    return stored_df


def publish_all(tables: dict[str, DataFrame], folder: str) -> list[DataFrame]:
    """Publish tables concurrently and return the stored DataFrames in input order."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(publish, df, name, folder) for name, df in tables.items()]
    return run_concurrently(spark, *writes)


def read_published(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Read the latest complete result published under ``folder``, bypassing the catalog."""
    paths = current_folders(spark, f"{folder}/{name}")
    if not paths:
        raise FileNotFoundError(f"{name} has not been published in {folder}")
    return spark.read.parquet(*paths)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
