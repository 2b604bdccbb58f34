"""Run user-supplied Spark SQL against tables, folders of CSV files and the card reports."""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyworks.files import Folder
from tallyworks.plans.card_batch import RATE_DOCUMENT, build_reports
from tallyworks.rates.replies import current_rates, read_rate_document
from tallyworks.sinks.catalog import publish
from tallyworks.sources.csv_exports import read_export_folder
from tallyworks.sources.schemas import EXPORT_SCHEMAS


def read_csv_tables(
    spark: SparkSession,
    folder: str,
    rates: DataFrame | str | None = None,
    *,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Read a folder's CSV files, keyed by stem, plus the rates as ``usd_rates`` if available.

    ``rates`` is a table of recorded rate service responses, or the URL or path of one response;
    it defaults to the folder's rate document. Schemas are inferred unless the folder contains a
    complete set of card exports. A malformed line in any file fails the call.
    """
    file_names = Folder(spark, folder).names()
    schemas = (
        EXPORT_SCHEMAS
        if all(f"{stem}.csv" in file_names for stem in EXPORT_SCHEMAS)
        else {}
    )
    tables = read_export_folder(spark, folder, schemas, multiline=multiline)
    for stem in schemas:
        tables[stem].write.format("noop").mode("append").save()
    if isinstance(rates, DataFrame):
        tables["usd_rates"] = current_rates(rates)
    elif rates or RATE_DOCUMENT in file_names:
        tables["usd_rates"] = read_rate_document(
            spark, rates or f"{folder}/{RATE_DOCUMENT}"
        )
    return tables


def query_csv_folder(
    spark: SparkSession,
    folder: str,
    sql: str,
    rates: DataFrame | str | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Run one SQL statement against the tables returned by ``read_csv_tables``."""
    with _temp_views(spark, read_csv_tables(spark, folder, rates, multiline=multiline)):
        return spark.sql(sql)


def run_files(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    paths: Iterable[Path],
    output: str | None = None,
) -> dict[str, DataFrame]:
    """Run single-query SQL files, or folders of them, and publish each result under its file stem.

    A query can read ``tables``, the five card reports if their inputs are available, and the
    results of other files. Queries run in dependency order, and the published results are
    returned in that order.
    """
    files = [
        file
        for path in paths
        for file in (path.glob("*.sql") if path.is_dir() else [path])
    ]
    statements = {
        file.stem.lower(): file.read_text(encoding="utf-8") for file in sorted(files)
    }
    if len(statements) < len(files):
        raise ValueError("two SQL files have the same stem")
    dependencies = {
        name: _referenced_tables(spark, sql) - {name}
        for name, sql in statements.items()
    }
    inputs = {**_build_card_reports(tables), **tables}
    results = {}
    for name in TopologicalSorter(dependencies).static_order():
        if name in statements:
            with _temp_views(spark, inputs | results):
                df = spark.sql(statements[name])
            results[name] = publish(
                df, re.sub(r"\W", "_", name, flags=re.ASCII), output
            )
    return results


def preview(result: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` rows of a published result."""
    return result.limit(limit)


def _build_card_reports(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    inputs = {"transactions": tables.get("card_transactions"), **tables}
    has_all_inputs = all(
        inputs.get(name) is not None for name in (*EXPORT_SCHEMAS, "usd_rates")
    )
    return build_reports(inputs) if has_all_inputs else {}


def _referenced_tables(spark: SparkSession, sql: str) -> set[str]:
    """Use Spark's SQL parser to find the tables a statement reads, excluding its own CTEs."""
    plan = (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parsePlan(sql)
        .toString()
        .lower()
    )
    ctes = {
        name
        for names in re.findall(r"\bcte \[(.*?)\]", plan)
        for name in names.split(", ")
    }
    return set(re.findall(r"'unresolvedrelation \[(.*?)\], \[", plan)) - ctes


@contextmanager
def _temp_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Register tables as temporary views; on exit, drop them and restore any they shadowed."""
    views = {
        "`" + name.lower().replace("`", "``") + "`": df for name, df in tables.items()
    }
    existing = filter(spark.catalog.tableExists, views)
    shadowed = {
        name: spark.table(name)
        for name in existing
        if spark.catalog.getTable(name).isTemporary
    }
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in shadowed.items():
            df.createOrReplaceTempView(name)
