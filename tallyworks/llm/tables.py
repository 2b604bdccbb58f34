"""Read and deduplicate corpus tables, and materialise intermediate results."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.words import CHUNK_BYTES
from tallyworks.session import overridden
from tallyworks.sinks.scratch import materialize, materialize_with_metrics
from tallyworks.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<double>",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the corpus tables from ``<data_dir>/<name>.parquet``."""
    return read_table(spark, data_dir, name, SCHEMAS[name])


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest ``content_col`` for each ID.

    If there are no duplicates, only the IDs are shuffled.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter(F.col("count") > 1).isEmpty():
        return df
    sort_key = F.struct(content_col, F.to_json(F.struct("*")))
    return (
        df.groupBy(id_col)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` and apply ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )


def low_resource_mode(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit the Arrow batch size and clean up shuffle files after each action."""
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return overridden(spark, settings)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files, and read it back."""
    with low_resource_mode(df.sparkSession):
        return materialize(df)


def materialise_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialise``, but also return aggregates computed over all rows."""
    with low_resource_mode(df.sparkSession):
        return materialize_with_metrics(df, **aggregates)
