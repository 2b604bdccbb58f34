"""Build a training mixture from raw documents in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the input columns.
Stages that end in a Python step materialise their result in the shared directory. Otherwise the
caller's action would run that step with the session's large Arrow batches, using off-heap memory.

    spark-submit corpus_pipeline.py tables/ mixture/
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import credentials, decontamination, language, minhash, mixing
from tallyworks.llm.tables import read_corpus, materialise
from tallyworks.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep mostly monolingual documents, using a model trained on the corpus's own labels.

    Drops texts that are null or contain no letters, and fills in null ``lang`` values. If no
    document is labelled, no model can be trained, so all texts containing a letter are kept.
    """
    model = language.fit(docs)
    if not model.languages:
        return materialise(docs.filter(F.col("text").rlike(r"\p{L}")))
    return materialise(language.filter_by_language_score(docs, model))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Drop rows with a null id."""
    return minhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact passwords and keys, and recompute ``n_chars``. No rows are dropped."""
    redacted = credentials.redact_secrets(docs)
    return materialise(redacted.withColumn("n_chars", F.length("text").cast("long")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources, returning one row per sample with its ``epoch`` and ``position``."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]

_SELF_MATERIALIZING_STAGES = {identify_languages, redact_secrets}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        docs = result if stage in _SELF_MATERIALIZING_STAGES else materialise(result)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixture, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
