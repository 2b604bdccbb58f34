"""Queries that apply the corpus operators to a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import (
    credentials,
    decontamination,
    embeddings,
    katz,
    language,
    minhash,
    mixing,
    substrings,
)
from tallyworks.llm.tables import read_corpus
from tallyworks.llm.words import WHITE_SPACE


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in each document, with counts and a digest of the fixed-pattern matches."""

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return credentials.find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in credentials.SECRET_PATTERNS
        ],
        F.sha2(
            format_findings(filter_findings(*credentials.SECRET_PATTERNS)), 256
        ).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
        F.array_min("findings.guess_cost").alias("least_guess_cost"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(folds=4)
    prediction = language.detect_language(
        F.col("text"), language.fit(docs.filter(~held_out))
    )
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.size("found.segments").cast("long").alias("n_segments"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return minhash.find_similar_documents(read_corpus(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram log probability, holding out a seventh from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = katz.train(docs.filter(~held_out))
    return katz.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster and link count."""
    return embeddings.find_similar_vectors(read_corpus(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words repeated from earlier documents and hash the remaining text."""
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), f"[{WHITE_SPACE}]+", " ")
    )
    return substrings.remove_duplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with rebalanced sources."""
    return mixing.sample_mixture(read_corpus(spark, data_dir))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlap size and matching benchmark items."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return decontamination.detect_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        "n_matched",
        F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("items"),
    )


def _is_held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2
