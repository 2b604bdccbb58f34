"""Train a Katz back-off n-gram model on a corpus and score documents with it.

Based on Katz, "Estimation of probabilities from sparse data" (IEEE ASSP 1987). N-grams are not
pruned, so the model grows with the corpus. It is stored in sharded tables, and tokens are shuffled
to the matching shards for scoring.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import katz_shards, vocabulary
from tallyworks.llm.blocks import (
    BLOCK_WRITE_OPTIONS,
    BLOCK_SCHEMA,
    ShardInput,
    ShardRouter,
    map_shards,
    choose_shard_count,
    unpack_records,
    whole,
)
from tallyworks.llm.katz_shards import (
    REPLICA_STRIDE,
    Discounts,
    ShardLayout,
    ScoringPlan,
    compute_good_turing_discounts,
)
from tallyworks.llm.tables import low_resource_mode, materialise, deduplicated_texts
from tallyworks.operators.joins import lookup_small
from tallyworks.operators.skew import get_shuffle_partitions
from tallyworks.sinks.scratch import new_scratch_path

TABLE_SCHEMAS = {
    "tokens": "token long, count long",
    "ngrams": f"{BLOCK_SCHEMA}, n_tokens long, spectra array<array<long>>",
    "contexts": f"{BLOCK_SCHEMA}, n_tokens long",
    "summary": (
        "order int, shards int, tokens_per_shard long, max_common long, "
        "ratios array<array<double>>, n_tokens long, n_distinct long, freed double"
    ),
}

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)

_DOCUMENTS_PER_TASK = 10_000
_BYTES_PER_TOKEN = 6


class KatzModel:
    """A trained model, loaded from the tables that ``train`` wrote under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.tokens, self.ngrams, self.contexts, summary = [
            _read_model_table(spark, folder, name) for name in TABLE_SCHEMAS
        ]
        order, shards, tokens_per_shard, max_common, *discounts = summary.first()
        spectrum = vocabulary.frequency_spectrum(self.tokens)
        common_tokens = vocabulary.broadcast_common_tokens(
            self.tokens, spectrum, max_common
        )
        self.layout = ShardLayout(order, shards, tokens_per_shard, common_tokens)
        self.discounts = Discounts(*discounts)

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.discounts.n_tokens


def train(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 3,
    tokens_per_shard: int = 1_200_000,
    max_common: int = 1 << 20,
) -> KatzModel:
    """Train a model on all n-grams in ``docs`` and write it to ``folder`` or a scratch path.

    Tokens are ASCII-lowercased words plus one end-of-text marker per document. Null text is treated
    as empty, and rows are deduplicated as in ``deduplicate_by_id``. Good-Turing discounting applies
    to counts up to five. The mass discounted from unigrams is split evenly among unseen words, each
    slightly less likely than a word seen once. A model trained on an empty corpus assigns
    probability one to every text.

    ``tokens_per_shard`` bounds memory per task. The ``max_common`` most frequent tokens are
    broadcast, at 16 bytes each, and the rest are joined. Neither setting changes the model.
    """
    if not 2 <= order < katz_shards.TOKENS:
        raise ValueError(f"a back-off model cannot have the order {order}")
    spark = docs.sparkSession
    docs = deduplicated_texts(docs)
    folder = folder or new_scratch_path(spark, "katz")

    def write_and_reload(name: str, df: DataFrame, **options: str) -> DataFrame:
        with low_resource_mode(spark):
            df.write.options(**options).parquet(f"{folder}/{name}")
        return _read_model_table(spark, folder, name)

    token_counts = write_and_reload("tokens", vocabulary.count_tokens(docs))
    spectrum = vocabulary.frequency_spectrum(token_counts)
    n_tokens = sum(count * n for count, n in spectrum.items())
    n_shards = choose_shard_count(spark, n_tokens, tokens_per_shard)
    tokens_per_shard = n_tokens // n_shards + 1
    common_tokens = vocabulary.broadcast_common_tokens(
        token_counts, spectrum, max_common
    )
    layout = ShardLayout(order, n_shards, tokens_per_shard, common_tokens)
    with vocabulary.coded_texts(docs, common_tokens) as encoded_docs:
        ngrams = write_and_reload(
            "ngrams",
            _count_ngrams(encoded_docs, token_counts, layout),
            **BLOCK_WRITE_OPTIONS,
        )

    ratios = [
        compute_good_turing_discounts(counts)
        for counts in [spectrum, *_collect_frequency_spectra(ngrams, order)]
    ]
    reserved_mass = sum(
        (1 - ratio) * r * spectrum.get(r, 0) for r, ratio in enumerate(ratios[0])
    )
    discounts = Discounts(ratios, n_tokens, sum(spectrum.values()), reserved_mass)
    write_and_reload(
        "contexts",
        _compute_context_weights(ngrams, layout, discounts),
        **BLOCK_WRITE_OPTIONS,
    )
    summary = [order, n_shards, tokens_per_shard, max_common, *discounts]
    summary_struct = (
        F.struct(*map(F.lit, summary))
        .cast(f"struct<{TABLE_SCHEMAS['summary']}>")
        .alias("row")
    )
    write_and_reload(
        "summary",
        spark.range(1, numPartitions=1).select(summary_struct).select("row.*"),
    )
    common_tokens.unpersist()
    return KatzModel(spark, folder)


def score(docs: DataFrame, model: KatzModel, *, passes: int = 3) -> DataFrame:
    """Return the log10 probability of each document's full text as ``score``.

    Also returns ``n_tokens``, the in-vocabulary token count ``n_known``, and a baseline
    ``unigram_score`` with add-one smoothing. Null or empty text has only the end-of-text marker.
    Rows are deduplicated as in ``deduplicate_by_id``, and other columns are ignored.

    Each of the ``passes`` over the encoded documents processes a subset of the model's shards, so
    more passes reduce peak shuffle storage.
    """
    docs = deduplicated_texts(docs)
    layout = model.layout
    n_docs, n_bytes = docs.select(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    model_blocks, replica_counts = _replicate_model(
        model, n_docs + n_bytes // _BYTES_PER_TOKEN
    )
    result_router = ShardRouter(
        choose_shard_count(docs.sparkSession, n_docs, _DOCUMENTS_PER_TASK)
    )
    scoring = ScoringPlan(layout, model.discounts, replica_counts, result_router)

    all_shards = range(layout.shards)
    pass_outputs = []
    step = math.ceil(layout.shards / passes)
    with vocabulary.coded_texts(docs, layout.common) as encoded_docs:
        rare_ngrams = vocabulary.rare_ngrams(
            encoded_docs, layout.order, model.tokens, scoring.start
        )
        rare_ngrams = materialise(layout.route.relayed(rare_ngrams))
        for shards in (
            all_shards[start : start + step] for start in all_shards[::step]
        ):
            shard_filter = partial(layout.lies_in, shards)
            common_ngrams = vocabulary.common_ngrams(
                encoded_docs, layout.order, scoring.start, shard_filter
            )
            pass_blocks = model_blocks.filter(
                F.col("home").between(shards.start, shards.stop - 1)
            ).drop("home")
            pass_outputs.append(
                _score_shards(
                    scoring,
                    shards,
                    pass_blocks,
                    layout.route.relayed(common_ngrams),
                    rare_ngrams,
                )
            )

    combined = reduce(DataFrame.unionByName, pass_outputs)
    is_forwarded = F.col("kind") == katz_shards.MATCHED
    contexts = model_blocks.filter(F.col("kind") != katz_shards.NGRAMS).drop("home")
    forwarded_scores = _score_shards(
        scoring,
        all_shards,
        contexts,
        layout.route.relayed(combined.filter(is_forwarded)),
    )
    scores = result_router.relayed(
        combined.filter(~is_forwarded).unionByName(forwarded_scores)
    )
    return map_shards(scores, result_router.shards, _aggregate_scores, SCORE_SCHEMA)


def _read_model_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}")


def _count_ngrams(
    encoded_docs: DataFrame, token_counts: DataFrame, layout: ShardLayout
) -> DataFrame:
    def combine_and_route(records: np.ndarray) -> pa.RecordBatch:
        records[0] = 1
        ngrams = katz_shards.sum_ngram_counts(records)
        return layout.route.send(ngrams, layout.dealt_by(ngrams[-3], ngrams[-2]))

    common_ngrams = vocabulary.common_ngrams(
        encoded_docs, layout.order, combine_and_route
    )
    rare_ngrams = vocabulary.rare_ngrams(
        encoded_docs, layout.order, token_counts, combine_and_route
    )
    count_shard = partial(katz_shards.count_shard, layout)
    blocks = layout.route.relayed(common_ngrams.unionByName(rare_ngrams))
    return map_shards(blocks, layout.shards, count_shard, TABLE_SCHEMAS["ngrams"])


def _collect_frequency_spectra(ngrams: DataFrame, order: int) -> list[dict[int, int]]:
    counts = range(katz_shards.MAX_DISCOUNTED_COUNT + 2)
    sums = [
        F.array(
            *[F.zeroifnull(F.sum(F.col("spectra")[level][count])) for count in counts]
        )
        for level in range(order - 1)
    ]
    return [dict(enumerate(spectrum)) for spectrum in ngrams.select(*sums).first()]


def _compute_context_weights(
    ngrams: DataFrame, layout: ShardLayout, discounts: Discounts
) -> DataFrame:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from katz_shards.compute_context_sums(
                    layout, discounts, unpack_records(block.as_py())
                )

    blocks = layout.route.relayed(
        ngrams.select("block").mapInArrow(compute_partial_sums, BLOCK_SCHEMA)
    )
    return map_shards(
        blocks, layout.shards, partial(katz_shards.context_weights, discounts)
    )


def _replicate_model(model: KatzModel, n_tokens: int) -> tuple[DataFrame, np.ndarray]:
    """Return the model's blocks, replicated per scoring task, and each shard's replica count.

    A shard gets multiple replicas if it holds a very frequent bigram, or if the ``n_tokens`` to
    score far exceed the training token count. Filtering on ``home``, a replica's source shard,
    avoids reading the other shards' files.
    """
    blocks = model.ngrams.drop("spectra").unionByName(model.contexts)
    tokens_per_task = max(
        3 * model.layout.tokens_per_shard,
        n_tokens / get_shuffle_partitions(blocks.sparkSession),
    )
    required_replicas = F.ceil(
        F.max("n_tokens") * (n_tokens / max(model.n_tokens, 1) / tokens_per_task)
    )
    hot_shards = (
        blocks.groupBy("shard")
        .agg(required_replicas.alias("copies"))
        .filter(F.col("copies") > 1)
    )
    hot_shards = materialise(hot_shards)
    replica_counts = np.ones(model.layout.shards, np.uint32)
    for shard, count in hot_shards.collect():
        replica_counts[shard] = count
    last_address = F.col("shard") + F.zeroifnull(F.col("copies") - 1) * REPLICA_STRIDE
    addresses = F.explode(
        F.sequence("shard", last_address, F.lit(REPLICA_STRIDE))
    ).alias("shard")
    joined = lookup_small(blocks, hot_shards, ["shard"]).withColumn(
        "home", F.col("shard")
    )
    return joined.select(addresses, "kind", "block", "home"), replica_counts


def _score_shards(scoring: ScoringPlan, shards: range, *blocks: DataFrame) -> DataFrame:
    """Co-locate model and token blocks for ``shards``, score them and materialise the output."""
    in_range = (F.col("shard") % REPLICA_STRIDE).between(shards.start, shards.stop - 1)
    selected_blocks = reduce(DataFrame.unionByName, blocks).filter(in_range)
    n_tasks = int(scoring.copies[shards.start : shards.stop].sum())
    return materialise(
        map_shards(selected_blocks, n_tasks, partial(katz_shards.score_shard, scoring))
    )


def _aggregate_scores(_: int, received: ShardInput) -> Iterator[pa.RecordBatch]:
    sums = np.empty((5, 0), np.uint64)
    for _, chunks in received:
        for chunk in chunks:
            combined = whole([sums, chunk])
            sums = katz_shards.sum_by_document(combined[0], combined[1:])
    doc_id, n_tokens, n_known, unigram_score, katz_score = sums.view(np.int64)
    yield pa.record_batch(
        {
            "doc_id": doc_id,
            "n_tokens": n_tokens,
            "n_known": n_known,
            "unigram_score": unigram_score * katz_shards.SCORE_UNIT,
            "score": katz_score * katz_shards.SCORE_UNIT,
        }
    )
