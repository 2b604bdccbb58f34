"""Remove long substrings that duplicate an earlier document, using suffix automata.

Origin passages, which later documents may duplicate, are partitioned into shards of bounded size,
and a suffix automaton is built for each shard. Text is streamed through the automata to compute
matching statistics, and maximal matches that meet the minimum length are removed. Streaming every
document through every automaton would be quadratic, so window hashes first identify the candidate
spans for each shard. Only the automata, which compare the actual words, decide what is removed.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import suffix_automaton
from tallyworks.llm.repeats import find_candidate_spans
from tallyworks.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, merge_spans
from tallyworks.llm.tables import (
    materialise,
    materialise_with_metrics,
    deduplicated_texts,
)
from tallyworks.llm.words import Words, chunks
from tallyworks.operators.joins import lookup_small

# Broadcast the automata up to this total size. Above it, each is sent only to the tasks using it.
MAX_BROADCAST_BYTES = 32 << 20

# Split a shard's matching across tasks once its input exceeds this multiple of the shard size.
_STREAMED_PER_WORD = 4

_PASSAGE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "origin": pa.int64(),
        "is_origin": pa.bool_(),
        "start": pa.int64(),
        "n_words": pa.int64(),
        "words": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_words: int = 13,
    words_per_shard: int = 100_000,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove sequences of at least ``min_words`` words that occur in a document with a lower ID.

    Returns one row per document with ``doc_id``, the original ``n_words``, ``n_removed``, the
    ``removed`` spans of word positions (end exclusive) and the remaining ``text``, with formatting
    preserved. Words are compared exactly, ignoring the whitespace between them. All matches are
    computed on the original input, and repeats within a single document are kept. A null text has
    no words and stays null. Input rows are deduplicated with ``deduplicate_by_id``; other columns
    are ignored.
    """
    texts = deduplicated_texts(docs)
    candidates = materialise(find_candidate_spans(texts, min_words))
    origin_word_count = F.zeroifnull(
        F.sum(F.when(F.col("is_origin"), F.col("n_words")))
    )
    passages, passage_metrics = materialise_with_metrics(
        _extract_passages(texts, candidates), words=origin_word_count
    )
    num_shards = passage_metrics["words"] // words_per_shard + 1
    passages = passages.withColumn(
        "shard", F.pmod("origin", F.lit(num_shards)).cast("int")
    )

    packed_bytes = sum(
        F.octet_length(column) for column in ("alphabet", "states", "transitions")
    )
    automata, automata_metrics = materialise_with_metrics(
        _build_automata(passages.filter("is_origin"), num_shards),
        size=F.zeroifnull(F.sum(packed_bytes + 16 * F.size("doc_ids"))),
    )
    if automata_metrics["size"] <= max_broadcast_bytes:
        automata = F.broadcast(automata)
    batches = _batch_passages(
        passages.filter(~F.col("is_origin")), _STREAMED_PER_WORD * words_per_shard
    )
    matches = batches.join(automata, "shard").mapInArrow(
        partial(_match, min_words), "doc_id long, start long, end long"
    )
    spans = matches.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return texts.join(materialise(spans), "doc_id", "left").mapInArrow(
        _remove_matched_spans,
        f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, text string",
    )


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the words of each candidate span.

    A document has at most two spans per word, regardless of how often it is duplicated.
    """
    longest_spans = candidates.groupBy("doc_id", "is_origin", "origin", "start").agg(
        F.max("end").alias("end")
    )
    spans = F.sort_array(
        F.collect_list(F.struct("origin", "is_origin", "start", "end"))
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = []
            for doc_id, text, doc_spans in zip(
                *(column.to_pylist() for column in chunk.columns)
            ):
                words = text.encode().split()
                for key, group in groupby(doc_spans, itemgetter("origin", "is_origin")):
                    for start, end in merge_spans(
                        map(itemgetter("start", "end"), group)
                    ):
                        passage = b" ".join(words[start:end])
                        rows.append((doc_id, *key, start, end - start, passage))
            yield pa.record_batch(list(zip(*rows)), _PASSAGE_SCHEMA)

    return texts.join(
        longest_spans.groupBy("doc_id").agg(spans.alias("spans")), "doc_id"
    ).mapInArrow(
        extract_partition,
        "doc_id long, origin long, is_origin boolean, start long, n_words long, words binary",
    )


def _build_automata(origin_passages: DataFrame, num_shards: int) -> DataFrame:
    """Build one suffix automaton per shard.

    Passages are added in document order, so those from earlier documents always form a prefix.
    """

    def build_shard_automaton(passages: pa.Table) -> pa.Table:
        passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        words, offsets = [], [0]
        for passage in passages["words"].to_pylist():
            words += [*passage.split(), b""]
            offsets.append(len(words))
        alphabet, states, transitions = suffix_automaton.build_automaton(words)
        return pa.table(
            {
                "shard": passages["shard"][:1],
                "doc_ids": [passages["doc_id"].to_pylist()],
                "offsets": [offsets],
                "alphabet": [alphabet],
                "states": [states],
                "transitions": [transitions],
            }
        )

    schema = (
        "shard int, doc_ids array<long>, offsets array<long>, "
        "alphabet binary, states binary, transitions binary"
    )
    partitioned = origin_passages.select(
        "shard", "doc_id", "start", "words"
    ).repartition(num_shards, "shard")
    return partitioned.groupBy("shard").applyInArrow(build_shard_automaton, schema)


def _batch_passages(passages: DataFrame, words_per_batch: int) -> DataFrame:
    """Group the passages to match against each shard into batches of bounded size."""
    num_batches = F.ceil(F.sum("n_words") / words_per_batch).alias("parts")
    with_batch_counts = lookup_small(
        passages, passages.groupBy("shard").agg(num_batches), ["shard"]
    )
    batch_id = F.pmod(F.xxhash64("doc_id", "start"), F.col("parts")).alias("part")
    passage_list = F.collect_list(F.struct("doc_id", "start", "words")).alias(
        "passages"
    )
    return with_batch_counts.groupBy("shard", batch_id).agg(passage_list)


def _match(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (row,) = batch.slice(row_index, 1).to_pylist()
            automaton = suffix_automaton.SuffixAutomaton(
                row["alphabet"], row["states"], row["transitions"]
            )
            matches = []
            for doc_id, start, words in map(dict.values, row["passages"]):
                prefix_length = row["offsets"][bisect_left(row["doc_ids"], doc_id)]
                lengths = automaton.matching_statistics(words.split(), prefix_length)
                lengths_by_end = enumerate(zip(lengths, [*lengths[1:], 0]), start + 1)
                matches += [
                    (doc_id, end - length, end)
                    for end, (length, next_length) in lengths_by_end
                    if next_length <= length and length >= min_words
                ]
            columns = np.array(matches, np.int64).reshape(-1, 3).T
            yield pa.record_batch(dict(zip(["doc_id", "start", "end"], columns)))


def _remove_matched_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = Words(chunk["text"])
        texts = chunk["text"].to_pylist()
        matches = chunk["spans"].to_pylist()
        removed = [
            merge_spans(map(itemgetter("start", "end"), spans or []))
            for spans in matches
        ]
        for text_index, spans in enumerate(removed):
            if spans:
                texts[text_index] = _remove_spans(words, text_index, spans)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in removed
                ],
                "removed": pa.array(removed, ARROW_SPANS_TYPE),
                "text": pa.array(texts, pa.string()),
            }
        )


def _remove_spans(words: Words, text_index: int, spans: list[tuple[int, int]]) -> str:
    """Return a text with the given word spans and their trailing whitespace removed."""
    word_starts = words.starts[
        words.offsets[text_index] : words.offsets[text_index + 1]
    ]
    byte_offsets = np.append(word_starts, words.text_starts[text_index + 1] - 1)
    bounds = [
        words.text_starts[text_index],
        *byte_offsets[np.ravel(spans)],
        byte_offsets[-1],
    ]
    return b"".join(
        words.data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    ).decode()
