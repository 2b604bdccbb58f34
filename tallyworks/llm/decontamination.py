"""Detect benchmark passages in training documents, tolerating a few word substitutions.

A spaced seed hashes some words of an n-gram and ignores the others. With suitable masks, at least
one seed is unaffected by any allowed set of substitutions, so the seed join has no false negatives.
Based on Burkhardt and Kärkkäinen, "Better filtering with gapped q-grams" (CPM 2001).
Implemented entirely with native Spark expressions.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.tables import deduplicate_by_id, materialise, deduplicated_texts
from tallyworks.operators.joins import lookup_small

# A seed hashes the words marked "1". Together these masks tolerate any 2 substitutions in 13 words.
MASKS = ("11110111", "111101011", "11001001111")

# Maximum benchmark seeds (about 400 bytes each) to broadcast, to verify hits without a shuffle.
MAX_BROADCAST_SEEDS = 100_000

# Maximum number of 64-bit rows in the broadcast seed Bloom filter, regardless of benchmark size.
FILTER_ROWS = 1 << 22

_WORD = r"[\p{L}\p{M}\p{N}]+"


def is_lossless(masks: Sequence[str], window: int, substitutions: int) -> bool:
    """Check that, for any set of substitutions in a window, some mask placement avoids them all."""
    placements = [
        {start + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for start in range(window - len(mask) + 1)
    ]
    return all(
        any(placement.isdisjoint(substituted) for placement in placements)
        for substituted in combinations(range(window), substitutions)
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    substitutions: int = 2,
    masks: Sequence[str] = MASKS,
    min_item_words: int = 1,
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Flag each document that overlaps the ``text`` of a ``benchmark`` item.

    An overlap is an alignment of the two texts with at most ``substitutions`` mismatches in
    ``window`` consecutive word positions; a position outside either text counts as a mismatch.
    Words are lowercased runs of letters and digits.

    An item too short for this rule must match exactly, as a contiguous phrase. Such items need at
    least ``min_item_words`` words; raise it if some benchmark items are common phrases. A text
    with no words never matches.

    Returns ``doc_id``, ``contaminated``, ``n_matched`` (the number of matched words), their
    ``positions`` and the ``item_ids``. A passage shared by several items is attributed to the
    lowest id. Documents are deduplicated as in ``deduplicate_by_id``; other columns are ignored.
    """
    if any(mask[:1] + mask[-1:] != "11" for mask in masks):
        raise ValueError("a mask must start and end with a one")
    if not is_lossless(masks, window, substitutions):
        raise ValueError(
            f"these masks can miss {substitutions} substitutions in {window} words"
        )
    texts = deduplicated_texts(docs)
    offsets = range(min(map(len, masks)) - window, window)
    context = F.slice("padded", F.col("position") + 1, len(offsets))
    benchmark_seeds = materialise(
        _generate_seeds(
            benchmark.select("item_id", "text"), "item_id", masks, -offsets.start
        )
        .groupBy("seed", context.alias("expected"))
        .agg(F.min("item_id").alias("item_id"))
    )
    candidates = _apply_bloom_filter(
        _generate_seeds(texts, "doc_id", masks, -offsets.start), benchmark_seeds
    ).select("doc_id", "position", "seed", context.alias("found"))
    matches = (
        lookup_small(candidates, benchmark_seeds, ["seed"], max_broadcast_seeds)
        .withColumn("equal", _word_match_bitmask())
        .withColumn(
            "matched", _bits_in_matching_windows(len(offsets), window, substitutions)
        )
        .select("doc_id", "item_id", "position", "matched")
    )
    short_items = benchmark.select("item_id", _words().alias("expected")).filter(
        F.size("expected").between(max(min_item_words, 1), window - substitutions - 1)
    )
    if lengths := sorted(
        n for (n,) in short_items.select(F.size("expected")).distinct().collect()
    ):
        exact_matches = _match_whole_items(
            texts, short_items, lengths, -offsets.start, max_broadcast_seeds
        )
        matches = matches.unionByName(exact_matches)
    overlaps = (
        matches.distinct()
        .withColumn("bit", F.explode(F.lit(list(range(len(offsets))))))
        .filter(F.bit_get("matched", "bit") == 1)
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.col("position") + F.col("bit") + offsets.start).alias(
                "positions"
            ),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    positions, item_ids = (
        F.sort_array(F.coalesce(name, F.array())) for name in ("positions", "item_ids")
    )
    all_docs = texts.select("doc_id").join(overlaps, "doc_id", "left")
    return all_docs.select(
        "doc_id",
        F.col("positions").isNotNull().alias("contaminated"),
        F.size(positions).cast("long").alias("n_matched"),
        positions.alias("positions"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs`` and drop rows flagged by ``detect_contamination``; keep all columns."""
    docs = deduplicate_by_id(docs)
    contaminated_ids = (
        detect_contamination(docs, benchmark, **options)
        .filter("contaminated")
        .select("doc_id")
    )
    return docs.join(materialise(contaminated_ids), "doc_id", "left_anti")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)


def _hash_words(words_col: str) -> Column:
    return F.transform(words_col, lambda word: F.xxhash64(word))


def _generate_seeds(
    texts: DataFrame, id_col: str, masks: Sequence[str], padding: int
) -> DataFrame:
    """Return one seed per ``position`` and mask that fits, plus the words ``padded`` with nulls."""
    position = F.col("position")
    seeds = [
        F.when(
            position + len(mask) <= F.size("hashes"),
            F.xxhash64(
                F.lit(i),
                *[F.get("hashes", position + offset) for offset in _mask_offsets(mask)],
            ),
        )
        for i, mask in enumerate(masks)
    ]
    # A non-outer explode would make Spark tokenise each text again to check for an empty array.
    return (
        texts.select(id_col, _words().alias("words"))
        .withColumn("hashes", _hash_words("words"))
        .withColumn("padded", F.concat(F.array_repeat(F.lit(None), padding), "words"))
        .select("*", F.posexplode_outer("hashes").alias("position", "hash"))
        .select(id_col, "padded", "position", F.explode(F.array(*seeds)).alias("seed"))
        .filter(F.col("seed").isNotNull())
    )


def _match_whole_items(
    texts: DataFrame,
    items: DataFrame,
    lengths: list[int],
    padding: int,
    max_broadcast_seeds: int,
) -> DataFrame:
    """Find each ``position`` where a text exactly matches an item's ``expected`` words.

    ``lengths`` lists the items' word counts. The ``matched`` bitmask has one bit set per word,
    starting at bit ``padding``.
    """
    distinct_items = items.groupBy("expected").agg(F.min("item_id").alias("item_id"))
    benchmark_seeds = materialise(
        distinct_items.withColumn("seed", F.xxhash64(_hash_words("expected")))
    )
    position = F.col("position")
    length = F.col("length")
    ngrams = (
        texts.select("doc_id", _words().alias("words"))
        .withColumn("hashes", _hash_words("words"))
        .select("*", F.posexplode_outer("hashes").alias("position", "hash"))
        .withColumn("length", F.explode(F.lit(lengths)))
        .filter(position + length <= F.size("hashes"))
        .withColumn("seed", F.xxhash64(F.slice("hashes", position + 1, length)))
    )
    candidates = _apply_bloom_filter(ngrams, benchmark_seeds).select(
        "doc_id",
        "position",
        "seed",
        F.slice("words", position + 1, length).alias("found"),
    )
    bitmask = F.call_function("shiftleft", F.lit(1).cast("long"), F.size("found")) - 1
    return (
        lookup_small(candidates, benchmark_seeds, ["seed"], max_broadcast_seeds)
        .filter(F.col("found") == F.col("expected"))
        .select(
            "doc_id",
            "item_id",
            "position",
            F.shiftleft(bitmask, padding).alias("matched"),
        )
    )


def _apply_bloom_filter(seeds: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Keep the seeds present in ``benchmark_seeds``, plus a few false positives.

    Each benchmark seed sets three bits in one row of the Bloom filter.
    """
    row_index = F.pmod("seed", F.lit(FILTER_ROWS)).alias("row")
    one = F.lit(1).cast("long")
    bit_indices = [
        F.shiftright("seed", shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    ]
    first, second, third = (
        F.call_function("shiftleft", one, bit) for bit in bit_indices
    )
    bitmask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_filter = benchmark_seeds.groupBy(row_index).agg(
        F.bit_or(bitmask).alias("bits")
    )
    probed = seeds.select("*", row_index).join(F.broadcast(bloom_filter), "row")
    return probed.filter(F.col("bits").bitwiseAND(bitmask) == bitmask)


def _word_match_bitmask() -> Column:
    """Build a bitmask of the positions around a seed hit where both texts have the same word.

    Higher-order functions keep this rarely run step out of the generated loop over all seeds.
    Unrolling it makes that loop too large for the JVM to compile.
    """
    is_equal = F.zip_with(
        "found", "expected", lambda found, expected: found == expected
    )
    return F.aggregate(
        F.reverse(is_equal),
        F.lit(0).cast("long"),
        lambda acc, is_match: 2 * acc + F.when(is_match, 1).otherwise(0),
    )


def _bits_in_matching_windows(length: int, window: int, substitutions: int) -> Column:
    """Keep the bits of ``equal`` that lie in a window with at most ``substitutions`` mismatches."""
    matched = F.lit(0)
    for start in range(length - window + 1):
        window_bits = F.col("equal").bitwiseAND((1 << window) - 1 << start)
        is_match = F.bit_count(window_bits) >= window - substitutions
        matched = matched.bitwiseOR(F.when(is_match, window_bits).otherwise(0))
    return matched
