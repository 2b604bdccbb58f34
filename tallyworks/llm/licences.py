"""Licence detection for a file tree, from each file's own notice or the nearest licence file."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.licence_templates import FULL_TEXTS, ALL_RIGHTS_RESERVED, TEMPLATES
from tallyworks.llm.licence_windows import candidate_windows
from tallyworks.llm.tables import deduplicate_by_id, materialise
from tallyworks.operators.joins import lookup_join, lookup_small
from tallyworks.operators.skew import get_shuffle_partitions

UNRECOGNISED = "NOASSERTION"

# Window lengths to try for a header, which can start at any line or sentence.
HEADER_LINES = (1, 2, 3, 4, 6, 8, 12, 16, 24)

LICENCE_FILE = r"(?i)(^|/)((un)?licen[sc]e|copying)(-[^/]*|\.(txt|md|rst|lesser))?$"

_LINE_END = r"[\r\n]+|(?<=\p{L}\.) (?=\p{Lu})"
_WORD = r"\p{L}+|[0-9]+(\.[0-9]+)?"


def scan_licences(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    full_texts: Sequence[tuple[str, str]] = FULL_TEXTS,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the ``licence`` of each ``doc_id`` in a table with ``path`` and ``text`` columns.

    Headers anywhere in a text, and entire licence files, are matched against ``templates``, a
    sequence of (licence, text) pairs, by cosine similarity of unigram and bigram TF-IDF vectors.
    Licence files are also matched against ``full_texts``, which has the same format but its own IDF.

    A file's own licence is its best match scoring at least ``min_similarity``. Any licence takes
    precedence over an all-rights-reserved notice, and ties are broken by licence name. A file with
    no match inherits from the best licence file in the nearest enclosing directory that has one.
    An unmatched licence file yields ``NOASSERTION``, so it still blocks inheritance from parent
    directories.

    The result also includes ``path``, ``similarity``, ``declared_in`` (the id of the declaring
    file) and ``inherited``; the last three are null if no licence is found. A null text declares
    no licence, and a file with a null path belongs to no directory. Input rows are deduplicated
    with ``deduplicate_by_id``.
    """
    files = deduplicate_by_id(files.select("doc_id", "path", "text"))
    is_licence_file = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    whole_text = (
        F.when(is_licence_file, F.array("text")).otherwise(F.array()).alias("whole")
    )
    index = materialise(_build_template_index(files.sparkSession, templates))
    headers = _candidate_headers(F.col("lines"), index, len(templates), min_similarity)
    with_lines = files.withColumn("lines", F.split("text", _LINE_END))
    candidates = materialise(
        with_lines.select(
            "doc_id", "path", F.array_distinct(headers).alias("headers"), whole_text
        )
    )
    passages = F.array_union("headers", "whole")
    matches = _match_passages(candidates, passages, templates, index, min_similarity)
    if full_texts:
        full_index = materialise(_build_template_index(files.sparkSession, full_texts))
        full_matches = _match_passages(
            candidates, F.col("whole"), full_texts, full_index, min_similarity
        )
        matches = matches.unionByName(full_matches)
    best_matches = matches.groupBy("doc_id").agg(F.min("match").alias("own"))

    fallback = F.when(is_licence_file, _match(F.lit(UNRECOGNISED), F.lit(0.0)))
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    classified = candidates.join(best_matches, "doc_id", "left").select(
        "doc_id",
        "path",
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "directory"
        ),
        F.coalesce("own", fallback).alias("own"),
    )
    classified = materialise(classified)
    dir_licences = (
        classified.filter(is_licence_file)
        .groupBy("directory")
        .agg(F.min("own").alias("above"))
    )
    resolved = lookup_join(
        classified,
        _find_inherited_licences(classified, materialise(dir_licences)),
        ["directory"],
    )
    match = F.coalesce("own", "above")
    return resolved.select(
        "doc_id",
        "path",
        *[match[name].alias(name) for name in ("licence", "similarity", "declared_in")],
        F.when(match.isNotNull(), F.col("own").isNull()).alias("inherited"),
    )


def _candidate_headers(
    lines: Column, index: DataFrame, n_templates: int, min_similarity: float
) -> Column:
    """Return the text of each line window that could reach ``min_similarity`` to a template."""
    vocabulary = index.select("term", "idf").toArrow()
    oov_idf = 1 + math.log(1 + n_templates)
    words = F.transform(lines, _words)
    windows = candidate_windows(
        words, HEADER_LINES, vocabulary, oov_idf, min_similarity
    )
    return F.transform(
        windows,
        lambda window: F.array_join(
            F.slice(lines, window["start"] + 1, window["length"]), " "
        ),
    )


def _words(text: Column) -> Column:
    us_spelling = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    normalised = F.regexp_replace(us_spelling, r"(?<=[0-9])\.0\b", "")
    return F.regexp_extract_all(normalised, F.lit(_WORD), 0)


def _term_frequencies(passages: DataFrame) -> DataFrame:
    """Compute the sublinear frequency ``tf`` of each unigram and bigram ``term`` per ``key``."""
    words = passages.select("key", _words(F.col("passage")).alias("words"))
    bigrams = F.transform(
        "words", lambda word, i: F.concat(word, F.lit(" "), F.get("words", i + 1))
    )
    terms = words.select(
        "key", F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
    )
    return terms.groupBy("key", "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _idf(n_templates: int, doc_freq: Column) -> Column:
    return 1 + F.log((1 + n_templates) / (1 + doc_freq))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of template terms with their ``idf`` and L2-normalised weights."""
    template_texts = F.posexplode(F.lit([text for _, text in templates])).alias(
        "key", "passage"
    )
    terms = _term_frequencies(spark.range(1, numPartitions=1).select(template_texts))
    idf = _idf(len(templates), F.count("*").over(Window.partitionBy("term")))
    weight = F.col("tf") * F.col("idf")
    unit_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("key"))
    )
    return (
        terms.withColumn("idf", idf)
        .withColumn(
            "posting",
            F.struct(F.col("key").alias("template"), unit_weight.alias("other")),
        )
        .groupBy("term", "idf")
        .agg(F.collect_list("posting").alias("postings"))
    )


def _find_closest_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], index: DataFrame
) -> DataFrame:
    """Return the ``licence`` and ``similarity`` of the closest template to each passage.

    A passage's squared norm is aggregated along with the dot products, under a null template.
    Passages are repartitioned by key first to avoid shuffling the exploded terms and products.
    """
    passages = passages.repartition(
        get_shuffle_partitions(passages.sparkSession), "key"
    )
    weight = F.col("tf") * F.coalesce("idf", _idf(len(templates), F.lit(0)))
    self_posting = F.struct(
        F.lit(None).cast("int").alias("template"), weight.alias("other")
    )
    postings = F.concat(F.array(self_posting), F.coalesce("postings", F.array()))
    dot_products = (
        lookup_small(_term_frequencies(passages), index, ["term"])
        .select("key", weight.alias("weight"), F.inline(postings))
        .groupBy("key", "template")
        .agg(F.sum(F.col("weight") * F.col("other")).alias("product"))
    )
    licence = F.get(F.lit([licence for licence, _ in templates]), "template").alias(
        "licence"
    )
    sort_key = F.struct(-F.round("product", 9), licence, "product")
    is_self_product = F.col("template").isNull()
    best = dot_products.groupBy("key").agg(
        F.min(F.when(~is_self_product, sort_key)).alias("best"),
        F.sqrt(F.max(F.when(is_self_product, F.col("product")))).alias("length"),
    )
    similarity = F.round(F.col("best.product") / F.col("length"), 9)
    return best.select("key", "best.licence", similarity.alias("similarity"))


def _match_passages(
    files: DataFrame,
    passages: Column,
    templates: Sequence[tuple[str, str]],
    index: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return a ``match`` per passage reaching ``min_similarity``, scoring duplicates only once."""
    keyed = files.select("doc_id", F.explode(passages).alias("passage")).withColumn(
        "key", F.xxhash64("passage")
    )
    scored = _find_closest_templates(
        keyed.select("key", "passage").distinct(), templates, index
    )
    accepted = materialise(scored.filter(F.col("similarity") >= min_similarity))
    matches = lookup_join(keyed.drop("passage"), accepted, ["key"], "inner")
    return matches.select(
        "doc_id", _match(F.col("licence"), F.col("similarity")).alias("match")
    )


def _match(licence: Column, similarity: Column) -> Column:
    """Build a match struct whose ascending sort order puts the best match first."""
    return F.struct(
        licence.isin(ALL_RIGHTS_RESERVED, UNRECOGNISED).alias("grants_nothing"),
        (-similarity).alias("rank"),
        licence.alias("licence"),
        similarity.alias("similarity"),
        F.col("doc_id").alias("declared_in"),
    )


def _find_inherited_licences(files: DataFrame, dir_licences: DataFrame) -> DataFrame:
    """Return the nearest licence match for each ``directory`` as ``above``.

    Each distinct directory is joined to its ancestors, itself included, only once.
    """
    directories = files.select("directory").dropna().distinct()
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestors = F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    dir_ancestors = materialise(
        directories.withColumn("ancestor", F.explode(ancestors))
    )
    matches = lookup_join(
        dir_ancestors, dir_licences.toDF("ancestor", "above"), ["ancestor"], "inner"
    )
    nearest = F.max_by("above", F.size("ancestor")).alias("above")
    return materialise(matches.groupBy("directory").agg(nearest))
