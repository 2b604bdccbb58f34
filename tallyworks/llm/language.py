"""Word-level language identification for texts that may contain code-switching.

A conditional random field (CRF) labels each word using its affixes, character n-grams, lexicon
membership and neighbouring labels. It is trained on documents with one label each, whose
passages are spliced into synthetic code-switched sequences.
"""

from bisect import bisect_right
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm import crf
from tallyworks.llm.arrays import list_element_indices, mix64
from tallyworks.llm.words import map_texts, pieces

UNDETERMINED = "und"

HASHED_FEATURES = 1 << 17
MAX_NGRAM = 3
MAX_AFFIX = 4
LEXICON_WORDS = 200

# Training sequence length and mean monolingual passage length, in words.
_CHAIN_WORDS = 64
_PASSAGE_WORDS = 24

# Memory budget per prediction batch, and estimated usage per byte of text: for the tokens, and
# for their per-language probabilities.
_GROUP_MEMORY = 32 << 20
_MEMORY_PER_BYTE = 16
_MEMORY_PER_BYTE_AND_LANGUAGE = 5

# Bytes of distinct words per feature extraction batch. The features are over 100 times larger.
_FEATURED_BYTES = 32 << 10

_SEGMENT = ["lang", "start", "end"]
_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, "
    "segments: array<struct<lang: string, start: long, end: long>>>"
)


class Lexicon(NamedTuple):
    """The most frequent words per language, each with an ID for the set of languages listing it."""

    words: list[str]
    listings: np.ndarray


class LanguageModel(NamedTuple):
    """The model returned by ``fit``. The CRF, ``field``, is None if there are no languages."""

    languages: list[str]
    lexicon: Lexicon | None = None
    field: crf.LinearChainCRF | None = None


class _Tokens(NamedTuple):
    """Tokens containing a letter, each with its index into ``words``, text index and position."""

    words: pa.Array
    symbols: np.ndarray
    text: np.ndarray
    position: np.ndarray


def fit(
    labelled_docs: DataFrame,
    *,
    docs_per_language: int = 400,
    chars_per_doc: int = 400,
    max_passages: int = 25_600,
    iterations: int = 30,
) -> LanguageModel:
    """Train a model on rows whose ``text`` contains a letter and whose ``lang`` is not null.

    Training uses a bounded sample covering every language: at most ``docs_per_language`` rows each
    contribute a passage of ``chars_per_doc`` characters. If the total would exceed ``max_passages``,
    the more frequent languages are downsampled. Raises ``ValueError`` if there are more languages
    than ``max_passages``. Rows and passages are sampled by a hash of ``doc_id`` and text, so
    training is deterministic.
    """
    sample = _sample_training_passages(
        labelled_docs, docs_per_language, chars_per_doc, max_passages
    )
    tokens = _tokenise(sample["text"].combine_chunks())
    if not len(tokens.symbols):
        return LanguageModel([])
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    labels = labels[tokens.text]
    lexicon = _build_lexicon(tokens, labels, len(languages))

    rng = np.random.default_rng(0)
    is_boundary = (rng.random(len(labels)) < 1 / _PASSAGE_WORDS) | (
        np.diff(labels, prepend=-1) != 0
    )
    permutation = np.argsort(
        rng.random(len(labels) + 1)[np.cumsum(is_boundary)], kind="stable"
    )
    lengths = np.bincount(np.arange(len(labels)) // _CHAIN_WORDS)
    sequences = crf.SequenceBatch(
        tokens.symbols[permutation], lengths, *_extract_features(tokens.words, lexicon)
    )
    shape = len(languages), HASHED_FEATURES + int(lexicon.listings.max()) + 1
    crf_model = crf.fit(sequences, labels[permutation], shape, iterations)
    return LanguageModel(languages.tolist(), lexicon, crf_model)


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct with the full text's dominant ``lang``, its ``score`` and its ``segments``.

    The score is the expected fraction of words in that language; ties are broken alphabetically.
    A segment is a range ``start:end`` of word positions with the same most likely language.
    Words without letters are skipped. Text that is null or has no letters gets ``und`` with a
    score of zero, as does all text if the model is empty.
    """
    return map_texts(
        lambda texts: _predict_languages(texts, model), _PREDICTION_SCHEMA, text
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where a known language scores at least ``min_score``, without deduplicating.

    All columns are preserved, and a null ``lang`` is filled with the detected language.
    """
    scored = docs.select(
        F.struct("*").alias("row"), detect_language(F.col("text"), model).alias("found")
    )
    prediction = F.col("found")
    filtered = scored.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
    row_with_lang = F.col("row").withField(
        "lang", F.coalesce("row.lang", prediction["lang"])
    )
    return filtered.select(row_with_lang.alias("row")).select("row.*")


def _sample_training_passages(
    labelled_docs: DataFrame, docs: int, chars: int, max_passages: int
) -> pa.Table:
    candidates = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", F.xxhash64("doc_id", "text").alias("draw"))
    lang_stats_df = candidates.groupBy("lang").agg(
        F.count("*").alias("count"), F.min("draw").alias("spare")
    )
    lang_stats = lang_stats_df.limit(max_passages + 1).toArrow()
    if len(lang_stats) > max_passages:
        raise ValueError(
            f"there are more languages than the {max_passages} passages to learn from"
        )
    quota = _per_language_quota(lang_stats["count"].to_numpy(), docs, max_passages)
    # Keep a fallback row per language, ranked last, in case sampling drops all of its rows.
    is_excluded = F.pmod("draw", "count") >= 2 * docs
    with_stats = candidates.join(
        F.broadcast(labelled_docs.sparkSession.createDataFrame(lang_stats)), "lang"
    )
    downsampled = with_stats.filter(~is_excluded | (F.col("draw") == F.col("spare")))
    trimmed_text = F.regexp_replace("text", r"^\P{L}+", "")
    start = F.pmod(
        F.xxhash64("draw"), F.greatest(F.length(trimmed_text) - chars, F.lit(0)) + 1
    )
    passage = F.substr(trimmed_text, start.cast("int") + 1, F.lit(chars))
    passages = downsampled.withColumn("text", passage).distinct()
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(is_excluded, "draw", "text")
    )
    sample = passages.withColumn("rank", rank).filter(F.col("rank") <= quota)
    return sample.toArrow().sort_by([("lang", "ascending"), ("rank", "ascending")])


def _per_language_quota(counts: np.ndarray, max_quota: int, max_total: int) -> int:
    """Return the largest per-language row limit, up to ``max_quota``, that fits ``max_total``."""
    return bisect_right(
        range(1, max_quota + 1), max_total, key=lambda n: np.minimum(counts, n).sum()
    )


def _tokenise(texts: pa.Array) -> _Tokens:
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(texts.fill_null(""))
    )
    text_ids, positions = list_element_indices(
        pc.list_value_length(token_lists).to_numpy()
    )
    raw_tokens = token_lists.flatten().dictionary_encode()
    letters = pc.replace_substring_regex(raw_tokens.dictionary, r"^\PL+|[^\pL\pM]+", "")
    words = pc.utf8_lower(letters).dictionary_encode()
    word_ids = words.indices.to_numpy()[raw_tokens.indices.to_numpy()]
    has_letter = pc.binary_length(words.dictionary).to_numpy()[word_ids] > 0
    return _Tokens(
        words.dictionary,
        word_ids[has_letter],
        text_ids[has_letter],
        positions[has_letter],
    )


def _build_lexicon(tokens: _Tokens, labels: np.ndarray, n_languages: int) -> Lexicon:
    in_lexicon = np.zeros((len(tokens.words), n_languages), bool)
    for language in range(n_languages):
        counts = np.bincount(
            tokens.symbols[labels == language], minlength=len(tokens.words)
        )
        top_word_ids = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        in_lexicon[top_word_ids, language] = counts[top_word_ids] > 0
    word_ids = np.flatnonzero(in_lexicon.any(axis=1))
    _, language_set_ids = np.unique(in_lexicon[word_ids], axis=0, return_inverse=True)
    return Lexicon(tokens.words.take(word_ids).to_pylist(), language_set_ids + 1)


def _extract_features(
    words: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, feature ID) pairs as two parallel arrays."""
    delimited = "<" + "><".join(words.to_numpy(zero_copy_only=False)) + ">"
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    lengths = pc.utf8_length(words).to_numpy() + 2
    word_ids, offsets = list_element_indices(lengths)
    remaining_chars = lengths[word_ids] - offsets
    lexicon_indices = (
        pc.index_in(words, pa.array(lexicon.words, words.type)).fill_null(-1).to_numpy()
    )
    feature_word_ids = [np.arange(len(words))]
    features = [HASHED_FEATURES + np.append(lexicon.listings, 0)[lexicon_indices]]
    hashes = np.zeros_like(code_points)
    for n in range(1, MAX_AFFIX + 2):
        hashes = mix64(hashes + np.roll(code_points, 1 - n))
        is_affix = (offsets == 0) | (remaining_chars == n)
        is_feature = (remaining_chars >= n) & (is_affix | (n <= MAX_NGRAM))
        feature_word_ids.append(word_ids[is_feature])
        features.append(hashes[is_feature].view(np.int64) & HASHED_FEATURES - 1)
    return np.concatenate(feature_word_ids), np.concatenate(features)


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    """Label whole texts in groups of bounded memory, which hold less the more languages there are.

    A group takes a step for each word of its longest text, so texts of like length go together.
    """
    order = np.argsort(-pc.binary_length(texts).fill_null(0).to_numpy(), kind="stable")
    memory_per_byte = _MEMORY_PER_BYTE + _MEMORY_PER_BYTE_AND_LANGUAGE * len(
        model.languages
    )
    batches = pieces(texts.take(order), _GROUP_MEMORY // memory_per_byte)
    predictions = pa.concat_arrays([_predict_group(batch, model) for batch in batches])
    return predictions.take(np.argsort(order))


def _word_scores(words: pa.Array, model: LanguageModel) -> np.ndarray:
    feature_batches = (
        _extract_features(batch, model.lexicon)
        for batch in pieces(words, _FEATURED_BYTES)
    )
    return np.concatenate([model.field.scores(*pairs) for pairs in feature_batches])


def _predict_group(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    tokens = _tokenise(texts)
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    if model.languages and len(tokens.symbols):
        text_ids, positions = tokens.text, tokens.position
        lengths = np.bincount(text_ids, minlength=len(texts))
        scores = _word_scores(tokens.words, model)
        marginals, _ = crf.forward_backward(
            scores, tokens.symbols, lengths, model.field.transitions, count_moves=False
        )
    else:
        text_ids = positions = np.zeros(0, np.int64)
        lengths, marginals = np.zeros(len(texts), np.int64), np.zeros((0, 1))
    totals = np.array(
        [np.bincount(text_ids, column, len(texts)) for column in marginals.T]
    )
    dominant_lang = np.where(lengths > 0, totals.argmax(axis=0), len(model.languages))
    score = np.minimum(totals.max(axis=0) / np.maximum(lengths, 1), 1.0)

    labels = marginals.argmax(axis=1)
    run_keys = text_ids * len(lang_codes) + labels
    run_starts = np.flatnonzero(np.diff(run_keys, prepend=-1))
    run_ends = np.flatnonzero(np.diff(run_keys, append=-1))
    columns = [
        lang_codes.take(labels[run_starts]),
        positions[run_starts],
        positions[run_ends] + 1,
    ]
    offsets = np.searchsorted(text_ids[run_starts], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    segments = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, _SEGMENT)
    )
    return pa.StructArray.from_arrays(
        [lang_codes.take(dominant_lang), score, segments], ["lang", "score", "segments"]
    )
