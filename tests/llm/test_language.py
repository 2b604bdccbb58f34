"""Test language identification against brute-force enumeration and on held-out documents."""

import tracemalloc
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyworks.llm import language, queries
from tallyworks.llm.crf import LinearChainCRF, forward_backward
from tallyworks.llm.tables import read_corpus
from tests.llm.support import documents, collect_by_key, stored, table

pytestmark = pytest.mark.side_by_side

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return language.fit(read_corpus(spark, sample_dir))


@pytest.fixture(scope="module")
def unseen(large_dir):
    """Return 80 words per language from documents outside the training set."""
    long_docs = [doc for doc in stored(large_dir, "documents") if doc["n_chars"] > 2000]
    return {
        doc["lang"]: doc["text"].split()[:80]
        for doc in long_docs
        if "|" not in doc["text"]
    }


def predict_verdicts(spark, model, texts):
    docs = documents(spark, enumerate(texts))
    predictions = collect_by_key(
        docs.select(
            "doc_id", language.detect_language(F.col("text"), model).alias("verdict")
        )
    )
    return [predictions[doc_id]["verdict"] for doc_id in range(len(texts))]


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    lengths = np.array([2, 0, 5, 1, 5, 3])
    symbols = rng.integers(4, size=lengths.sum())
    marginals = []
    transition_counts = np.zeros((3, 3))
    for sequence in np.split(symbols, np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(sequence))]
        log_scores = [
            scores[sequence, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths
        ]
        weights = np.exp(log_scores) / np.exp(log_scores).sum()
        marginals.append(
            sum(weight * np.eye(3)[path] for weight, path in zip(weights, paths))
        )
        for weight, path in zip(weights, paths):
            for transition in pairwise(path):
                transition_counts[transition] += weight
    actual = forward_backward(scores, symbols, lengths, transitions)
    assert np.allclose(actual[0], np.vstack(marginals)) and np.allclose(
        actual[1], transition_counts
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    actual = collect_by_key(queries.language_id(spark, sample_dir))
    docs = stored(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {id for id in actual if actual[id]["held_out"]} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean([actual[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out])
        > 0.98
    )
    assert len(actual) == len(docs) and all(
        0 <= row["score"] <= 1 for row in actual.values()
    )


def test_detects_language_switch_boundaries_within_tolerance(spark, model, unseen):
    (prediction,) = predict_verdicts(
        spark, model, [" ".join(unseen["de"] + unseen["es"][:40] + unseen["de"])]
    )
    assert [segment["lang"] for segment in prediction["segments"]] == ["de", "es", "de"]
    assert [segment["end"] for segment in prediction["segments"]] == pytest.approx(
        [80, 120, 200], abs=3
    )
    assert (prediction["lang"], prediction["score"]) == (
        "de",
        pytest.approx(0.8, abs=0.03),
    )
    assert (model.field.transitions.argmax(axis=1) == range(len(model.languages))).all()


def test_long_text_is_not_truncated(spark, model, unseen):
    (prediction,) = predict_verdicts(
        spark, model, [" ".join(unseen["en"] * 300 + unseen["fr"] * 700)]
    )
    assert (prediction["lang"], prediction["score"]) == (
        "fr",
        pytest.approx(0.7, abs=0.02),
    )


@pytest.mark.parametrize(
    ("n_languages", "n_texts", "n_distinct"),
    [(4, 1_000, 1_000), (4, 300, 1_000_000), (40, 200, 1_000)],
    ids=["much text", "rare words", "many languages"],
)
def test_batch_prediction_uses_bounded_memory_and_matches_per_row(
    n_languages, n_texts, n_distinct
):
    # Synthetic data: words of random letters and a model with random weights.
    rng = np.random.default_rng(0)
    words = (
        rng.integers(ord("a"), ord("z"), (n_distinct, 5), np.uint32).view("U5").ravel()
    )
    random_texts = [
        " ".join(rng.choice(words, n)) for n in rng.integers(1_300, size=n_texts)
    ]
    texts = pa.array([None, "42", *random_texts])
    emissions = rng.normal(scale=0.1, size=(n_languages, language.HASHED_FEATURES + 2))
    model = language.LanguageModel(
        [f"l{n:02}" for n in range(n_languages)],
        language.Lexicon([words[0].item()], np.array([1])),
        LinearChainCRF(emissions, 8 * np.eye(n_languages)),
    )
    tracemalloc.start()
    try:
        actual = language._predict_languages(texts, model)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(actual) == len(texts)
    for i in [0, *range(1, len(texts), 37)]:
        (expected,) = language._predict_languages(texts[i : i + 1], model).to_pylist()
        assert actual[i].as_py() == expected | {
            "score": pytest.approx(expected["score"], abs=1e-12)
        }
    assert peak_bytes < 48 << 20


def test_only_texts_without_letters_are_undetermined(spark, model):
    *no_letters, unseen_script = predict_verdicts(
        spark, model, [None, "", " \n", "12 ?! ́", "語"]
    )
    assert no_letters == [{"lang": "und", "score": 0.0, "segments": []}] * 4
    assert unseen_script["lang"] in model.languages


def test_model_without_training_examples_predicts_undetermined(spark):
    for rows in ([], [(1, "words", None), (2, None, "en"), (3, "42", "en")]):
        empty_model = language.fit(table(spark, rows, LABELLED_SCHEMA))
        assert predict_verdicts(spark, empty_model, ["words"])[0]["lang"] == "und"


def test_fits_on_single_labelled_word(spark):
    single_word_model = language.fit(
        table(spark, [(None, "word", "xx")] * 2, LABELLED_SCHEMA)
    )
    assert (
        predict_verdicts(spark, single_word_model, ["other words"])[0]["lang"] == "xx"
    )


def test_fit_and_filter_support_many_languages(spark):
    # Synthetic data: 70 languages, each with its own unique character.
    rows = [(n, " ".join([chr(0x4E00 + n) * 3] * 30), f"l{n:02}") for n in range(70)]
    docs = table(spark, rows, LABELLED_SCHEMA)
    multilingual_model = language.fit(docs)
    assert multilingual_model.languages == [lang for _, _, lang in rows]
    filtered = language.filter_by_language_score(
        docs.withColumn("lang", F.lit(None).cast("string")), multilingual_model
    )
    assert (
        sorted(map(tuple, filtered.select("doc_id", "text", "lang").collect())) == rows
    )


def test_max_passages_is_shared_across_languages(spark):
    rows = [(n, "some words", lang) for n, lang in enumerate("a" * 30 + "b" * 20 + "c")]
    docs = table(spark, rows + [(99, "copied", "d")] * 5_000, LABELLED_SCHEMA)
    sample = language._sample_training_passages(
        docs, docs=20, chars=400, max_passages=12
    )
    # A cap of 4 rows per language would total 13. Duplicates count as rows but yield one passage.
    assert "".join(sample["lang"].to_pylist()) == "aaabbbcd"
    with pytest.raises(ValueError, match="more languages"):
        language.fit(docs, max_passages=3)


def test_filter_drops_blank_and_mixed_language_texts(spark, model, unseen):
    spanish_row = (1, " ".join(unseen["es"]), None)
    mixed_row = (2, " ".join(unseen["en"] + unseen["fr"] + unseen["de"]), "en")
    docs = table(
        spark,
        [spanish_row, spanish_row, mixed_row, (3, None, "en"), (4, "...", None)],
        LABELLED_SCHEMA,
    )
    filtered = language.filter_by_language_score(docs, model)
    assert filtered.columns == docs.columns
    assert [(row.doc_id, row.lang, row.found) for row in filtered.collect()] == [
        (1, "es", "extra")
    ] * 2
