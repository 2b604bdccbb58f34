"""End-to-end tests for the corpus pipeline. The injected documents and secret are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyworks.llm import words
from tallyworks.llm.tables import SCHEMAS, materialise
from tests.llm.support import make_edge_case_rows, stored, table

pytestmark = pytest.mark.side_by_side


def results_by_stage(spark, rows: list[tuple], data_dir: str) -> dict[str, list]:
    docs = table(spark, rows, SCHEMAS["documents"])
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, data_dir))
        assert name == "mixing" or docs.dtypes == input_dtypes
        results[name] = docs.collect()
    return results


def test_each_stage_handles_injected_documents(spark, small_dir):
    docs = stored(small_dir, "documents")
    english_words = [
        word for doc in docs if doc["lang"] == "en" for word in doc["text"].split()
    ]
    clean_text, contaminated_prefix, secret_prefix = (
        " ".join(english_words[n:3000:10]) for n in range(3)
    )
    injected = {
        1000: clean_text,
        1001: clean_text,
        1002: clean_text + " the end",
        1003: f"{contaminated_prefix} {stored(small_dir, 'benchmark')[0]['text']}",
        1004: f"{secret_prefix} password = hunter2019",
        1005: "12 34 !?",
        1006: " ".join(english_words[::-1] * 2),
    }
    rows = [tuple(doc.values()) for doc in docs]
    rows += [
        (id, text, None, None, None)
        for id, text in [*injected.items(), *make_edge_case_rows()]
    ]
    results = results_by_stage(spark, rows, small_dir)

    ids_by_stage = {
        name: {row.doc_id for row in stage_rows} for name, stage_rows in results.items()
    }
    assert ids_by_stage["language_id"] >= {doc["doc_id"] for doc in docs}
    assert ids_by_stage["language_id"] & {
        *injected,
        9001,
        9002,
        9003,
    } == injected.keys() - {1005}
    assert ids_by_stage["near_duplicates"] & injected.keys() == {1000, 1003, 1004, 1006}
    assert ids_by_stage["decontamination"] & injected.keys() == {1000, 1004, 1006}
    assert (
        ids_by_stage["secrets"]
        == ids_by_stage["decontamination"]
        > ids_by_stage["mixing"]
    )
    texts = {
        row.doc_id: row.text
        for row in results["secrets"]
        if row.n_chars == len(row.text)
    }
    assert (texts[1000], texts[1004]) == (
        clean_text,
        f"{secret_prefix} password = [REDACTED]",
    )
    assert max(row.epoch for row in results["mixing"]) > 0


def test_all_stages_handle_empty_input(spark, small_dir):
    assert not any(results_by_stage(spark, [], small_dir).values())


def test_language_id_without_labels_keeps_texts_containing_letters(spark, small_dir):
    rows = [
        (id, text, None, None, None) for id, text in enumerate(["words", "42", None])
    ]
    docs = table(spark, rows, SCHEMAS["documents"])
    result = corpus_pipeline.identify_languages(spark, docs, small_dir)
    assert [row.doc_id for row in result.collect()] == [0]


@pytest.mark.parametrize("name", ["language_id", "secrets"])
def test_standalone_stage_limits_arrow_batch_size(spark, small_dir, monkeypatch, name):
    original_chunk_bounds = words._chunk_bounds
    max_batch_bytes = 2 * words.CHUNK_BYTES

    def checked_chunk_bounds(texts, *args):
        if texts.nbytes > max_batch_bytes:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return original_chunk_bounds(texts, *args)

    monkeypatch.setattr(words, "_chunk_bounds", checked_chunk_bounds)
    text = "some lengthier words " * 100
    docs = spark.range(6_000, numPartitions=1).toDF("doc_id")
    docs = docs.withColumns(
        {"text": F.concat(F.lit(text), "doc_id"), "lang": F.lit("en")}
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir)
    assert result.filter(F.col("text").startswith(text)).count() == 6_000


def test_pipeline_removes_duplicates(spark, small_dir):
    texts = [
        row.text
        for row in corpus_pipeline.run(spark, small_dir).filter("epoch = 0").collect()
    ]
    assert len(set(texts)) == len(texts) > 0.7 * len(stored(small_dir, "documents"))
