"""Test spaced-seed contamination detection against brute-force alignment."""

import re
from itertools import combinations
from random import Random

import pytest

from tallyworks.llm import queries
from tallyworks.llm.decontamination import detect_contamination, drop_contaminated
from tests.llm.support import (
    max_text_by_id,
    documents,
    collect_by_key,
    make_edge_case_rows,
    random_words,
    stored,
    table,
)
from tests.support.compare import get_query_plan

pytestmark = pytest.mark.side_by_side

ITEM_SCHEMA = "item_id long, text string"


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def matched_positions(text: str | None, items: list[str | None]) -> list[int]:
    words, positions = tokens(text), set()
    for item in map(tokens, items):
        for offset in range(-len(item), len(words)):
            aligned = enumerate(item, offset)
            matches = [
                i for i, word in aligned if 0 <= i < len(words) and words[i] == word
            ]
            if len(matches) == len(item):
                positions.update(matches)
            for start in range(len(matches) - 10):
                if matches[start + 10] - matches[start] < 13:
                    positions.update(matches[start : start + 11])
    return sorted(positions)


def test_detects_overlap_with_up_to_two_substitutions_but_not_three(spark):
    item = [f"item{n}" for n in range(13)]
    cases = [replaced for n in range(4) for replaced in combinations(range(13), n)]
    texts = [
        ", ".join("x" if n in replaced else f"ITEM{n}" for n in range(13))
        for replaced in cases
    ]
    benchmark = table(spark, [(7, " ".join(item)), (8, " ".join(item))], ITEM_SCHEMA)
    actual = collect_by_key(
        detect_contamination(documents(spark, enumerate(texts)), benchmark)
    )
    for doc_id, replaced in enumerate(cases):
        expected = (
            (True, 13 - len(replaced), [7]) if len(replaced) < 3 else (False, 0, [])
        )
        row = actual[doc_id]
        assert (row["contaminated"], row["n_matched"], row["item_ids"]) == expected


@pytest.mark.parametrize("max_broadcast_seeds", [0, 100_000])
def test_overlaps_match_brute_force_alignment(spark, hot_plans, max_broadcast_seeds):
    rng = Random(0)
    items = [" ".join(random_words(rng, n, distinct=2)) for n in (30, 14, 11, 10)] + [
        None,
        "",
    ]
    texts = [
        " ".join(random_words(rng, rng.randrange(40), distinct=2)) for _ in range(150)
    ]
    rows = [*enumerate([*texts, "filler " * 30_000 + items[0]]), *make_edge_case_rows()]
    benchmark = table(spark, [*enumerate(items), (None, items[0])], ITEM_SCHEMA)
    docs = documents(spark, rows)
    result = detect_contamination(
        docs, benchmark, max_broadcast_seeds=max_broadcast_seeds
    )
    expected = {
        doc_id: matched_positions(text, items)
        for doc_id, text in max_text_by_id(rows).items()
    }
    assert {
        doc_id: row["positions"] for doc_id, row in collect_by_key(result).items()
    } == expected


def test_short_items_require_full_match(spark):
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in range(1, 12)}
    item_rows = [(n, " ".join(words)) for n, words in items.items()]
    benchmark = table(
        spark, [*item_rows, (20, item_rows[4][1]), (21, "?!")], ITEM_SCHEMA
    )
    full_matches = [
        (n, "two before " + ", ".join(words).upper()) for n, words in items.items()
    ]
    partial_matches = [
        (-n, " ".join([*words[:-1], "other"])) for n, words in items.items()
    ]
    docs = documents(spark, full_matches + partial_matches)
    actual = collect_by_key(detect_contamination(docs, benchmark))
    for n in items:
        assert (actual[n]["positions"], actual[n]["item_ids"]) == (
            list(range(2, 2 + n)),
            [n],
        )
        assert not actual[-n]["contaminated"]
    decontaminated = collect_by_key(
        drop_contaminated(docs, benchmark, min_item_words=3)
    )
    assert set(decontaminated) == {1, 2, *(-n for n in items)}


def test_rejects_seed_masks_that_can_miss_overlaps(spark):
    with pytest.raises(ValueError, match="can miss"):
        detect_contamination(
            documents(spark, []), table(spark, [], ITEM_SCHEMA), substitutions=3
        )


def test_empty_inputs_report_no_contamination(spark):
    docs = documents(spark, [(1, "some words " * 20)])
    assert (
        drop_contaminated(docs, table(spark, [], ITEM_SCHEMA)).collect()
        == docs.collect()
    )
    assert detect_contamination(
        documents(spark, []), table(spark, [(1, "a " * 20)], ITEM_SCHEMA)
    ).isEmpty()


def test_query_flags_contaminated_documents_without_python_udfs(spark, sample_dir):
    result = queries.benchmark_overlaps(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(result)
    )

    def extract_ngrams(text: str, n: int) -> set:
        words = tokens(text)
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    items = stored(sample_dir, "benchmark")
    actual = collect_by_key(result)
    long_ngrams, short_ngrams = (
        set().union(*(extract_ngrams(item["text"], n) for item in items))
        for n in (11, 4)
    )
    for doc in stored(sample_dir, "documents"):
        must_flag = bool(extract_ngrams(doc["text"], 11) & long_ngrams)
        may_flag = bool(extract_ngrams(doc["text"], 4) & short_ngrams)
        assert must_flag <= actual[doc["doc_id"]]["contaminated"] <= may_flag
    assert any(row["contaminated"] for row in actual.values())
