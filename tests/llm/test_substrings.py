"""Test substring deduplication against a brute-force sliding-window reference."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.definitions import resolve_definition
from tallyworks.llm import queries
from tallyworks.llm.substrings import remove_duplicate_substrings
from tallyworks.llm.suffix_automaton import SuffixAutomaton, build_automaton
from tests.llm.support import (
    max_text_by_id,
    documents,
    collect_by_key,
    make_edge_case_rows,
    random_words,
    join_with_random_whitespace,
    split_words,
)
from tests.support.compare import assert_matches_sql

pytestmark = pytest.mark.side_by_side

WORDS = st.sampled_from([b"a", b"b", b"c"])


def expected_deduplicated_words(texts: dict, window_size: int) -> dict:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        duplicate_indices = {
            i + k
            for i, window in enumerate(windows)
            if window in seen
            for k in range(window_size)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]
        seen.update(windows)
    return deduplicated


def make_overlapping_corpus() -> list[tuple]:
    """Build a corpus of documents with overlapping text.

    Covers a shared passage, chance overlaps from a three-word vocabulary, runs of one repeated
    word, and a long near-duplicate.
    """
    random = Random(0)
    passage = random_words(random, 30)
    long_doc = random_words(random, 70_000)
    texts = [random_words(random, random.randrange(60), distinct=3) for _ in range(40)]
    for _ in range(40):
        texts.append(
            random_words(random, 5)
            + passage[random.randrange(25) :] * random.randint(1, 2)
        )
    texts += [
        ["ha"] * 500,
        ["ha"] * 6,
        ["ha"] * 5,
        long_doc,
        ["new", *long_doc[5:]],
        [*passage, "W1"],
    ]
    ids = random.sample(range(-100, 100), len(texts))
    return [
        *(
            (id, join_with_random_whitespace(random, words))
            for id, words in zip(ids, texts)
        ),
        *make_edge_case_rows(),
    ]


@given(
    st.lists(WORDS | st.just(b""), min_size=1),
    st.lists(WORDS | st.just(b"x")),
    st.data(),
)
@settings(deadline=None, database=None)
def test_matching_statistics_returns_longest_earlier_matches(text, probe, data):
    cutoff = data.draw(st.integers(0, len(text)))
    substrings = {()} | {tuple(text[a:b]) for b in range(cutoff + 1) for a in range(b)}
    expected = [
        max(n for n in range(end + 1) if tuple(probe[end - n : end]) in substrings)
        for end in range(1, len(probe) + 1)
    ]
    assert (
        SuffixAutomaton(*build_automaton(text)).matching_statistics(probe, cutoff)
        == expected
    )


@pytest.mark.parametrize(("min_words", "broadcast"), [(6, 0), (13, 1 << 30)])
def test_removes_exactly_the_duplicate_windows(
    spark, monkeypatch, min_words, broadcast
):
    monkeypatch.setattr("tallyworks.llm.repeats.TEXT_BYTES_PER_SHARD", 200_000)
    monkeypatch.setattr("tallyworks.llm.blocks.FAN_OUT", 99 if broadcast else 2)
    monkeypatch.setattr("tallyworks.llm.blocks.RECORDS_AT_A_TIME", 100)
    monkeypatch.setattr("tallyworks.llm.repeats.WINDOWS_HELD", 100)
    rows = make_overlapping_corpus()
    options = {"words_per_shard": 15_000, "max_broadcast_bytes": broadcast}
    actual = collect_by_key(
        remove_duplicate_substrings(
            documents(spark, rows), min_words=min_words, **options
        )
    )
    texts = max_text_by_id(rows)
    assert {
        id: split_words(row["text"]) for id, row in actual.items()
    } == expected_deduplicated_words(texts, min_words)
    for doc_id, row in actual.items():
        assert row["n_words"] == len(split_words(texts[doc_id]))
        assert row["n_words"] - row["n_removed"] == len(split_words(row["text"]))
        assert row["n_removed"] or row["text"] == texts[doc_id]


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, "a b c"), (2, " é\n\na  b\tc d\n")])
    row = collect_by_key(remove_duplicate_substrings(docs, min_words=3))[2]
    assert (row["removed"], row["text"]) == ([{"start": 1, "end": 4}], " é\n\nd\n")


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_query_matches_sql_definition(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(result, resolve_definition("repeated_passages"), sample_dir)
