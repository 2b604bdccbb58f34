"""Test the sharded Katz backoff model against a recursive reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

from tallyworks.llm import katz, queries, vocabulary
from tallyworks.llm.katz_shards import compute_good_turing_discounts
from tests.llm.support import (
    max_text_by_id,
    documents,
    collect_by_key,
    make_edge_case_rows,
    join_with_random_whitespace,
    stored,
)

pytestmark = pytest.mark.side_by_side

START, END = object(), object()


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter, {(): Counter()})
        for text in texts:
            for context, token in self.events(text):
                for start in range(order):
                    self.after[context[start:]][token] += 1
        spectra = [Counter() for _ in range(order)]
        for context, counts in self.after.items():
            spectra[len(context)].update(counts.values())
        self.ratios = [compute_good_turing_discounts(spectrum) for spectrum in spectra]
        self.distribution = cache(self.distribution)

    def events(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        ends = range(self.order - 1, len(padded))
        return [
            (tuple(padded[end - self.order + 1 : end]), padded[end]) for end in ends
        ]

    def distribution(self, context):
        counts = self.after[context]
        discounted = {
            token: n * self.ratios[len(context)][min(n, 6)]
            for token, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        backoff_weight = 1 - sum(discounted.values()) / total
        if context:
            backoff_weight /= 1 - sum(
                self.probability(context[1:], token) for token in counts
            )
        else:
            self.n_unseen = int(
                (counts.total() - sum(discounted.values())) / self.ratios[0][1] + 1.5
            )
            backoff_weight /= self.n_unseen
        return {token: n / total for token, n in discounted.items()}, backoff_weight

    def probability(self, context, token):
        probs, backoff_weight = (
            self.distribution(context) if context in self.after else ({}, 1)
        )
        if token in probs:
            return probs[token]
        return (
            backoff_weight * self.probability(context[1:], token)
            if context
            else backoff_weight
        )

    def row(self, text):
        counts, tokens = self.after[()], tokenize(text)
        smoothed_total = counts.total() + len(counts) + 1
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
            sum(math.log10(self.probability(*ngram)) for ngram in self.events(text)),
        )


def make_skewed_corpus(seed: int) -> list[tuple]:
    """Generate a power-law corpus in which one phrase accounts for over a third of all tokens."""
    rng = Random(seed)

    def sample_word():
        return rng.choice("wW") + str(int(rng.paretovariate(0.4)))

    texts = [
        join_with_random_whitespace(
            rng, [sample_word() for _ in range(rng.randrange(80))]
        )
        for _ in range(100)
    ]
    return [*enumerate([*texts, "again and " * 5_000]), *make_edge_case_rows()]


def assert_scores(result, reference, texts):
    actual = collect_by_key(result)
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert tuple(row.values())[1:] == pytest.approx(
            reference.row(texts[doc_id]), abs=1e-5
        )


def test_good_turing_discounted_mass_equals_singleton_count():
    spectrum = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = compute_good_turing_discounts(spectrum)
    assert sum(
        (1 - discounts[r]) * r * n for r, n in spectrum.items()
    ) == pytest.approx(1000)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.216) / (1 - 0.216)) and discounts[6] == 1
    )


def test_reference_probabilities_sum_to_one_for_each_context():
    reference = ReferenceKatzModel(max_text_by_id(make_skewed_corpus(0)).values(), 3)
    for context in [
        *list(reference.after)[:200],
        (b"again", b"and"),
        (b"never", b"seen"),
    ]:
        seen_mass = sum(
            reference.probability(context, token) for token in reference.after[()]
        )
        unseen_mass = reference.probability(context, b"new") * reference.n_unseen
        assert (
            seen_mass + unseen_mass == pytest.approx(1, abs=1e-12) and unseen_mass > 0
        )


@pytest.mark.parametrize(("order", "fan_out"), [(2, 99), (3, 4), (4, 99)])
def test_sharded_scores_match_reference(spark, tmp_path, monkeypatch, order, fan_out):
    monkeypatch.setattr("tallyworks.llm.blocks.FAN_OUT", fan_out)
    train_rows = make_skewed_corpus(0)
    test_rows = make_skewed_corpus(1)
    model_dir = str(tmp_path / "model")
    options = {
        "order": order,
        "tokens_per_shard": 1000,
        "max_common": 20 if order == 3 else 3,
    }
    katz.train(documents(spark, train_rows), model_dir, **options)
    result = katz.score(
        documents(spark, test_rows), katz.KatzModel(spark, model_dir), passes=2
    )
    assert_scores(
        result,
        ReferenceKatzModel(max_text_by_id(train_rows).values(), order),
        max_text_by_id(test_rows),
    )


def test_out_of_vocabulary_text_scores_below_unseen_in_vocabulary_text(spark):
    model = katz.train(documents(spark, make_skewed_corpus(0)))
    text = max((text for _, text in make_skewed_corpus(1)[:100]), key=len)
    actual = collect_by_key(
        katz.score(documents(spark, enumerate([text, text.replace("w", "z")])), model)
    )
    assert actual[0]["score"] > actual[1]["score"]


def test_scoring_passes_reuse_encoded_texts_without_rescanning_input(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, enumerate(["a b c d e f"] * 10))
    model = katz.train(docs, tokens_per_shard=20)
    assert (
        katz.score(docs.mapInArrow(count_rows, docs.schema), model, passes=3).count()
        == 10
    )
    # One scan each to find duplicate ids, measure the input size and encode the texts.
    assert rows_read.value == 3 * 10


def test_encoded_text_files_are_deleted_on_exit(spark):
    docs = documents(spark, [(1, "a b")])
    common_tokens = vocabulary.broadcast_common_tokens(
        vocabulary.count_tokens(docs), {1: 3}, 10
    )
    with vocabulary.coded_texts(docs, common_tokens) as encoded:
        files = [Path(urlparse(uri).path) for uri in encoded.inputFiles()]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))


def test_training_and_scoring_handle_empty_input(spark):
    model = katz.train(documents(spark, []))
    assert katz.score(documents(spark, []), model).isEmpty()
    assert tuple(katz.score(documents(spark, [(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )


def test_query_trains_on_six_of_seven_folds(spark, small_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(small_dir, "documents")}
    train_texts = [
        text for id, text in texts.items() if zlib.crc32(str(id).encode()) % 7 != 2
    ]
    reference = ReferenceKatzModel(train_texts, 3)
    result = queries.language_model_scores(spark, small_dir)
    assert_scores(result.drop("held_out", "train_tokens"), reference, texts)
    train_sizes = result.filter("NOT held_out").groupBy("train_tokens").count()
    assert dict(train_sizes.collect()) == {
        reference.after[()].total(): len(train_texts)
    }
