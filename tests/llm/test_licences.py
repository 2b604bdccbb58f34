"""Test licence detection against a reference TF-IDF, and inheritance on a synthetic file tree."""

import math
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyworks.llm.licence_templates import (
    FULL_TEXTS,
    GRANTS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from tallyworks.llm.licences import HEADER_LINES, scan_licences
from tallyworks.llm.tables import read_corpus
from tests.llm.support import collect_by_key, make_edge_case_rows, stored, table

pytestmark = pytest.mark.side_by_side

SCHEMA = "doc_id long, text string, path string"

LICENCE_FILES = Path(__file__).with_name("licence_files")

MPL_HEADER = """\
/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""


def count_terms(text: str) -> Counter:
    words = re.findall(
        r"[a-z]+|\d+(?:\.\d+)?", re.sub(r"(?<=\d)\.0\b", "", text.lower())
    )
    return Counter([*words, *pairwise(words)])


def closest(text: str) -> tuple[float, str]:
    doc_freq = Counter(
        term for _, template in TEMPLATES for term in count_terms(template)
    )

    def compute_tf_idf(document: str) -> dict:
        weights = {
            term: (1 + math.log(n))
            * (1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term])))
            for term, n in count_terms(document).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    query_vector = compute_tf_idf(text)
    return max(
        (
            sum(
                query_vector.get(term, 0) * weight
                for term, weight in compute_tf_idf(template).items()
            ),
            licence,
        )
        for licence, template in TEMPLATES
    )


def as_comment(text: str) -> str:
    return "".join(f" * {line}\n" for line in re.findall(r"(?:\S+ ?){1,9}", text))


def test_similarity_matches_reference_tf_idf_cosine(spark):
    notices = [
        "This file is released under the MIT License",
        "licensed under the GNU Lesser General Public License version 3 license",
        "Licensed under CC BY-SA 4.0",
        "He lost his license",
    ]
    rows = [(id, notice, "a") for id, notice in enumerate(notices)]
    actual = collect_by_key(scan_licences(table(spark, rows, SCHEMA), min_similarity=0))
    for id, notice in enumerate(notices):
        similarity, licence = closest(notice)
        assert actual[id]["similarity"] == pytest.approx(similarity)
        assert actual[id]["licence"] == licence or similarity < 0.2


def test_files_use_own_notice_or_inherit_nearest_licence_file(spark, both_plans):
    bsd_notice = "Copyright Some One. All rights reserved.\n" + as_comment(
        GRANTS["BSD-3-Clause"]
    )
    files = [
        ("LICENSE.md", "MIT License\n\n" + GRANTS["MIT"], "MIT", 0),
        ("main.c", "int main;", "MIT", 0),
        ("/deep/./er//x.c", None, "MIT", 0),
        ("vendor/COPYING", as_comment(GRANTS["GPL-2.0"]), "GPL-2.0", 3),
        ("vendor/LICENSE", as_comment(GRANTS["GPL-2.0"]), "GPL-2.0", 4),
        ("vendor/lib/a.c", "", "GPL-2.0", 3),
        ("vendors/b.c", "He lost his driving license.", "MIT", 0),
        ("vendor/lib/b.c", f"/*\n{bsd_notice} */\nint b;", "BSD-3-Clause", 7),
        ("vendor/own/licence.txt", "Ask us first.", "NOASSERTION", 8),
        ("vendor/own/c.c", "int c;", "NOASSERTION", 8),
        ("long.c", "int x;\n" * 50_000 + "// SPDX-License-Identifier: ISC", "ISC", 10),
        ("notes.txt", "Some prose. All rights reserved.", ALL_RIGHTS_RESERVED, 11),
        (None, "no place", None, None),
    ]
    rows = [(id, text, path) for id, (path, text, _, _) in enumerate(files)]
    actual = collect_by_key(
        scan_licences(
            table(spark, rows + [(*row, "") for row in make_edge_case_rows()], SCHEMA)
        )
    )
    for id, (_, _, licence, declared_in) in enumerate(files):
        assert (actual[id]["licence"], actual[id]["declared_in"]) == (
            licence,
            declared_in,
        )
        assert actual[id]["inherited"] == (licence and declared_in != id)
    assert len(actual) == len(files) + 7


def test_detects_notices_with_original_line_breaks(spark):
    files = [
        ("LICENSE", GRANTS["MIT"], "MIT", 0),
        ("a.c", MPL_HEADER + "int a;", "MPL-2.0", 1),
        (
            "data/LICENSE",
            (LICENCE_FILES / "CC0-1.0.txt").read_text("utf-8"),
            "CC0-1.0",
            2,
        ),
        ("data/b.csv", "1,2", "CC0-1.0", 2),
    ]
    rows = [(id, text, path) for id, (path, text, _, _) in enumerate(files)]
    actual = collect_by_key(scan_licences(table(spark, rows, SCHEMA)))
    for id, (_, _, licence, declared_in) in enumerate(files):
        assert (actual[id]["licence"], actual[id]["declared_in"]) == (
            licence,
            declared_in,
        )


def test_long_licence_files_are_matched_on_full_text(spark):
    cc0_text = (LICENCE_FILES / "CC0-1.0.txt").read_text("utf-8")
    complete = [*FULL_TEXTS, ("CC0-1.0", as_comment(cc0_text))]
    # Trim the first and last 10% of each text to remove its title and boilerplate notice.
    trimmed = [
        (name, text[len(text) // 10 : -len(text) // 10]) for name, text in complete
    ]
    rows = [
        (id, text, f"{id}/COPYING") for id, (_, text) in enumerate(complete + trimmed)
    ]
    actual = collect_by_key(scan_licences(table(spark, rows, SCHEMA)))
    for id, (licence, _) in enumerate(complete + trimmed):
        assert actual[id]["licence"] == licence
        assert actual[id]["similarity"] > (0.99 if id < len(complete) else 0.8)


def test_no_line_window_meeting_threshold_is_missed(spark):
    # Synthetic data: templates with random line breaks and noise words in and around them.
    rng, texts = Random(0), []
    for template in rng.sample(
        [text for name, text in TEMPLATES if name != ALL_RIGHTS_RESERVED], 20
    ):
        words = template.split()
        for noise_word in rng.choices(["foo", "bar", "baz", "the"], k=rng.randrange(6)):
            words.insert(rng.randrange(len(words) + 1), noise_word)
        texts.append("".join(word.lower() + rng.choice("   \n") for word in words))
    best_scores = []
    for lines in map(str.splitlines, texts):
        windows = {
            " ".join(lines[i : i + n]) for i in range(len(lines)) for n in HEADER_LINES
        }
        best_scores.append(max(map(closest, windows))[0])
    files = table(spark, [(id, text, "a") for id, text in enumerate(texts)], SCHEMA)
    for threshold in (0.6, 0.85):
        actual = collect_by_key(scan_licences(files, min_similarity=threshold))
        expected = [
            pytest.approx(score) if score >= threshold else None
            for score in best_scores
        ]
        assert [actual[id]["similarity"] for id in range(len(texts))] == expected


@pytest.mark.parametrize("text", [None, "", "the", "foo"])
def test_single_file_with_little_or_no_text_has_no_licence(spark, text):
    assert (
        collect_by_key(scan_licences(table(spark, [(1, text, "a")], SCHEMA)))[1][
            "licence"
        ]
        is None
    )


def test_empty_input_returns_no_licences(spark):
    assert scan_licences(table(spark, [], SCHEMA)).isEmpty()


def test_classifies_all_notices_in_sample_corpus(spark, sample_dir):
    licence_by_marker = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
    }
    actual = collect_by_key(
        scan_licences(read_corpus(spark, sample_dir).withColumn("path", F.lit("file")))
    )
    for doc in stored(sample_dir, "documents"):
        declared = [
            licence
            for marker, licence in licence_by_marker.items()
            if marker in doc["text"]
        ]
        assert actual[doc["doc_id"]]["licence"] in (declared or [None])
