"""Tests for license rules, overlap resolution and base phrase matching against a naive search."""

import re
from random import Random

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from doorstep.llm import queries
from doorstep.llm.licenses import LicenseRule, scan_licenses, load_standard_rules
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    plain_words,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)

RULES = load_standard_rules()
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Synthetic test statements; none of them is this file's license.
STATEMENTS = {
    "Released under the\nMIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See the GNU Lesser General Public License, version 3": ["lgpl-3"],
    "Photo: CC BY-NC-SA 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc-sa",
    ],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "It is not licensed under the GPL v2, but under a 3-clause BSD license": [
        "bsd-3-clause"
    ],
    "Tous droits réservés": ["all-rights-reserved"],
    "Er kam mit dem Zug. Submit license forms to the Apache tribe.": [],
}


def test_statements_get_their_most_specific_label(spark):
    scanned = scan_licenses(documents(spark, enumerate(STATEMENTS)))
    actual = sorted(collect_rows(scanned.select("doc_id", "labels", "score")))
    assert [labels for _, labels, _ in actual] == list(STATEMENTS.values())
    assert all(0 < score <= 1 if labels else score == 0 for _, labels, score in actual)


def test_overlaps_resolve_by_containment_then_priority_then_order(spark):
    rules = [
        LicenseRule("long", "mention", ("a",), "a b c"),
        LicenseRule("inside", "tag", ("b",), "b"),
        LicenseRule("stronger", "notice", ("d",), "c d"),
        LicenseRule("later", "notice", ("d",), "d e"),
        LicenseRule("gated", "tag", ("absent",), "e"),
    ]
    cases = {
        "a b c, b": [(0, 2, "long"), (3, 3, "inside")],
        "a b c d e": [(2, 3, "stronger")],
    }
    scanned = sorted(scan_licenses(documents(spark, enumerate(cases)), rules).collect())
    assert [[detection[:3] for detection in row.detections] for row in scanned] == list(
        cases.values()
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


@settings(
    max_examples=900,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    rule = data.draw(st.sampled_from(RULES))
    assert set(rule.keywords) <= set(
        data.draw(st.from_regex(rule.pattern, fullmatch=True)).split()
    )


def test_counts_every_occurrence_of_base_phrases(spark, tmp_path):
    rng = Random(6)
    parts = [
        *PHRASES,
        "CC-BY-NC",
        "cc by",
        "nc",
        "not licensed",
        "Apache_License",
        "0",
        "sa",
    ]
    parts = [part + separator for part in parts for separator in " ,\n\0é"]
    texts = ["".join(rng.choices(parts, k=9)) for _ in range(80)] + ["cc by nc " * 3000]
    rows = [
        (n, text, "en", "a") for n, text in enumerate(texts)
    ] + make_edge_case_rows()
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(plain_words(text))
        )
        matches = {
            position: label
            for phrase, label in PHRASES.items()
            for position in range(len(words))
            if words[position : position + phrase.count(" ") + 1] == phrase.split()
        }
        position_bounds = (min(matches, default=None), max(matches, default=None))
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *position_bounds, labels))
    scanned = queries.license_scan(spark, str(tmp_path))
    actual = collect_rows(scanned)
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        set(base_labels.split(",")) <= {"", *labels.split(",")}
        for *_, base_labels, labels, _ in actual
    )
    plan = get_physical_plan(scanned)
    assert "Python" not in plan and "Exchange" not in plan
