"""Licence detection with ordered signature rules. No Python runs on the executors.

Text is normalized to words, so matching ignores case, punctuation and line breaks. A rule's regular
expression runs only on texts that contain all its keywords. The rules are a single literal in the
query plan, and each row is processed independently, with no shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import DataFrame

from doorstep.functions.sql import array_of, literal
from doorstep.llm.corpus import select_id_and_text, let, lower_ascii

# Label for negation rules, such as "not under the GPL", which only suppress matches they contain.
NO_LICENSE = "none"
# Confidence score for each rule kind, in descending order of priority.
CONFIDENCE = {
    "denial": 0.0,
    "tag": 1.0,
    "text": 0.95,
    "notice": 0.9,
    "link": 0.85,
    "phrase": 0.8,
    "name": 0.7,
    "mention": 0.4,
}

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_TYPE = (
    "array<struct<number: int, label: string, kind: string, rank: int, confidence: double, "
    "keywords: array<string>, pattern: string>>"
)


@dataclass(frozen=True)
class LicenseRule:
    """A rule that detects a licence.

    Attributes:
        kind: A key of ``CONFIDENCE``.
        keywords: Whole words that every match contains.
        pattern: A regular expression matching whole lowercase words separated by single spaces.
    """

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str


def load_standard_rules() -> list[LicenseRule]:
    """Load the rules from ``license_rules.txt``, in file order."""
    lines = (
        files(__package__).joinpath("license_rules.txt").read_text("utf-8").splitlines()
    )
    fields = (
        line.split(maxsplit=3) for line in lines if line and not line.startswith("#")
    )
    return [
        LicenseRule(label, kind, tuple(keywords.split("+")), pattern)
        for label, kind, keywords, pattern in fields
    ]


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Find all rule matches in the full ``text`` of each row, and resolve overlaps.

    Words are runs of ASCII letters, digits and non-ASCII characters. A match contained in a longer
    one is suppressed. Other overlaps are resolved by the priority of the rule kind, then by rule
    order. Null text is treated as empty. Rows are scanned independently, so duplicate rows and null
    ids are preserved, and empty input gives an empty result.
    Other columns are ignored.

    Returns:
        ``doc_id``, ``n_words``, ``matches``, ``detections`` (the retained matches), ``labels``
        (their sorted distinct labels) and ``score`` (their highest confidence, or 0). A match has
        zero-based ``first_word`` and ``last_word``, ``label``, ``kind``, ``confidence`` and
        its ``rule`` index.
    """
    rules = load_standard_rules() if rules is None else rules
    keywords = array_of(
        sorted({keyword for rule in rules for keyword in rule.keywords})
    )
    words = f"regexp_extract_all({lower_ascii("nvl(text, '')")}, {literal(_WORD)}, 0)"
    has_all_keywords = (
        "r -> forall(r.keywords, keyword -> array_contains(present, keyword))"
    )
    candidate_rules = f"filter(IF(size(present) > 0, {_rules_to_sql(rules)}, array()), {has_all_keywords})"
    matches = let("plain", "array_join(words, ' ')", _find_matches("rules", "plain"))
    to_output_struct = (
        "m -> struct(m.first_word, m.last_word, m.label, m.kind, m.confidence, m.rule)"
    )
    detections = (
        f"filter({_resolve_overlaps('found')}, m -> m.label != {literal(NO_LICENSE)})"
    )
    return (
        select_id_and_text(docs)
        .selectExpr("doc_id", f"{words} AS words")
        .selectExpr(
            "*",
            let("present", f"array_intersect(words, {keywords})", candidate_rules)
            + " AS rules",
        )
        .selectExpr("*", f"IF(size(rules) > 0, {matches}, array()) AS found")
        .selectExpr(
            "doc_id",
            "bigint(size(words)) AS n_words",
            f"transform(found, {to_output_struct}) AS matches",
            f"transform({detections}, {to_output_struct}) AS detections",
        )
        .selectExpr(
            "*",
            "sort_array(array_distinct(detections.label)) AS labels",
            "nvl(array_max(detections.confidence), 0) AS score",
        )
    )


def _rules_to_sql(rules: Sequence[LicenseRule]) -> str:
    kinds = list(CONFIDENCE)
    rows = [
        {
            "number": index,
            "label": rule.label,
            "kind": rule.kind,
            "rank": kinds.index(rule.kind) * len(rules) + index,
            "confidence": CONFIDENCE[rule.kind],
            "keywords": rule.keywords,
            "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
        }
        for index, rule in enumerate(rules)
    ]
    return f"from_json({literal(json.dumps(rows))}, {literal(_RULES_TYPE)})"


def _find_matches(rules: str, normalized_text: str) -> str:
    """Build SQL for all matches, sorted by start position, then longest first, then priority.

    Spark has no function that lists match positions. Instead, wrap each match in angle brackets,
    which never occur in words, and take the positions of the bracketed words.
    """

    def find_positions(predicate: str) -> str:
        return (
            f"array_compact(transform(marked, (word, i) -> IF({predicate}, i, NULL)))"
        )

    to_match_struct = (
        "(head, tail) -> named_struct('first_word', head, 'shortness', head - tail, "
        "'rank', r.rank, 'last_word', tail, 'label', r.label, 'kind', r.kind, "
        "'confidence', r.confidence, 'rule', r.number)"
    )
    spans = f"""zip_with({find_positions("word LIKE '<%'")}, {find_positions("word LIKE '%>'")}, {to_match_struct})"""
    rule_matches = let(
        "marked",
        f"split(regexp_replace({normalized_text}, r.pattern, '<$0>'), ' ')",
        spans,
    )
    matching_rules = f"filter({rules}, r -> regexp_like({normalized_text}, r.pattern))"
    return f"sort_array(flatten(transform({matching_rules}, r -> {rule_matches})))"


def _resolve_overlaps(matches: str) -> str:
    """Build SQL that resolves overlaps by comparing each sorted match with the last one retained."""
    previous = f"{matches}[element_at(kept, -1)]"
    current = f"{matches}[i]"
    merge = f"""(kept, i) -> CASE
        WHEN size(kept) = 0 OR {current}.first_word > {previous}.last_word THEN kept || array(i)
        WHEN {current}.last_word <= {previous}.last_word OR {current}.rank > {previous}.rank THEN kept
        ELSE slice(kept, 1, size(kept) - 1) || array(i) END"""
    indexes = f"aggregate(transform({matches}, (m, i) -> i), cast(array() AS array<int>), {merge})"
    return f"transform({indexes}, i -> {matches}[i])"
