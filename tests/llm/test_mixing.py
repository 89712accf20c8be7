"""Tests for source mixing: hand-computed targets, exact budgets and expanded output rows."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest

from doorstep.llm import queries
from doorstep.llm.mixing import mix_sources, expand_mix
from tests.llm.texts import documents, make_edge_case_rows, plain_words, generate_words
from tests.support import assert_same_rows, configured, get_physical_plan, collect_rows

PLAN_COLUMNS = (
    "document.doc_id",
    "document.source",
    "size",
    "source_size",
    "target",
    "offset",
    "taken",
)


def make_sized_documents(spark, **word_counts: int):
    """Create one document per source with the given word count. Use ``_`` for a null source."""
    rows = [
        (1, "w " * size, "en", source.strip("_") or None)
        for source, size in word_counts.items()
    ]
    return documents(spark, rows)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are B 5, a 2, c 1, d 5 and null 2. B and the empty d are
    # capped first, then a after redistribution. The other 820 words split 1:2 between c and null.
    mix = mix_sources(
        make_sized_documents(spark, a=50, B=10, c=540, d=0, _=400), (5, 2, 1)
    )
    expected = [("B", 30.0, 30), ("a", 150.0, 150), ("d", 0.0, 0)]
    expected += [("c", 820 / 3, 273), (None, 1640 / 3, 547)]
    assert_same_rows(mix.select("document.source", "target", "taken"), expected)


def test_named_weights_exclude_unlisted_sources(spark):
    mix = mix_sources(
        make_sized_documents(spark, a=100, b=100, _=200),
        {"a": 3, None: 1},
        share=0.5,
        max_epochs=1,
    )
    assert_same_rows(
        mix.select("document.source", "taken"), [("a", 100), ("b", 0), (None, 100)]
    )
    with pytest.raises(ValueError, match="weight"):
        mix_sources(make_sized_documents(spark, a=1), [])


def test_budgets_are_exact_under_any_partitioning_and_match_expanded_rows(spark):
    rng = Random(7)
    texts = ["\n ".join(generate_words(rng, rng.randint(0, 900))) for _ in range(300)]
    rows = [
        (n, text, "en", rng.choice("aaaacdef")) for n, text in enumerate(texts)
    ] + make_edge_case_rows()
    docs = documents(spark, rows + rows[:20] * 3)
    mix = mix_sources(docs, (5, 2, 1))
    by_source = defaultdict(list)
    taken_by_doc = Counter()
    for doc_id, source, size, source_size, target, offset, taken in collect_rows(
        mix.select(*PLAN_COLUMNS)
    ):
        by_source[source, source_size, target].append((offset, size, taken))
        taken_by_doc[doc_id] += taken
    for (_, source_size, target), allocations in by_source.items():
        offsets, sizes, taken = zip(*sorted(allocations), strict=True)
        assert [*offsets, source_size] == list(accumulate(sizes, initial=0))
        assert sum(taken) == int(target + 0.5)
        assert all(n <= 3 * size for _, size, n in allocations)
        assert sum(n % size > 0 for _, size, n in allocations if size) <= 1
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        repartitioned_mix = mix_sources(docs.repartition(3), (5, 2, 1))
        assert_same_rows(
            repartitioned_mix.select(*PLAN_COLUMNS), mix.select(*PLAN_COLUMNS)
        )

    expanded_rows = collect_rows(
        expand_mix(mix).select("doc_id", "text", "n_words", "epoch", "progress")
    )
    for doc_id, text, n_words, epoch, progress in expanded_rows:
        assert (
            len(plain_words(text)) == n_words > 0
            and epoch in (0, 1, 2)
            and 0 <= progress < 1
        )
        assert doc_id not in range(300) or texts[doc_id].startswith(text)
        taken_by_doc[doc_id] -= n_words
    assert not any(taken_by_doc.values())


def test_empty_input_returns_empty_mix(spark):
    assert expand_mix(mix_sources(documents(spark, []), (1,))).isEmpty()


def test_source_mix_allocates_full_word_budget_without_python_udfs(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir)
    assert "Python" not in get_physical_plan(mix)
    total_size, total_taken = mix.selectExpr("sum(size)", "sum(taken)").first()
    assert total_taken == pytest.approx(total_size, abs=10)
