"""Test per-site line deduplication against hand-written cases and a reference implementation."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq

from doorstep.llm import queries
from doorstep.llm.boilerplate import remove_boilerplate, clean_pages
from tests.llm.texts import documents, make_edge_case_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)


def test_removes_only_lines_above_per_site_max_ratio(spark):
    rows = [(n, f"menu\nown {n}\n\n menu \r\nhalf", "en", "a") for n in range(2)]
    rows += [
        (2, "menu", "en", "a"),
        (3, None, "en", "a"),
        (4, "menu\nmenu", "en", "small"),
    ]
    rows += [(n, "menu", "en", None) for n in range(5, 9)]
    docs = documents(spark, rows)
    cleaned = clean_pages(docs, "source", max_ratio=0.5, min_pages=2)
    assert cleaned.columns == docs.columns
    expected = [
        (0, "own 0\n\nhalf"),
        (1, "own 1\n\nhalf"),
        *(row[:2] for row in rows[3:]),
    ]
    assert_same_rows(cleaned.select("doc_id", "text"), expected)


def test_boilerplate_removal_matches_reference_on_random_and_edge_case_pages(spark):
    rng, rows = Random(4), make_edge_case_rows()
    for doc_id in range(300):
        lines = [
            f"line {int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, 9))
        ]
        rows.append((doc_id, "\n".join([*lines, ""]), "en", rng.choice("aaaabcdefg")))
    rows += [
        (400 + n, "\n".join(map(str, range(n, 30_000))), "en", "long") for n in range(3)
    ]
    pages_per_site = Counter(site for *_, site in rows)
    doc_frequency = Counter(
        (row[3], line) for row in rows if row[1] for line in set(row[1].split("\n"))
    )
    expected = []
    for doc_id, text, _, site in rows:
        lines = [] if text is None else text.split("\n")
        threshold = max(0.1 * pages_per_site[site], 2)
        retained_lines = [
            line
            for line in lines
            if not (line and site and doc_frequency[site, line] > threshold)
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    cleaned = remove_boilerplate(
        documents(spark, rows), "source", max_ratio=0.1, min_pages=3
    )
    assert_same_rows(
        cleaned.select("page.doc_id", "page.text", "n_lines", "n_dropped"), expected
    )
    assert clean_pages(documents(spark, []), "source").isEmpty()


def test_page_line_dedup_strips_html_and_per_host_boilerplate(spark, tmp_path):
    html_template = (
        '<!DOCTYPE html><script>var t="</p>"</script><NAV><li><a href="/">Home</a></li></NAV>'
        "<!-- <p>unseen</p> --><p>Page <b>{}</b>: 1 < 2 &amp;lt;</p><footer>&copy; Us</footer>"
    )
    urls = [
        "http://A.example/1",
        "https://me@a.example:8/2?x=//b",
        "//a.example#top",
        "no host",
    ]
    rows = [(n, url, html_template.format(n)) for n, url in enumerate(urls)] + [
        (None, None, None)
    ]
    schema = "page_id bigint, url string, html string"
    pq.write_table(make_arrow_table(rows, schema), tmp_path / "pages.parquet")
    actual = queries.page_line_dedup(spark, str(tmp_path), min_pages=2)
    pages_by_id = {
        page_id: (host, n_dropped, text)
        for page_id, host, _, n_dropped, text in collect_rows(actual)
    }
    assert pages_by_id == {
        n: ("a.example", 2, f"Page {n}: 1 < 2 &lt;") for n in range(3)
    } | {
        3: (None, 0, "Home\nPage 3: 1 < 2 &lt;\n© Us"),
        None: (None, 0, None),
    }
    plan = get_physical_plan(actual)
    assert "Python" not in plan and "hashpartitioning" not in plan
