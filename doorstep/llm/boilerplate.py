"""Remove boilerplate lines repeated across a site's pages. No Python runs on the executors.

Counting shuffles only line hashes, after map-side aggregation. Regardless of page count, a site's
number of boilerplate lines is bounded by its mean lines per page divided by ``max_ratio``. They
therefore fit in one row, which is joined to the site's pages without exploding them into lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, struct

from doorstep.functions.sql import literal, aliased_columns
from doorstep.llm.corpus import broadcast_if_small, let
from doorstep.operators.joins import lookup_join
from doorstep.sources.scratch import materialize

MAX_RATIO = 0.05
MIN_PAGES = 5

# Number of hash buckets per site. Small buckets keep line lookups fast.
_SLOTS = 256
_LINES = "split(text, '\\n')"
_LINE_HASH = "xxhash64(trim(replace(line, '\\r')))"


def find_boilerplate_lines(
    pages: DataFrame,
    site_col: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Find the lines that appear on more than ``max_ratio`` of their site's pages.

    Comparison ignores carriage returns and leading or trailing spaces. Blank lines are never
    boilerplate, and a line counts at most once per page. Every row counts as a page of its site,
    including duplicates and rows with null text. Rows with a null site are ignored.

    Args:
        site_col: The column that identifies a page's site, such as its host.
        min_pages: Minimum page count for a line to be boilerplate. This protects small sites.
        count_copies: If false, deduplicate each site's pages by text before counting, so that
            duplicate pages don't turn their content into boilerplate.

    Returns:
        ``site``, ``line_hash``, ``pages`` (the number containing the line) and ``site_pages``.
    """
    texts = pages.select(col(site_col).alias("site"), "text").where("site IS NOT NULL")
    hashes = f"array_distinct(transform({_LINES}, line -> {_LINE_HASH}))"
    lines = texts.selectExpr("site", f"explode({hashes}) AS line_hash")
    if not count_copies:
        hashed = texts.selectExpr(
            "site", "xxhash64(text) AS text_hash", f"{hashes} AS hashes"
        )
        # With plain explode, Catalyst would infer a non-empty filter that rehashes every line.
        lines = hashed.distinct().selectExpr(
            "site", "explode_outer(hashes) AS line_hash"
        )
        texts = hashed.drop("hashes").distinct()
    frequent_lines = (
        lines.where("line_hash != xxhash64('')")
        .groupBy("site", "line_hash")
        .agg(*aliased_columns(pages="count(*)"))
        .where(f"pages >= {min_pages}")
    )
    site_totals = texts.groupBy("site").agg(*aliased_columns(site_pages="count(*)"))
    line_stats = lookup_join(frequent_lines, site_totals, "site", how="inner")
    return line_stats.where(f"pages / site_pages > {literal(float(max_ratio))}")


def remove_boilerplate(
    pages: DataFrame,
    site_col: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Remove the lines identified by ``find_boilerplate_lines`` from each page's ``text``.

    The remaining lines keep their content and order. Null text stays null and counts as zero lines.
    Other columns are preserved regardless of name, and empty input produces empty output.

    Returns:
        One row per input row, with ``page`` (a struct of the input columns with cleaned text) and
        the line counts ``n_lines`` and ``n_dropped``.
    """
    by_bucket = (
        find_boilerplate_lines(pages, site_col, max_ratio, min_pages, count_copies)
        .repartition("site")
        .groupBy("site", *aliased_columns(slot=f"pmod(line_hash, {_SLOTS})"))
        .agg(*aliased_columns(hashes="collect_list(line_hash)"))
    )
    by_site = by_bucket.groupBy("site").agg(
        *aliased_columns(
            boilerplate="map_from_entries(collect_list(struct(slot, hashes)))",
            entries="sum(size(hashes))",
        )
    )
    by_site = broadcast_if_small(
        materialize(by_site, "boilerplate"),
        "64 + octet_length(string(site)) + 48 * entries",
    )
    keyed_pages = pages.select(struct("*").alias("page"), col(site_col).alias("site"))
    with_lines = lookup_join(keyed_pages, by_site, "site").selectExpr(
        "page", "boilerplate", let("text", "page.text", _LINES) + " AS lines"
    )
    is_boilerplate = (
        f"array_contains(try_element_at(boilerplate, pmod(code, {_SLOTS})), code)"
    )
    content_lines = (
        f"filter(lines, line -> {let('code', _LINE_HASH, is_boilerplate)} IS NOT TRUE)"
    )
    return with_lines.selectExpr("page", "lines", f"{content_lines} AS kept").select(
        col("page").withField("text", array_join("kept", "\n")).alias("page"),
        *aliased_columns(
            n_lines="bigint(nvl(array_size(lines), 0))",
            n_dropped="bigint(nvl(array_size(lines) - array_size(kept), 0))",
        ),
    )


def clean_pages(
    pages: DataFrame,
    site_col: str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Return the cleaned pages with the input columns, dropping boilerplate-only pages."""
    cleaned = remove_boilerplate(pages, site_col, max_ratio, min_pages, count_copies)
    should_keep = r"n_dropped = 0 OR page.text RLIKE r'\S'"
    # Using this condition in a filter would make Catalyst evaluate the cleanup twice per page.
    return cleaned.selectExpr(f"inline(IF({should_keep}, array(page), NULL))")
