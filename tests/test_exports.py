"""Test shop export parsing, validation, landing and staging against a per-file reference model."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from doorstep import errors
from doorstep.ingestion import export_files, export_records, loads, queries
from doorstep.ingestion.export_records import ParsedExports
from doorstep.ingestion.feeds import FEEDS
from doorstep.ingestion.landing import LandingArea, LoadMode
from doorstep.sources.exports import read_exports
from doorstep.sources.scratch import materialize
from doorstep.staging import queries as staging
from tests import awkward, export_model
from tests.awkward import to_csv_bytes
from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    make_dataframe,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def expected(awkward_dir):
    return export_model.compute_expected_results(awkward_dir)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_ingestion_is_all_or_nothing_per_file(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    expected = export_model.compute_expected_results(data_dir)
    assert_same_rows(
        queries.ingest_source_files(spark, data_dir, tmp_path), expected.outcomes
    )

    landing = LandingArea(spark, tmp_path)
    for feed in FEEDS:
        assert_same_rows(landing.table("shop", feed).read(), expected.landed[feed])
    assert_same_rows(landing.quarantine("export_failures").read(), expected.failures)
    completeness_rows = collect_rows(run_sql_definition("feed_completeness", data_dir))
    missing_feeds = [row for row in completeness_rows if "present" not in row]
    assert_same_rows(landing.quarantine("missing_feeds").read(), missing_feeds)
    assert_same_rows(
        landing.ledger.runs().select("table_name", "run_status", "row_count"),
        [(feed, "success", len(expected.landed[feed])) for feed in FEEDS],
    )


def test_file_and_table_sources_produce_same_results(spark, tmp_path):
    indexed_files = enumerate(awkward.generate_tables()["source_files"])
    files = [
        (
            f"drop_{drop} [{index}]%/{feed}.{path.partition('.')[2]}",
            drop,
            feed,
            content,
            timestamp,
        )
        for index, (path, drop, feed, content, timestamp) in indexed_files
        if content is not None
    ]
    for path, _, _, content, _ in [*files, ("drop_0/_hidden.csv", 0, None, b"a", None)]:
        (tmp_path / "exports" / path).parent.mkdir(parents=True)
        (tmp_path / "exports" / path).write_bytes(content)
    table_dir = write_tables(tmp_path / "table", source_files=files)
    audit_rows = collect_rows(run_sql_definition("source_file_audit", table_dir))
    assert "empty" in [status for *_, status in audit_rows]
    hidden_file_row = ("drop_0/_hidden.csv", "_hidden", None, "unreadable")
    assert_same_rows(
        queries.source_file_audit(spark, str(tmp_path)), [*audit_rows, hidden_file_row]
    )

    expected = export_model.compute_expected_results(table_dir)
    parsed = ParsedExports(
        read_exports(spark, str(tmp_path)).where("feed <> '_hidden'")
    )
    assert_same_rows(parsed.failures(), expected.failures)
    outcomes_df = materialize(parsed.outcomes(parsed.failures()), "outcomes")
    assert_same_rows(outcomes_df, expected.outcomes)
    for feed in FEEDS:
        assert_same_rows(parsed.loaded_rows(feed, outcomes_df), expected.landed[feed])
    with pytest.raises(errors.DataQualityError, match="both"):
        read_exports(spark, write_tables(tmp_path, source_files=[]))


def test_append_loads_corrected_file_without_duplicating_others(spark, tmp_path):
    landing = LandingArea(spark, tmp_path)
    headers = {feed: [field.name for field in fields] for feed, fields in FEEDS.items()}
    for amount in ("broken", "2"):
        files = [(f"{feed}.csv", feed, [header]) for feed, header in headers.items()]
        for path, value in (("first.csv", "1"), ("second.csv", amount)):
            files += [
                (
                    path,
                    "payments",
                    [headers["payments"], ["o", "1", "boleto", "0", value]],
                )
            ]
        rows = [
            (path, 1, feed, to_csv_bytes(lines), at("2018-01-01"))
            for path, feed, lines in files
        ]
        loads.ingest_exports(
            make_dataframe(spark, rows, "source_files"), landing, LoadMode.APPEND
        )
    assert sorted(
        row[-1] for row in collect_rows(landing.table("shop", "payments").read())
    ) == [1, 2]


def test_edge_case_files_cover_every_outcome_and_check(expected):
    assert len({outcome for _, _, _, outcome, _, _ in expected.outcomes}) == 6
    assert len({check for _, _, _, check, _ in expected.failures}) == 7


def test_schema_failures_are_reported_or_raised_in_strict_mode(
    spark, awkward_dir, expected, monkeypatch
):
    monkeypatch.setattr(export_records, "_LARGE_FILE_BYTES", 400)
    assert_same_rows(
        queries.source_schema_failures(spark, awkward_dir), expected.failures
    )
    with pytest.raises(errors.DataQualityError, match="missing_column.*type"):
        queries.source_schema_failures(spark, awkward_dir, strict=True)


def test_undeclared_feed_is_rejected(spark):
    with pytest.raises(errors.UndeclaredSchemaError):
        ParsedExports(make_dataframe(spark, [], "source_files"), ["coupons"])


def test_input_without_csv_files_is_rejected(spark):
    files_df = make_dataframe(
        spark, [("notes.txt", 1, "orders", b"a", at("2018-01-01"))], "source_files"
    )
    with pytest.raises(errors.DataQualityError, match="no CSV file"):
        export_files.require_csv_files(files_df)


def test_review_text_is_preserved(spark, awkward_dir, expected):
    assert_same_rows(
        staging.stage_reviews(spark, awkward_dir), expected.landed["reviews"]
    )


def test_payments_are_rounded_half_up_to_cents(spark, awkward_dir, expected):
    rounded_payments = [
        (*row, Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for *row, value in expected.landed["payments"]
    ]
    assert_same_rows(staging.stage_payments(spark, awkward_dir), rounded_payments)


def test_amounts_exceeding_double_precision_are_rounded_correctly(spark, tmp_path):
    records = {
        feed: [[field.name for field in fields]] for feed, fields in FEEDS.items()
    }
    amounts = {
        "1.00499999999999999999": "1.00",
        "1234567890123456.785": "1234567890123456.79",
    }
    records["payments"] += [["o", "1", "boleto", "0", amount] for amount in amounts]
    files = [
        (f"{feed}.csv", 1, feed, to_csv_bytes(records[feed]), at("2018-01-01"))
        for feed in FEEDS
    ]
    payments_df = staging.stage_payments(
        spark, write_tables(tmp_path, source_files=files)
    )
    assert {str(value) for *_, value in collect_rows(payments_df)} == set(
        amounts.values()
    )


def test_seller_zip_codes_are_normalized(spark, awkward_dir, expected):
    normalized_sellers = [
        (
            drop,
            seller_id,
            zip_code and zip_code.strip(" ").removesuffix(".0").rjust(5, "0"),
            *rest,
        )
        for drop, seller_id, zip_code, *rest in expected.landed["sellers"]
    ]
    assert_same_rows(staging.stage_sellers(spark, awkward_dir), normalized_sellers)


def test_products_use_min_english_category_name_from_same_drop(
    spark, awkward_dir, expected
):
    translations = {}
    for drop, category, name in sorted(expected.landed["categories"]):
        translations.setdefault((drop, category), name)
    products = [
        (drop, product_id, category, translations.get((drop, category)), *measures)
        for drop, product_id, category, *measures in expected.landed["products"]
    ]
    assert_same_rows(staging.stage_products(spark, awkward_dir), products)
    categories = [(*key, name) for key, name in translations.items()]
    assert_same_rows(staging.stage_categories(spark, awkward_dir), categories)
