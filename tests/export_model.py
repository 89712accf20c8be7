"""Reference implementation of shop export ingestion, run per file with the standard library."""

import csv
import io
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow.parquet as pq

from doorstep.ingestion.feeds import DOUBLE, FEEDS, INT, TIMESTAMP, Field
from tests.support import run_sql_definition


@dataclass
class ExpectedResults:
    outcomes: list[tuple] = field(default_factory=list)
    failures: list[tuple] = field(default_factory=list)
    landed: dict[str, list[tuple]] = field(default_factory=lambda: defaultdict(list))


def compute_expected_results(data_dir: str) -> ExpectedResults:
    audit_rows = run_sql_definition("source_file_audit", data_dir).to_pylist()
    valid_paths = {row["file_path"] for row in audit_rows if row["verdict"] == "ok"}
    completeness_rows = run_sql_definition("feed_completeness", data_dir).to_pylist()
    complete_drop_ids = {
        row["drop_id"] for row in completeness_rows if row["is_drop_complete"]
    }
    expected = ExpectedResults()
    for file in pq.read_table(f"{data_dir}/source_files.parquet").to_pylist():
        path, drop_id, feed = file["file_path"], file["drop_id"], file["feed"]
        if path not in valid_paths or feed not in FEEDS:
            outcome = "unknown_feed" if path in valid_paths else "bad_file"
            expected.outcomes.append((path, drop_id, feed, outcome, None, None))
            continue
        reader = csv.DictReader(
            io.StringIO(file["file_bytes"].decode("utf-8-sig"), newline="")
        )
        records = list(reader)
        failures = [
            (path, record_number, column.name, check, value)
            for column in FEEDS[feed]
            for record_number, check, value in _find_validation_failures(
                column, reader.fieldnames, records
            )
        ]
        if drop_id not in complete_drop_ids:
            outcome = "incomplete_drop"
        else:
            outcome = "invalid" if failures else "loaded" if records else "no_records"
        expected.outcomes.append(
            (path, drop_id, feed, outcome, len(records), len(failures))
        )
        expected.failures += failures
        if outcome == "loaded":
            expected.landed[feed] += [
                (
                    drop_id,
                    *(
                        _cast_value(column, record[column.name])
                        for column in FEEDS[feed]
                    ),
                )
                for record in records
            ]
    return expected


def _find_validation_failures(column: Field, header: list[str], records: list[dict]):
    if column.name not in header:
        yield 0, "missing_column", None
        return
    raw_values = [record[column.name] for record in records]
    value_counts = Counter(raw_values)
    for record_number, raw_value in enumerate(raw_values, start=1):
        if not raw_value:
            if column.required:
                yield record_number, "not_null", None
            continue
        try:
            value = _cast_value(column, raw_value)
        except ValueError:
            yield record_number, "type", raw_value
            continue
        violations = {
            "range": (column.minimum is not None and value < column.minimum)
            or (column.maximum is not None and value > column.maximum),
            "allowed_values": column.allowed and raw_value not in column.allowed,
            "length": column.length and len(raw_value) != column.length,
            "unique": column.unique and value_counts[raw_value] > 1,
        }
        yield from (
            (record_number, check, raw_value)
            for check, is_violated in violations.items()
            if is_violated
        )


def _cast_value(column: Field, raw_value: str | None):
    if not raw_value:
        return None
    if column.data_type == TIMESTAMP:
        return datetime.strptime(raw_value, "%Y-%m-%d %H:%M:%S")
    if column.data_type in (INT, DOUBLE) and not re.fullmatch(r"-?[0-9.]+", raw_value):
        raise ValueError(raw_value)
    if column.data_type == INT and abs(int(raw_value)) >= 2**31:
        raise ValueError(raw_value)
    return {INT: int, DOUBLE: float}.get(column.data_type, str)(raw_value)
