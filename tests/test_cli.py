"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from doorstep import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


def test_passes_options_to_job_and_writes_result(awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--min-attempts", "1", "--top", "2", "--output", output_path]
    assert cli.main(["worst_drivers", awkward_dir, *options]) == 0
    assert pq.read_table(output_path).num_rows == 2


@pytest.mark.parametrize(
    ("job", "options", "shown"),
    [
        (
            "gift_day_leadup",
            ["--gift-days", "2018-06-03", "2018-06-04"],
            "|2018-06-04 |",
        ),
        (
            "order_fact_assertions",
            ["--baselines", "unresolved=4321,masked_rows=1"],
            "|4321",
        ),
        ("zone_weather_drilldown", ["--zone-label", "unknown"], "+\n+"),
    ],
)
def test_parses_typed_options_and_prints_result(
    awkward_dir, capsys, job, options, shown
):
    assert cli.main([job, awkward_dir, *options]) == 0
    assert shown in capsys.readouterr().out


def test_validation_failure_logs_message_and_returns_nonzero_exit_code(
    awkward_dir, caplog
):
    assert cli.main(["source_schema_failures", awkward_dir, "--strict"]) == 1
    assert "break their declared schemas" in caplog.text


def test_help_lists_the_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "warehouse_build" in capsys.readouterr().out
