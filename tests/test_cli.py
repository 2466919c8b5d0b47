"""Test settings loading and the CLI. All input is synthetic."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from insiderlens import cli
from insiderlens.plans.reporting import REPORTS, ReportData
from insiderlens.queries.trial import SEEDS, restore_feeds, create_trial_warehouse
from insiderlens.settings import DEFAULTS, Paths, Selector, load_settings
from insiderlens.sources.inputs import InputTables
from tests.support import builders as make
from tests.support.builders import TODAY
from tests.support.folders import read_lines, write_lines

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "settings.example.toml"


@pytest.fixture
def run(spark, warehouse, inputs, capsys):
    """Provide a CLI runner over one filing capture and one quote that returns the parsed output."""
    input_dir = inputs(
        filing_captures=[make.filing_capture("a")],
        provider_quotes=[make.provider_quote()],
    ).folder
    path_args = [
        f"--set=paths.inputs={input_dir}",
        f"--set=paths.warehouse={warehouse.paths.warehouse}",
    ]

    def run_command(command_line):
        cli.main([*path_args, *command_line.split()], spark)
        return json.loads(capsys.readouterr().out)

    return run_command


def test_example_settings_match_defaults():
    assert replace(load_settings(EXAMPLE_SETTINGS_PATH), paths=Paths()) == DEFAULTS


def test_overrides_replace_individual_settings():
    overrides = [
        "thresholds.min_ratio=1",
        "discovery.table.value=wide list",
        "queue_delimiter=;",
    ]
    settings = load_settings(EXAMPLE_SETTINGS_PATH, overrides)
    assert settings.thresholds == replace(DEFAULTS.thresholds, min_ratio=1.0)
    assert settings.discovery.table == Selector("table", "class", "wide list")
    assert settings.queue_delimiter == ";"


@pytest.mark.parametrize(
    "override",
    [
        "thresholds.min_cout=2",
        "thresholds.min_count=two",
        "ingest.alignment=x",
        "ingest=1",
        "x",
    ]
    + ["row_tables.t.list.a=A", "row_tables.t.scalars.a=A", "row_tables.t.lists.url=A"],
)
def test_rejects_invalid_override(override):
    with pytest.raises(ValueError):
        load_settings(overrides=[override])


@pytest.mark.parametrize(
    "line", ["ingest --date 30.1.2024", "daily --date all", "screen"]
)
def test_exits_early_on_invalid_date_or_missing_paths(line):
    with pytest.raises(SystemExit):
        cli.main(line.split())


def test_processing_date_defaults_to_today():
    assert cli.build_parser().parse_args(["ingest"]).date == date.today()


def test_pipeline_stages_run_as_separate_commands(run, warehouse):
    write_lines(warehouse.queue.folder, make.queued("a")["line"])
    write_lines(warehouse.location("feeds"), make.FEED_URL)
    assert run("discover --new") == {"queued": 0, "rejected": 1}
    assert run("ingest --date all") == {"appended": 2, "rejected": 0}

    assert run(f"--set quotes.url_prefix=q: request-quotes --date {TODAY}") == {
        "requests": 1
    }
    assert read_lines(warehouse.export("quote_requests")) == ["q:ACM"]

    pages_only_metrics = run(f"enrich --date {TODAY} --no-provider --no-screen")
    assert pages_only_metrics == {
        "pages": dict(rewritten=0, rejected=1, recent_pending=2, requests=1)
    }
    assert run("--set thresholds.min_count=3 enrich")["screen"]["screened"] == 0
    assert run("screen")["screened"] == 2

    assert run("ingest-tables")["appended"] == {"trades": 0, "owners": 1}
    assert run("reprocess") == {"corrected": 0, "rejected": 0}
    assert run("reprocess --withdraw")["withdrawn_rows"] == 0
    assert run("enrich-backoff")["run"] == 1
    assert (
        run("learn-quote-layout")["rules"]
        == run("extract-quotes --learned")["appended"]
        == 0
    )
    assert run("infer-dates")["forms"] == 1
    assert run("quote-cycle")["requests"] == 0
    assert run("compact records")["rows"] == 2
    assert run(f"train missing_code --date {TODAY}")["held_out"] == 2
    assert run("export seen_filings") == {"folder": warehouse.export("seen_filings")}
    report_df = warehouse.spark.read.parquet(
        run("report top_clusters_per_day")["folder"]
    )
    assert report_df.first().acquired_value == 2000


def test_all_report_schemas_resolve_against_warehouse(spark, empty):
    inputs = InputTables(spark, empty.folder)
    warehouse = create_trial_warehouse(inputs, *SEEDS)
    restore_feeds(warehouse, inputs)
    report_data = ReportData(warehouse, inputs.read, TODAY, DEFAULTS)
    assert all(report(report_data).columns for report in REPORTS.values())
