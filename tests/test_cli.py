"""Test the command-line interface."""

import inspect
from datetime import date

import pytest

from rivalgauge.cli import build_parser, main
from rivalgauge.jobs import discover_jobs
from tests.support import stored


def test_every_job_has_subcommand_with_matching_defaults():
    parser = build_parser()
    for name, job in discover_jobs().items():
        options = vars(parser.parse_args([name, "tables"]))
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            assert options[parameter.name] == parameter.default
        assert name in parser.format_help()


def test_options_are_parsed_by_type():
    options = build_parser().parse_args(
        ["parameterized_query", "tables", "--run-date", "2026-01-05", "--compact-dates"]
    )
    assert (options.run_date, options.compact_dates) == (date(2026, 1, 5), True)
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["market_share_report", "tables", "--months", "2025-13"]
        )


def test_command_prints_and_saves_result(spark, tables, output, capsys):
    inputs = tables(
        app_downloads=[(country, "Zed", "Hotel", "2020-01", 3) for country in "XYZ"]
    )
    options = [
        "--months",
        "2020-01",
        "--company-types",
        "Hotel",
        "--countries",
        "X",
        "Y",
    ]
    main(["market_share_report", str(inputs), *options, "--save", str(output)])
    assert sorted(row["country"] for row in stored(output)) == ["X", "Y"]
    assert "Zed" in capsys.readouterr().out


def test_refetch_can_be_limited_to_rejected_domains(spark, tables, tmp_path):
    inputs = tables(company_domains=[("A", ["up", "down"])])
    # Dummy access key for this test.
    (tmp_path / "key.txt").write_text("made-up-key\n")
    (tmp_path / "up-made-up-key.json").write_text("{}")
    url = f"file://{tmp_path}/{{domain}}-{{access_key}}.json"
    command = ["fetch_over_http", str(inputs), url, url, str(tmp_path / "key.txt")]
    main([*command, "--output-dir", str(inputs)])
    main([*command, "--output-dir", str(inputs), "--only-rejected"])
    responses = stored(inputs / "api_responses.parquet")
    assert sorted(row["domain"] for row in responses) == ["down"] * 4 + ["up"] * 2
    assert "made-up-key" not in str(responses)
