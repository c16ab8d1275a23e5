"""Tests for the command-line interface."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.banking.traces import TraceRule
from tallyhouse.cli import build_parser, main
from tallyhouse.jobs import get_all_jobs
from tallyhouse.metrics.pivoting import Pivot


@pytest.mark.parametrize(
    ("job", "option", "text", "value"),
    [
        ("top_payers", "sort", '["-charges"]', ["-charges"]),
        ("player_bonus_budget", "target_level", "0.1", Decimal("0.1")),
        ("historical_patient_payments", "time_to_live", "1.5", timedelta(minutes=90)),
        ("card_gateway_deposits", "payout_corrections", '{"8": 7}', {8: 7}),
        (
            "material_requirements",
            "scenarios",
            '{"x": {"exome": 2}}',
            {"x": {"exome": 2.0}},
        ),
        (
            "promotion_period_comparison",
            "before",
            '["2019-01-01", "2019-01-02"]',
            (date(2019, 1, 1), date(2019, 1, 2)),
        ),
        (
            "cash_explore",
            "pivot",
            '{"dimension": "network", "values": ["INN"]}',
            Pivot("network", ["INN"]),
        ),
        (
            "bank_statement_parse",
            "rules",
            '[{"marker": "ID:", "until": " "}]',
            [TraceRule("ID:", " ")],
        ),
    ],
)
def test_options_are_parsed_as_job_parameter_types(job, option, text, value):
    args = build_parser().parse_args(
        [job, "--data-dir", "data", "--" + option.replace("_", "-"), text]
    )
    assert getattr(args, option) == value


def test_help_and_docs_list_every_job():
    help_text = build_parser().format_help()
    docs_text = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [
        name
        for name in get_all_jobs()
        if name not in help_text or f"`{name}`" not in docs_text
    ] == []


def test_result_is_printed_with_formatting_or_saved_as_parquet(
    spark, configure, hostile_dir, tmp_path, capsys
):
    configure({"spark.sql.session.timeZone": "UTC"})
    argv = [
        "model_query",
        "--data-dir",
        hostile_dir,
        "--dimensions",
        '["segment"]',
        "--filters",
        '{"segment": ["A"]}',
    ]
    main(argv)
    assert "|A      |" in (stdout := capsys.readouterr().out) and "$" in stdout
    main([*argv, "--save-parquet", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1
