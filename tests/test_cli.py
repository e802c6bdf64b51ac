"""Tests that the CLI exposes every job and forwards its options."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from capshare.cli import main
from capshare.jobs import JOBS
from tests.support import read_csv_rows, entry, write_inputs

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_exploration_job_reads_loaded_outputs(samples, tmp_path, capsys):
    assert (
        main(
            [
                "load_all_outputs",
                "--input",
                f"{samples}/sf0.001",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert "missing_history_audit" in capsys.readouterr().out
    explore_args = [
        "position_vs_rest",
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path),
    ]
    assert main([*explore_args, "--year", "2020", "--position", "QB"]) == 0
    assert {
        (row["year"], row["position"])
        for row in read_csv_rows(tmp_path / "position_vs_rest")
    } == {("2020", "QB")}


def test_applies_rule_options_and_writes_result_as_parquet(tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        contracts=[{"cols": [entry(1999, "Old", 0.1), entry(2013, "Old", 0.2)]}],
    )
    rule_args = [
        "--first-year",
        "1999",
        "--last-year",
        "2000",
        "--team-aliases",
        "Old=New",
    ]
    assert (
        main(
            [
                "cap_charges",
                "--input",
                data_dir,
                "--output",
                str(tmp_path),
                "--show",
                "0",
                *rule_args,
            ]
        )
        == 0
    )
    (charge,) = pq.read_table(tmp_path / "cap_charges").to_pylist()
    assert (charge["year"], charge["team"]) == (1999, "New")


def test_seasons_option_selects_partitions_to_refresh(samples, tmp_path):
    path_args = ["--input", f"{samples}/sf0.001", "--output", str(tmp_path)]
    assert main(["refresh_team_panel", *path_args, "--seasons", "2014", "2020"]) == 0
    assert {path.name for path in (tmp_path / "team_panel_by_year").glob("year=*")} == {
        "year=2014",
        "year=2020",
    }


def test_missing_input_is_reported_without_a_stack_trace(tmp_path, capsys):
    for job in ("load_all_outputs", "cap_ledger", "stream_team_cap_use"):
        assert main([job, "--input", str(tmp_path)]) == 2
        assert "table contracts" in capsys.readouterr().err
