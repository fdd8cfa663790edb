"""Test the command-line interface."""

import datetime
import logging
from pathlib import Path

import pytest

from kithgraph import PublishedTable, cli
from kithgraph.plans import introductions_sql, social_sql
from tests.support import assert_matches_sql, deliver, rows_of, run_sql


@pytest.fixture(autouse=True)
def log_level_restored():
    yield
    logging.getLogger("kithgraph").setLevel(logging.NOTSET)


def test_report_is_published_and_printed(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "warm_introductions",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--show",
            "3",
        ]
    )
    published_df = PublishedTable(spark, f"{tmp_path}/warm_introductions").read()
    assert_matches_sql(published_df, small_dir, introductions_sql.WARM_INTRODUCTIONS)
    assert "warmth_rank" in capsys.readouterr().out


def test_directories_default_to_env_vars_and_options_are_typed(monkeypatch):
    monkeypatch.setenv(cli.INPUT_DIR_ENV_VAR, "in")
    monkeypatch.setenv(cli.OUTPUT_DIR_ENV_VAR, "out")
    args = cli.build_parser().parse_args(
        ["nightly_top_paths", "--snapshot-date", "2026-02-03", "--chains", "5"]
    )
    assert (args.input, args.output) == ("in", "out")
    assert (args.snapshot_date, args.chains, args.max_hops) == (
        datetime.date(2026, 2, 3),
        5,
        6,
    )


def test_ranking_preview_shows_top_row_first(spark, small_dir, capsys):
    cli.main(["triangle_counts", "--input", small_dir, "--show", "1"])
    max_triangles = max(
        row[-1] for row in run_sql(small_dir, social_sql.TRIANGLE_COUNTS)[1]
    )
    assert f" {max_triangles}|" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [job.__name__ for job in cli.JOBS if f"`{job.__name__}`" not in readme] == []
