"""Tests for the command-line interface."""

import json

import pytest

from tests.support.comparing import assert_rows
from tests.support.examples import medical_row
from wellstrata import cli
from wellstrata.jobs import JOBS


@pytest.fixture(autouse=True)
def in_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_list_prints_every_job_with_summary(capsys):
    assert cli.main(["list"]) == 0
    summaries = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert summaries.keys() == JOBS.keys()


def test_run_accepts_job_arguments_and_saves_result(spark, inputs, tmp_path):
    arguments = [
        "--input",
        inputs(medical_resources=[medical_row()]),
        "--output",
        str(tmp_path / "layers"),
    ]
    arguments += [
        "--set",
        'datasets=["medical_resources"]',
        "--save",
        str(tmp_path / "result"),
    ]
    assert cli.main(["run", "warehouse_refresh_all", *arguments]) == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "result")),
        [("medical_resources", 1, 0, 0, 1, 1, True)],
    )


def test_change_prints_affected_row_counts(inputs, tmp_path, capsys):
    (tmp_path / "ids.csv").write_text("app_id\n1\n2\n")
    arguments = [
        str(tmp_path / "ids.csv"),
        "--input",
        inputs(application_info=[{}, {}]),
        "--output",
        str(tmp_path),
    ]
    assert (
        cli.main(["change", "application_info", "delete", *arguments, "--protect", "1"])
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {
        "inserted": 0,
        "updated": 0,
        "deleted": 1,
    }


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    assert cli.main(["run", "portal_counters", "--input", str(tmp_path)]) == 1
    assert "portal_content not found" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["article_clean"], "needs --output"),
        (["portal_counters", "--output", "out"], "publishes no files"),
        (["content_list_page", "--set", "size=3"], "takes no size"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--input", "in"])
    assert message in capsys.readouterr().err
