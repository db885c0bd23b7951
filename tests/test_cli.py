"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from fraudprep import cli
from fraudprep.plans.workspace import Workspace
from tests.support.tables import get_test_data_dir


def test_jobs_are_listed_and_documented_in_readme(capsys):
    cli.main(["list"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert {"top_countries", "purchase_training_set", "stream_feed_health"} <= set(
        job_names
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in job_names if f"`{name}`" not in readme] == []


def test_run_prints_and_saves_job_result(spark, tmp_path, capsys):
    data_dir = get_test_data_dir("sf0.001")
    path_args = [f"--data={data_dir}", f"--output={tmp_path}", f"--save={tmp_path}"]
    cli.main(["run", "rejected_purchases", *path_args])
    assert "bad_ip_address" in capsys.readouterr().out
    workspace = Workspace(spark, str(tmp_path))
    saved_count = workspace.table("rejected_purchases").read().count()
    assert saved_count == workspace.quarantine("purchases").read().count() > 0


def test_superseded_lists_old_versions_without_deleting_them(spark, tmp_path, capsys):
    workspace = Workspace(spark, str(tmp_path))
    for table in (workspace.class_balance, *[workspace.quarantine("cards")] * 2):
        table.replace(spark.range(1))
    (tmp_path / "note.txt").touch()
    cli.main(["superseded", "--output", str(tmp_path)])
    (superseded_path,) = map(Path, capsys.readouterr().out.split())
    assert superseded_path == tmp_path / "quarantine" / "cards" / "v00000001"
    assert superseded_path.exists()


@pytest.mark.parametrize(
    "arguments", [["no_such_job"], ["top_countries", "--conf", "no value"]]
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--data", "anywhere"])
    assert "usage: fraudprep run" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "top_countries", "--data"], "shop_purchases.parquet does not exist"),
        (
            ["run", "stream_feed_health", "--data"],
            "purchase_feed.parquet does not exist",
        ),
        (["resume", "--output"], "purchase_stage holds no finished result"),
        (["resume", "--test-share=20", "--output"], "between 0 and 1"),
    ],
)
def test_invalid_inputs_exit_with_error_message(spark, tmp_path, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.main([*arguments, str(tmp_path)])
