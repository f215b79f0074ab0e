"""CLI tests for building the three JSON reports from text files and running jobs by name."""

import json

import pytest

from halfstar.cli import main
from halfstar.plans.registry import JOBS
from tests.samples import TEST, TRAIN, write_tables


@pytest.fixture
def files(spark, tmp_path):
    for name, rows in (("train", TRAIN), ("test", TEST)):
        (tmp_path / name).write_text(
            "".join(f"{u}\t{i}\t{r}\t881250949\n" for u, i, r in rows)
        )
    sheet = "10,Alpha,4\n30,Gamma,2\n40,Old title,\n50,Épée, The (1996),\n40,Delta (1995),\n"
    (tmp_path / "sheet").write_text(sheet, encoding="utf-8")
    return tmp_path


def run(*args):
    return main([str(arg) for arg in args])


def report(report_dir):
    text = (report_dir / "report.json").read_text(encoding="utf-8")
    return json.loads(text, parse_float=lambda value: round(float(value), 6))


def test_statistics_report_overwrites_existing_file(files):
    (files / "report.json").write_text("an earlier report")
    assert (
        run("statistics", "--data", files / "train", "--json", files / "report.json")
        == 0
    )
    assert report(files) == {
        "Q3.1.1": {"GlobalAverageRating": 3.2},
        "Q3.1.2": {
            "UsersAverageRating": {"min": 1, "max": 5, "average": 3.166667},
            "AllUsersCloseToGlobalAverageRating": False,
            "RatioUsersCloseToGlobalAverageRating": 0.5,
        },
        "Q3.1.3": {
            "ItemsAverageRating": {"min": 1, "max": 5, "average": 3.194444},
            "AllItemsCloseToGlobalAverageRating": False,
            "RatioItemsCloseToGlobalAverageRating": 0,
        },
    }


@pytest.mark.parametrize("rule", [["--strict"], ["--expected-lines", 3]])
def test_failed_run_preserves_existing_report(files, capsys, rule):
    (files / "report.json").write_text("{}")
    (files / "bad").write_text("1\t10\t5\n1\t10\n")
    assert (
        run(
            "statistics",
            "--data",
            files / "bad",
            "--json",
            files / "report.json",
            *rule,
        )
        == 1
    )
    assert "error: ratings has" in capsys.readouterr().err
    assert report(files) == {}


def test_custom_rating_scale(files):
    (files / "tens").write_text("1\t10\t0\n1\t20\t9\n")
    options = ["--scale", "0:10", "--strict", "--json", files / "report.json"]
    assert run("statistics", "--data", files / "tens", *options) == 0
    assert report(files)["Q3.1.1"] == {"GlobalAverageRating": 4.5}


def test_missing_file_error_includes_file_name(files, capsys):
    assert run("statistics", "--data", files / "missing") == 1
    assert "missing" in capsys.readouterr().err


def test_prediction_report(files):
    write_tables(
        files, predictor_runs=[(1, "global", 2), (2, "global", 6), (3, "baseline", 10)]
    )
    inputs = [
        "--train",
        files / "train",
        "--test",
        files / "test",
        "--expected-test-lines",
        7,
    ]
    runs_path = files / "predictor_runs.parquet"
    assert (
        run(
            "predict",
            *inputs,
            "--strict",
            "--runs",
            runs_path,
            "--json",
            files / "report.json",
        )
        == 0
    )
    null_stats = dict.fromkeys(["min", "max", "average", "stddev"])
    assert report(files) == {
        "Q3.1.4": {
            "MaeGlobalMethod": 1.314286,
            "MaePerUserMethod": 1.380952,
            "MaePerItemMethod": 1.17619,
            "MaeBaselineMethod": 0.356667,
        },
        "Q3.1.5": {
            "DurationInMicrosecForGlobalMethod": dict(zip(null_stats, [2, 6, 4, 2])),
            "DurationInMicrosecForPerUserMethod": null_stats,
            "DurationInMicrosecForPerItemMethod": null_stats,
            "DurationInMicrosecForBaselineMethod": dict(
                zip(null_stats, [10, 10, 10, 0])
            ),
            "RatioBetweenBaselineMethodAndGlobalMethod": 2.5,
        },
    }


def test_recommendation_report(files, caplog):
    inputs = [
        "--data",
        files / "train",
        "--personal",
        files / "sheet",
        "--expected-sheet-lines",
        5,
    ]
    assert (
        run(
            "recommend",
            *inputs,
            "--user-id",
            77,
            "-n",
            3,
            "--json",
            files / "report.json",
        )
        == 0
    )
    titles = [[40, "Delta (1995)"], [50, "Épée, The (1996)"], [60, None]]
    assert report(files) == {
        "Q4.1.1": [[*item, score] for item, score in zip(titles, [5, 3, 3])],
        "Q4.1.2": [
            [*item, score]
            for item, score in zip(titles, [4.853788, 2.853788, 2.853788])
        ],
    }
    assert "'n_ratings': 2" in caplog.text


def test_runs_job_by_name(spark, small_dir, tmp_path):
    assert (
        run(
            "run", "item_means", "--data-dir", small_dir, "--result", tmp_path / "means"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "means")).count() > 100
    assert run("run", "check_ratings", "--data-dir", small_dir, "--strict") == 1


def test_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        run("run", "item_means", "--data-dir", "anywhere", "--strict")
    assert "item_means does not take: strict" in capsys.readouterr().err


def test_report_job_requires_and_writes_to_output_dir(files, small_dir, capsys):
    with pytest.raises(SystemExit):
        run("run", "statistics_report", "--data-dir", small_dir)
    assert "needs --output-dir" in capsys.readouterr().err
    assert (
        run("run", "statistics_report", "--data-dir", small_dir, "--output-dir", files)
        == 0
    )
    assert "Q3.1.1" in json.loads((files / "statistics.json").read_text())


def test_lists_all_jobs(capsys):
    assert run("jobs") == 0
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
