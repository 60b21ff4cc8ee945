"""Test batch validation of prediction files from any number of models. The malformed files are synthetic."""

from __future__ import annotations

from unittest import mock

from linkgauge import cli
from linkgauge.sources import csv_scans, exports
from linkgauge.sources.exports import read_csv, write_partitioned_csv
from tests.compare import assert_same_rows, get_query_plan

CHECK_NAMES = ("probability_filled", "probability_range", "class_values")


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "MAX_SORTED_ROWS", 1_000)
    scores_df = spark.range(10_000).selectExpr(
        "if(id % 10 = 0, NULL, 'large') AS target", "id"
    )
    files = write_partitioned_csv(scores_df, f"{tmp_path}/scores", "target").collect()
    parts = [
        [(target, row.id) for row in read_csv(spark, path, "id long").collect()]
        for target, path in files
    ]
    assert max(map(len, parts)) < 2_000
    assert_same_rows(scores_df, [row for part in parts for row in part])


def test_csv_headers_are_read_without_sorting(spark, tmp_path):
    headers = {
        f"file:{tmp_path}/{first_column}.csv": (first_column, "probability")
        for first_column in ("actual", "prediction")
    }
    for first_column, second_column in headers.values():
        (tmp_path / f"{first_column}.csv").write_text(
            f"{first_column},{second_column}\n" + "1,0.5\n" * 100
        )
    dataframe_cls = type(spark.range(0))
    with mock.patch.object(
        dataframe_cls, "collect", autospec=True, side_effect=dataframe_cls.collect
    ) as mock_collect:
        files = csv_scans.inspect_csv_files(spark, list(headers))
    assert {file.path: file.header for file in files} == headers
    assert "Sort" not in get_query_plan(mock_collect.call_args.args[0])


def test_check_predictions_validates_each_file_and_subfolder(spark, tmp_path):
    contents = {
        "good.csv": 'note,actual,probability,prediction\n"two\nlines",1,0.9,1\n',
        "parts/a.csv": "actual,predicted_probability,predicted_risk\n1,1.5,1\n",
        "parts/b.csv": "predicted_risk,predicted_probability,actual\n0,0.2,7\n3,0.2,0\n",
        "mixed/a.csv": "actual,probability,prediction\n1,0.9,1\n",
        "mixed/b.csv": "label,score\n1,0.5\n",
    }

    def run_checks() -> int:
        return cli.main(
            ["check-predictions", f"--input={tmp_path}/in", f"--output={tmp_path}/out"],
            spark,
        )

    assert run_checks() == 1
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text(content)
        if name == "good.csv":
            assert run_checks() == 0
    assert run_checks() == 1
    expected = [("good.csv", check, "1", "0") for check in CHECK_NAMES] + [
        ("mixed", "schema", None, None)
    ]
    expected += [
        ("parts", check, "3", n_invalid)
        for check, n_invalid in zip(CHECK_NAMES, "011", strict=True)
    ]
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/out/prediction_findings").drop("passed"), expected
    )


def test_compare_predictions_fails_when_models_scored_different_readings(
    spark, tmp_path, small_data_dir
):
    paths = {
        "input": f"{small_data_dir}/model_scores.parquet",
        "readings": f"{small_data_dir}/link_history.parquet",
    }
    options = [
        f"--{name}={path}" for name, path in (paths | {"output": tmp_path}).items()
    ]
    assert cli.main(["compare-predictions", *options], spark) == 1
    findings_df = read_csv(spark, f"{tmp_path}/comparability")
    assert not findings_df.filter(
        "check_name = 'readings_complete' AND passed = 'false'"
    ).isEmpty()
