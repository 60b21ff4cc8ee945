"""Test that a model and its threshold become the current release only if the model loads and scores."""

from __future__ import annotations

import shutil
from pathlib import Path
from unittest import mock

import pytest
import yaml

from linkgauge import cli
from linkgauge.config import RiskConfig
from linkgauge.errors import InputError, QualityError
from linkgauge.execution import create_local_dataframe
from linkgauge.ml.model import ModelStore
from linkgauge.ml.releases import ReleaseRegistry
from linkgauge.plans.release import hold_out_latest, release_at_threshold
from linkgauge.schema import LABEL
from linkgauge.sources.exports import read_csv
from linkgauge.sources.versions import VersionedFolder
from tests.builders import HISTORY_SCHEMA, make_history_rows


@pytest.fixture(scope="module")
def config(spark, tmp_path_factory) -> RiskConfig:
    """Release one model twice, at a fixed threshold and then at the least-cost one, and return the run config."""
    base_dir = tmp_path_factory.mktemp("releases")
    settings = {"input_path": f"{base_dir}/history", "output_dir": f"{base_dir}/run"}
    create_local_dataframe(spark, make_history_rows(), HISTORY_SCHEMA).coalesce(
        1
    ).write.parquet(settings["input_path"])
    (base_dir / "run.yaml").write_text(yaml.safe_dump(settings))
    for options in (
        ["--fit=logistic_regression", "--threshold=0.97"],
        ["--policy=least_cost"],
    ):
        assert (
            cli.main(["release", f"--config={base_dir}/run.yaml", *options], spark) == 0
        )
    return RiskConfig(**settings)


def test_least_cost_policy_minimizes_cost_on_validation_set(spark, config):
    release = ReleaseRegistry(spark, config.releases).current()
    features = hold_out_latest(spark, config)
    scored_pdf = (
        release.score(features.rows).toPandas().sort_values(["fecha_archivo", "row_id"])
    )
    n_train = len(scored_pdf) * 4 // 5
    n_fit = n_train * 85 // 100
    assert scored_pdf.subset.tolist() == ["train"] * n_fit + ["valid"] * (
        n_train - n_fit
    ) + ["test"] * (len(scored_pdf) - n_train)

    def compute_cost(threshold: float) -> int:
        predicted = scored_pdf.risk_probability[n_fit:n_train] >= threshold
        actual = scored_pdf[LABEL][n_fit:n_train] == 1
        return (predicted & ~actual).sum() + 5 * (~predicted & actual).sum()

    best_threshold = min((step / 20 for step in range(19, 0, -1)), key=compute_cost)
    assert (release.number, release.threshold) == (2, best_threshold)
    assert release.summary["held_out"]["total_cost"] == compute_cost(best_threshold)
    assert (
        scored_pdf.risk_prediction == (scored_pdf.risk_probability >= best_threshold)
    ).all()


def test_previous_release_scores_with_its_own_threshold(spark, config, tmp_path):
    path_options = [
        f"--input={config.input_path}",
        f"--releases={config.releases}",
        f"--output={tmp_path}",
    ]
    assert [
        cli.main(["score-release", *path_options, f"--number={number}"], spark)
        for number in (99, 1)
    ] == [1, 0]
    scores = read_csv(spark, f"{tmp_path}/scores").collect()
    assert len(scores) == len(make_history_rows())
    assert all(
        int(row.risk_prediction) == (float(row.risk_probability) >= 0.97)
        for row in scores
    )


def test_rejected_or_uncommitted_release_never_becomes_current(spark, config, tmp_path):
    registry = ReleaseRegistry(spark, config.releases)
    model_path = ModelStore(spark, config.models).locate()
    incomplete_path = shutil.copytree(
        model_path,
        tmp_path / "incomplete",
        ignore=shutil.ignore_patterns("preparation"),
    )
    corrupt_path = shutil.copytree(model_path, tmp_path / "damaged")
    for part_file in Path(corrupt_path, "preparation").rglob("*.parquet"):
        part_file.write_bytes(b"spoilt for the test")
    for number, candidate in enumerate((incomplete_path, corrupt_path), 3):
        with pytest.raises(QualityError, match=f"release {number} is refused"):
            registry.publish(str(candidate), 0.5)
    with mock.patch.object(
        VersionedFolder, "commit", side_effect=RuntimeError("stopped")
    ):
        with pytest.raises(RuntimeError, match="stopped"):
            release_at_threshold(spark, config, 0.5)

    assert registry.current().number == 2
    assert list(registry.refusals()) == [3, 4]
    assert "missing preparation" in registry.refusals()[3]
    with pytest.raises(InputError, match="no release 5"):
        registry.load(5)
    with pytest.raises(InputError, match="nothing is released"):
        ReleaseRegistry(spark, str(tmp_path)).current()
