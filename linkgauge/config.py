"""Configuration for the model jobs: column roles and settings for training and evaluation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from linkgauge import schema

Grid = Mapping[str, Sequence[Any]]

SEED = 42
SATURATION_THRESHOLD = 0.7
HORIZON_DAYS = 30
DECISION_THRESHOLD = 0.7
TEST_FRACTION = 0.2
HOLDOUT_FRACTION = 0.15
CV_FOLDS = 3
MIN_CATEGORY_ROWS = 20
FALSE_POSITIVE_COST = 1.0
FALSE_NEGATIVE_COST = 5.0
MIN_RECALL = 0.75
MIN_PRECISION = 0.4

# Hyperparameter search space. Ties are broken in favour of the model listed first.
DEFAULT_GRIDS: Mapping[str, Grid] = {
    "logistic_regression": {"C": (0.05, 0.1, 0.2, 0.5, 1.0)},
    "random_forest": {
        "trees": (120, 180, 250),
        "depth": (6, 8, 10),
        "leaf_rows": (20, 50, 100),
        "features": ("sqrt", 0.5),
        "row_share": (0.6, 0.8),
    },
    "boosted_trees": {
        "trees": (200, 350, 500),
        "depth": (3, 4),
        "rate": (0.03, 0.05, 0.08),
        "row_share": (0.7, 0.85),
        "feature_share": (0.7, 0.85),
    },
}


def check_decision_threshold(threshold: float) -> None:
    if not 0 <= threshold <= 1:
        raise ValueError(
            f"the decision threshold must lie within [0, 1], not {threshold}"
        )


def check_label_rule(threshold: float, horizon_days: int) -> None:
    if not 0 < threshold <= 100:
        raise ValueError(
            f"the saturation threshold must lie within (0, 100], not {threshold}"
        )
    if horizon_days < 0 or horizon_days != int(horizon_days):
        raise ValueError(
            f"the horizon must be zero or more whole days, not {horizon_days}"
        )


@dataclass(frozen=True)
class ColumnRoles:
    """Mapping from modelling roles to column names in a table of readings.

    ``row_id`` is unique and breaks ties between equal timestamps. ``identifiers`` and ``leaking`` are excluded from
    the features, as are the entity and the two utilisation columns that define the label.
    """

    row_id: str = "row_id"
    time: str = schema.REPORT_DATE
    entity: str = schema.NODE
    received: str = schema.RECEIVED_UTILIZATION
    transmitted: str = schema.TRANSMIT_UTILIZATION
    identifiers: Sequence[str] = ("ip_wan", "node_name", "interfaz", "direccion")
    leaking: Sequence[str] = schema.PERCENT_COLUMNS

    @property
    def never_features(self) -> set[str]:
        return {
            self.row_id,
            self.time,
            self.entity,
            self.received,
            self.transmitted,
            *self.identifiers,
            *self.leaking,
        }


DEFAULT_COLUMN_ROLES = ColumnRoles()


@dataclass(frozen=True)
class SourceConfig:
    """Input sources that a run loads into its ``warehouse`` before training.

    ``reports`` is a drop folder, or a ``.parquet`` landing table with the reports under its ``traffic`` folder. A new
    warehouse is bootstrapped from the Parquet tables ``earlier_lines`` and ``earlier_ledger``, if provided.
    """

    warehouse: str
    reports: str
    master: str
    critical: str
    recovered: str | None = None
    earlier_lines: str | None = None
    earlier_ledger: str | None = None


@dataclass(frozen=True)
class RiskConfig:
    """Shared configuration for training, profiling, auditing and rescoring.

    ``saturation_threshold`` uses the same unit as the utilisation columns, normally a fraction. ``embargo`` excludes
    training rows whose label window overlaps the test period. ``strict`` fails the run on data quality issues in
    the training set. ``model_dir`` and ``release_dir`` default to subfolders of ``output_dir``. ``extra_features``
    allows the reports' extra columns as features. ``only_model`` names a model to fit with default hyperparameters,
    skipping the hyperparameter search, when a run loads its ``sources`` and trains.
    """

    input_path: str | None = None
    output_dir: str | None = None
    model_dir: str | None = None
    release_dir: str | None = None
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES
    sources: SourceConfig | None = None

    saturation_threshold: float = SATURATION_THRESHOLD
    horizon_days: int = HORIZON_DAYS
    test_share: float = TEST_FRACTION
    embargo: bool = False
    min_category_rows: int = MIN_CATEGORY_ROWS
    extra_features: bool = True

    only_model: str | None = None
    split_strategy: str = "temporal"
    holdout_share: float = HOLDOUT_FRACTION
    folds: int = CV_FOLDS
    draws: int = 5
    grids: Mapping[str, Grid] = field(default_factory=lambda: dict(DEFAULT_GRIDS))
    seed: int = SEED
    parallel_fits: int = 12

    decision_threshold: float = DECISION_THRESHOLD
    false_alarm_cost: float = FALSE_POSITIVE_COST
    miss_cost: float = FALSE_NEGATIVE_COST
    recall_floor: float = MIN_RECALL
    precision_floor: float = MIN_PRECISION

    strict: bool = False
    diagnostics: bool = True

    def __post_init__(self) -> None:
        check_label_rule(self.saturation_threshold, self.horizon_days)
        check_decision_threshold(self.decision_threshold)
        if self.split_strategy not in ("temporal", "stratified"):
            raise ValueError(
                f"split_strategy must be 'temporal' or 'stratified', not {self.split_strategy!r}"
            )
        if not (0 < self.test_share < 1 and 0 < self.holdout_share < 1):
            raise ValueError("test_share and holdout_share must lie within (0, 1)")
        if self.folds < 2 or self.draws < 1:
            raise ValueError("tuning needs at least two folds and one draw")

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> RiskConfig:
        """Build a config from parsed YAML or JSON. Unknown keys raise, so typos cannot silently leave a default."""
        sources = (
            SourceConfig(**settings["sources"]) if settings.get("sources") else None
        )
        return cls(
            **{
                **settings,
                "roles": ColumnRoles(**settings.get("roles", {})),
                "sources": sources,
            }
        )

    def output(self, name: str) -> str:
        """Return the path of the named output under ``output_dir``."""
        if not self.output_dir:
            raise ValueError("the configuration names no output_dir")
        return f"{self.output_dir}/{name}"

    @property
    def models(self) -> str:
        return self.model_dir or self.output("models")

    @property
    def releases(self) -> str:
        return self.release_dir or self.output("releases")


DEFAULT_CONFIG = RiskConfig()
