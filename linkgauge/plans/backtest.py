"""Backtest monthly retraining to show how the model would have performed in production.

Each month's model is trained only on readings whose label window closed before the start of that month.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from linkgauge.config import RiskConfig
from linkgauge.execution import run_concurrently, materialize, create_local_dataframe
from linkgauge.functions.names import col
from linkgauge.functions.times import day_interval, month_start, timestamp_ntz_literal
from linkgauge.ml.tuning import Candidate, Split, run_trials
from linkgauge.operators.columns import select_columns, union_by_name
from linkgauge.operators.labels import flag_censored
from linkgauge.operators.metrics import evaluate
from linkgauge.plans.features import FeatureTable, derive_features
from linkgauge.plans.training import build_preparation, build_risk_model
from linkgauge.schema import (
    ACTUAL,
    LABEL,
    PREDICTED_PROBABILITY,
    PREDICTED_RISK,
    RISK_PREDICTION,
    RISK_PROBABILITY,
)
from linkgauge.sources.exports import write_reports

log = logging.getLogger(__name__)

BACKTEST_FOLDER = "backtest"
MONTH = "month_start"
SKIPPED_SCHEMA = f"{MONTH} date, n_train bigint, n_train_positive bigint"


def backtest(
    readings: DataFrame, config: RiskConfig, model: str = "logistic_regression"
) -> DataFrame:
    """Score each clean reading with its month's model, skipping months whose training rows lack either class.

    Writes the ``monthly_metrics`` and ``skipped_months`` reports to ``backtest``.
    """
    spark, roles = readings.sparkSession, config.roles
    features = derive_features(readings, config)
    time_col = col(roles.time)
    required_columns = [
        roles.row_id,
        roles.time,
        roles.received,
        roles.transmitted,
        LABEL,
        *features.names,
    ]
    rows = flag_censored(
        materialize(select_columns(features.rows, required_columns)),
        config.horizon_days,
        roles,
    )
    rows = rows.withColumn(MONTH, month_start(time_col))

    # A row is training data for every month after its label window closes, so one aggregation gives all class counts.
    group_counts = (
        rows.groupBy(
            MONTH,
            month_start(time_col + day_interval(config.horizon_days)).alias("closes"),
            LABEL,
        )
        .count()
        .collect()
    )
    class_counts = {
        month: [
            sum(
                group["count"]
                for group in group_counts
                if group.closes < month and group[LABEL] == label
            )
            for label in (0, 1)
        ]
        for month in sorted({group[MONTH] for group in group_counts})
    }
    skipped = [
        (month, sum(counts), counts[1])
        for month, counts in class_counts.items()
        if not all(counts)
    ]
    if skipped:
        log.info(
            "skipped for lack of training rows of both labels: %s",
            ", ".join(str(row[0]) for row in skipped),
        )

    tasks = [
        partial(_score_month, rows, features, config, model, month, sum(counts))
        for month, counts in class_counts.items()
        if all(counts)
    ]
    empty_scores = rows.limit(0).withColumns(
        {RISK_PROBABILITY: lit(0.0), RISK_PREDICTION: lit(0)}
    )
    predictions = union_by_name(
        [
            _as_predictions(empty_scores, roles.row_id, 0),
            *run_concurrently(spark, tasks, config.parallel_fits),
        ]
    )
    metrics = evaluate(predictions, [MONTH], config.decision_threshold)
    censored_counts = predictions.groupBy(MONTH).agg(
        count_if("is_censored").alias("n_censored")
    )
    reports = {
        "monthly_metrics": lambda: metrics.join(censored_counts, MONTH).orderBy(MONTH),
        "skipped_months": lambda: create_local_dataframe(
            spark, skipped, SKIPPED_SCHEMA
        ).coalesce(1),
    }
    write_reports(spark, config.output(BACKTEST_FOLDER), reports)
    return predictions


def _score_month(
    rows: DataFrame,
    features: FeatureTable,
    config: RiskConfig,
    model: str,
    month: date,
    n_train: int,
) -> DataFrame:
    is_label_final = col(config.roles.time) < timestamp_ntz_literal(
        month - timedelta(days=config.horizon_days)
    )
    split = Split(rows.filter(is_label_final), lit(True))
    [trial] = run_trials(
        [split], build_preparation(features, config), [Candidate(model, 1, {})], config
    )
    scored = build_risk_model(trial, model, config).score(
        rows.filter(F.col(MONTH) == month), config.decision_threshold
    )
    return materialize(_as_predictions(scored, config.roles.row_id, n_train))


def _as_predictions(scored: DataFrame, row_id: str, n_train: int) -> DataFrame:
    return scored.select(
        col(row_id),
        MONTH,
        lit(n_train).cast("long").alias("n_train"),
        F.col(LABEL).alias(ACTUAL),
        "is_censored",
        F.col(RISK_PROBABILITY).alias(PREDICTED_PROBABILITY),
        F.col(RISK_PREDICTION).alias(PREDICTED_RISK),
    )
