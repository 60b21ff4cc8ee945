"""Compute classifier metrics from a prediction table with ``actual`` and ``predicted_probability``.

Metrics are grouped by ``group_cols``, so one call can compare any number of models, folds or periods.
Only rows with a label of 0 or 1 and a score within [0, 1] are evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    inline,
    lit,
    nullifzero,
    row_number,
    struct,
    try_divide,
)

from linkgauge.config import (
    DECISION_THRESHOLD,
    DEFAULT_GRIDS,
    FALSE_POSITIVE_COST,
    FALSE_NEGATIVE_COST,
)
from linkgauge.functions.chance import apply_threshold, safe_divide, valid_probability
from linkgauge.functions.names import col
from linkgauge.functions.times import month_start, week_start
from linkgauge.operators.ordering import running_sums
from linkgauge.schema import ACTUAL, PREDICTED_PROBABILITY, SUBSET

MODEL = "model"
METRICS = ("precision", "recall", "f1", "average_precision")

# Distributed floating-point sums vary slightly with summation order. Rounding keeps that noise from breaking ties.
STABLE_DECIMALS = 12


def filter_valid_predictions(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with a valid label and score, as the group columns plus ``score`` and ``is_positive``."""
    score = F.col(PREDICTED_PROBABILITY)
    valid_df = predictions_df.filter(F.col(ACTUAL).isin(0, 1) & score.between(0.0, 1.0))
    return valid_df.select(
        *group_cols, score.alias("score"), (F.col(ACTUAL) == 1).alias("is_positive")
    )


def class_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives`` among valid predictions."""
    return [
        count_if("is_positive").alias("positives"),
        count_if(~F.col("is_positive")).alias("negatives"),
    ]


def counts_by_threshold(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return class counts per distinct score, the input to all exact ranking metrics.

    ``positives`` and ``negatives`` count rows at that score; ``tp`` and ``fp`` count rows at or above it.
    ``point_no`` ranks the scores in descending order. The last three also have a ``<name>_total`` column.
    """
    score_counts_df = (
        filter_valid_predictions(predictions_df, group_cols)
        .groupBy(*group_cols, "score")
        .agg(*class_count_aggregates())
    )
    sum_exprs = {"tp": F.col("positives"), "fp": F.col("negatives"), "point_no": lit(1)}
    return running_sums(score_counts_df, [-F.col("score")], sum_exprs, group_cols)


def classification_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1 expressions, each 0 when its denominator is zero."""
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumns(
        classification_metrics(F.col("tp"), F.col("fp"), F.col("fn"))
    )


def ranking_aggregates() -> list[Column]:
    """Return aggregate expressions over :func:`counts_by_threshold` for row counts, average precision and ROC AUC.

    Average precision is the step-wise sum of precision over recall, not MLlib's trapezoidal ``areaUnderPR``.
    """
    positives, negatives, tp, fp = map(F.col, ("positives", "negatives", "tp", "fp"))
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    average_precision = safe_divide(F.sum(positives * (tp / (tp + fp))), n_positive)
    roc_auc = try_divide(
        F.sum(negatives * (tp - positives / 2)), n_positive.cast("double") * n_negative
    )
    return [
        (n_positive + n_negative).alias("n_rows"),
        n_positive.alias("n_positive"),
        F.round(average_precision, STABLE_DECIMALS).alias("average_precision"),
        F.round(roc_auc, STABLE_DECIMALS).alias("roc_auc"),
    ]


def evaluate(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute row counts, precision, recall and F1 at the threshold, and exact average precision and ROC AUC."""
    predicted_label = apply_threshold(F.col("score"), threshold)
    totals_df = (
        counts_by_threshold(predictions_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            *ranking_aggregates(),
            F.sum(predicted_label * F.col("positives")).alias("hits"),
            F.sum(predicted_label * F.col("negatives")).alias("false_alarms"),
        )
    )
    threshold_metrics = classification_metrics(
        F.col("hits"), F.col("false_alarms"), F.col("n_positive") - F.col("hits")
    )
    return totals_df.withColumns(threshold_metrics).select(
        *group_cols, "n_rows", "n_positive", *METRICS, "roc_auc"
    )


def leaderboard(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Run :func:`evaluate` per model and add ``rank_no`` within each group by average precision, then F1, then name."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("average_precision"), desc("f1"), MODEL
    )
    return evaluate(predictions_df, [MODEL, *group_cols], threshold).withColumn(
        "rank_no", row_number().over(rank_window)
    )


def compare_on_holdout(
    predictions_df: DataFrame,
    threshold: float = DECISION_THRESHOLD,
    tiebreak_order: Sequence[str] = tuple(DEFAULT_GRIDS),
) -> DataFrame:
    """Compute each model's metrics on the ``fit`` and ``valid`` subsets and their F1 gap, and flag the best model.

    Models are ranked by validation average precision, then F1, recall, precision and smallest absolute gap.
    Remaining ties are broken by ``tiebreak_order`` and then by name. Other subsets are ignored.
    """
    subsets = ("fit", "valid")
    metrics_df = evaluate(
        predictions_df.filter(F.col(SUBSET).isin(*subsets)), [MODEL, SUBSET], threshold
    )
    pivoted_df = (
        metrics_df.groupBy(MODEL)
        .pivot(SUBSET, list(subsets))
        .agg(*(F.max(m).alias(m) for m in METRICS))
    )
    # An unpartitioned window is safe here because there is only one row per model.
    rank_window = Window.orderBy(
        *(
            desc(f"valid_{metric}")
            for metric in ("average_precision", "f1", "recall", "precision")
        ),
        F.round(F.abs("f1_gap"), STABLE_DECIMALS),
        nullifzero(
            array_position(lit(list(tiebreak_order)), F.col(MODEL))
        ).asc_nulls_last(),
        MODEL,
    )
    return (
        pivoted_df.dropna()
        .withColumn("f1_gap", F.col("fit_f1") - F.col("valid_f1"))
        .withColumn("is_winner", row_number().over(rank_window) == 1)
    )


def evaluate_by_period(
    predictions_df: DataFrame,
    time_col: str,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Run :func:`evaluate` per week and month, keyed by ``period_kind`` and ``period_start``. Skips null timestamps."""
    periods = create_map(
        lit("week"), week_start(col(time_col)), lit("month"), month_start(col(time_col))
    )
    dated_df = predictions_df.filter(col(time_col).isNotNull())
    dated_df = dated_df.select(
        "*", explode(periods).alias("period_kind", "period_start")
    )
    return evaluate(dated_df, [*group_cols, "period_kind", "period_start"], threshold)


def confusion_matrix(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Count ``tp``, ``tn``, ``fp`` and ``fn`` at the threshold."""
    predicted = apply_threshold(F.col("score"), threshold) == 1
    actual = F.col("is_positive")
    conditions = {
        "tp": predicted & actual,
        "tn": ~predicted & ~actual,
        "fp": predicted & ~actual,
        "fn": ~predicted & actual,
    }
    return (
        filter_valid_predictions(predictions_df, group_cols)
        .groupBy(*group_cols)
        .agg(*(count_if(c).alias(name) for name, c in conditions.items()))
    )


def total_cost(false_positive_cost: float, false_negative_cost: float) -> Column:
    return F.col("fp") * float(false_positive_cost) + F.col("fn") * float(
        false_negative_cost
    )


def compute_error_costs(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    false_positive_cost: float = FALSE_POSITIVE_COST,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> DataFrame:
    """Compute each model's :func:`confusion_matrix` and misclassification cost, with ``rank_no`` by ascending cost."""
    return (
        confusion_matrix(predictions_df, [MODEL, *group_cols], threshold)
        .withColumn("total_cost", total_cost(false_positive_cost, false_negative_cost))
        .withColumn(
            "cost_per_row", safe_divide(F.col("total_cost"), expr("tp + tn + fp + fn"))
        )
        .withColumn(
            "rank_no",
            row_number().over(
                Window.partitionBy(*group_cols).orderBy("total_cost", MODEL)
            ),
        )
    )


def class_report(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Build a classification report with five rows per group.

    The rows hold the metrics for each class, their macro and weighted averages, and accuracy (in the ``f1`` column).
    """
    tp, tn, fp, fn = map(F.col, ("tp", "tn", "fp", "fn"))
    n_negative = tn + fp
    n_positive = tp + fn
    n_rows = tp + tn + fp + fn
    negative_metrics = classification_metrics(tn, fn, fp)
    positive_metrics = classification_metrics(tp, fp, fn)
    null_metric = lit(None).cast("double")
    entries = {
        "0": (negative_metrics, n_negative),
        "1": (positive_metrics, n_positive),
        "macro": (
            {
                name: (negative_metrics[name] + positive_metrics[name]) / 2
                for name in negative_metrics
            },
            n_rows,
        ),
        "weighted": (
            {
                name: safe_divide(
                    negative_metrics[name] * n_negative
                    + positive_metrics[name] * n_positive,
                    n_rows,
                )
                for name in negative_metrics
            },
            n_rows,
        ),
        "accuracy": (
            {
                "precision": null_metric,
                "recall": null_metric,
                "f1": safe_divide(tp + tn, n_rows),
            },
            n_rows,
        ),
    }
    report_rows = [
        struct(
            lit(entry).alias("entry"),
            *(v.alias(name) for name, v in metrics.items()),
            support.alias("support"),
        )
        for entry, (metrics, support) in entries.items()
    ]
    return confusion_matrix(predictions_df, group_cols, threshold).select(
        *group_cols, inline(array(*report_rows))
    )


def score_aggregates(
    probability_col: str, threshold: float = DECISION_THRESHOLD
) -> list[Column]:
    """Return aggregate expressions for total, scored and predicted-positive rows, positive share and mean score.

    Labels are not required.
    """
    score = valid_probability(col(probability_col))
    n_positive = count_if(apply_threshold(score, threshold) == 1)
    return [
        count("*").alias("n_rows"),
        count(score).alias("n_scored"),
        n_positive.alias("n_positive"),
        try_divide(n_positive, count(score)).alias("positive_share"),
        avg(score).alias("mean_probability"),
    ]


def summarize_scores(
    scores_df: DataFrame,
    group_cols: Sequence[str] = (),
    probability_col: str = PREDICTED_PROBABILITY,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    return scores_df.groupBy(*group_cols).agg(
        *score_aggregates(probability_col, threshold)
    )
