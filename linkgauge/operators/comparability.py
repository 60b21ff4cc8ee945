"""Validate that predictions are comparable across models before ranking them on a leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_distinct, count_if, lit, when

from linkgauge.execution import run_concurrently, measure
from linkgauge.functions.names import col
from linkgauge.operators.columns import require_columns
from linkgauge.operators.joins import lookup_join
from linkgauge.operators.metrics import MODEL
from linkgauge.operators.quality import run_checks
from linkgauge.schema import ACTUAL, PREDICTED_PROBABILITY, PREDICTED_RISK, SUBSET


def check_comparability(
    predictions: DataFrame, readings: DataFrame, key: str = "row_id"
) -> DataFrame:
    """Return one result per ``model`` and check, with the model's ``n_rows``. For each check, ``n_bad`` counts:

    - ``key_unique``: duplicate predictions for a reading;
    - ``key_known``: rows whose key is null or not in ``readings``;
    - ``readings_complete``: keys scored only by other models;
    - ``outcomes_agree`` and ``subsets_agree``: rows whose key was logged with conflicting outcomes or subsets;
    - ``one_threshold``: non-alert rows whose probability is at least the model's lowest alert probability.

    Null outcomes and subsets do not count as conflicts, and the threshold check ignores probabilities outside [0, 1].
    """
    columns = [MODEL, SUBSET, ACTUAL, PREDICTED_PROBABILITY, PREDICTED_RISK]
    require_columns(
        predictions=(predictions, [key, *columns]), readings=(readings, [key])
    )
    scores_df = predictions.select(col(key).alias("key"), *columns)
    probability = when(
        F.col(PREDICTED_PROBABILITY).between(0.0, 1.0), F.col(PREDICTED_PROBABILITY)
    )

    known_keys_df = readings.select(col(key).alias("key"), lit(True).alias("is_known"))
    scored_keys_df = scores_df.select(
        "key", lit(False).alias("is_known"), SUBSET, ACTUAL
    )
    by_key = (
        scored_keys_df.unionByName(known_keys_df, allowMissingColumns=True)
        .dropna(subset="key")
        .groupBy("key")
    )
    key_flags_df = by_key.agg(
        bool_or("is_known").alias("is_known"),
        bool_or(~F.col("is_known")).alias("is_scored"),
        (F.min(ACTUAL) != F.max(ACTUAL)).alias("outcomes_differ"),
        (F.min(SUBSET) != F.max(SUBSET)).alias("subsets_differ"),
    )
    alerts_df = (
        scores_df.filter(F.col(PREDICTED_RISK) == 1)
        .groupBy(MODEL)
        .agg(F.min(probability).alias("lowest_alert"))
    )
    key_lookup, alert_lookup = run_concurrently(
        scores_df.sparkSession,
        [lambda: measure(key_flags_df.filter("is_scored")), lambda: measure(alerts_df)],
    )

    joined_df = lookup_join(
        lookup_join(scores_df, key_lookup, ["key"], columns),
        alert_lookup,
        [MODEL],
        ["key"],
    )
    checks = {
        "key_unique": count("key") - count_distinct("key"),
        "key_known": count("*") - count_if("is_known"),
        "readings_complete": key_lookup.frame.count() - count_distinct("key"),
        "outcomes_agree": count_if("outcomes_differ"),
        "subsets_agree": count_if("subsets_differ"),
        "one_threshold": count_if(
            (F.col(PREDICTED_RISK) == 0) & (probability >= F.col("lowest_alert"))
        ),
    }
    return run_checks(joined_df, checks, [MODEL])
