"""Detect saturation episodes and measure the lead time of each model's alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, date_part, explode, lit, when

from linkgauge.config import (
    DECISION_THRESHOLD,
    DEFAULT_COLUMN_ROLES,
    HORIZON_DAYS,
    SATURATION_THRESHOLD,
    ColumnRoles,
)
from linkgauge.functions.chance import apply_threshold, valid_probability
from linkgauge.functions.names import col
from linkgauge.functions.times import day_interval
from linkgauge.operators.joins import lookup_join
from linkgauge.operators.labels import peak_utilization, time_bucket
from linkgauge.operators.metrics import MODEL
from linkgauge.operators.ordering import running_sums
from linkgauge.schema import PREDICTED_PROBABILITY


def find_episodes(
    readings: DataFrame,
    threshold: float = SATURATION_THRESHOLD,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Return one row per node and consecutive run of dates on which any of its readings reaches the threshold.

    Only an unsaturated date ends an episode, and it becomes ``recovered_at``. Readings with a null node or date are
    ignored. Readings are aggregated to one row per node and date before sorting.
    """
    time = col(roles.time)
    peak = peak_utilization(roles)
    daily_df = (
        readings.filter(col(roles.entity).isNotNull() & time.isNotNull())
        .groupBy(col(roles.entity), time)
        .agg(count_if(peak >= threshold).alias("n_events"), F.max(peak).alias("peak"))
    )
    is_saturated = F.col("n_events") > 0
    unsaturated_flag = (~is_saturated).cast("long")
    # Gaps and islands: an episode's dates and its recovery date share the same count of earlier unsaturated dates.
    cumulative_df = running_sums(
        daily_df, [roles.time], {"n_calm": unsaturated_flag}, [roles.entity]
    )
    episodes = cumulative_df.groupBy(
        col(roles.entity), (F.col("n_calm") - unsaturated_flag).alias("n_calm_before")
    ).agg(
        F.min(time).alias("started_at"),
        F.max(when(is_saturated, time)).alias("last_saturated_at"),
        F.max(when(~is_saturated, time)).alias("recovered_at"),
        count_if(is_saturated).alias("n_dates"),
        F.sum("n_events").alias("n_events"),
        F.max("peak").alias("peak_utilization"),
    )
    return episodes.filter(F.col("n_dates") > 0).drop("n_calm_before")


def compute_lead_times(
    dated_scores: DataFrame,
    episodes: DataFrame,
    threshold: float = DECISION_THRESHOLD,
    horizon_days: int = HORIZON_DAYS,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Per model and episode, count the node's scores and alerts in the preceding horizon and find the first alert.

    Scores are pre-aggregated by date and joined only to episodes that start in the same time bucket or the next one.
    """
    entity = col(roles.entity)
    time = col(roles.time)
    start = F.col("started_at")
    alert = apply_threshold(valid_probability(F.col(PREDICTED_PROBABILITY)), threshold)
    daily_df = (
        dated_scores.filter(alert.isNotNull() & entity.isNotNull())
        .groupBy(MODEL, entity, time, time_bucket(time, horizon_days).alias("block"))
        .agg(count("*").alias("n_scores"), F.sum(alert).alias("n_alerts"))
    )
    bucket = time_bucket(start, horizon_days)
    starts_df = episodes.select(
        entity, start, explode(array(bucket - 1, bucket)).alias("block")
    )
    first_alert = F.min(when(F.col("n_alerts") > 0, time))
    return (
        lookup_join(daily_df, starts_df, [roles.entity, "block"], [MODEL, roles.time])
        .filter((time < start) & (start <= time + day_interval(horizon_days)))
        .groupBy(MODEL, entity, start)
        .agg(
            F.sum("n_scores").alias("n_scores"),
            F.sum("n_alerts").alias("n_alerts"),
            first_alert.alias("first_alert_at"),
        )
        .withColumn("lead_days", date_part(lit("DAY"), start - F.col("first_alert_at")))
    )
