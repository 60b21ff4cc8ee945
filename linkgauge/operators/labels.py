"""Label each reading by whether its node saturates within the next H days.

Time is split into H-day buckets, so the window ``(t, t + H]`` covers the rest of t's bucket and the start of
the next. It contains an event if and only if the current bucket's last event is after t, or the next bucket's
first event is at most H days away. Two timestamps per node and bucket are therefore enough to label every
reading. They support partial aggregation, which avoids sorting and never sends all of a node's rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from linkgauge.config import (
    DEFAULT_COLUMN_ROLES,
    HORIZON_DAYS,
    SATURATION_THRESHOLD,
    ColumnRoles,
    check_label_rule,
)
from linkgauge.execution import run_concurrently, materialize
from linkgauge.functions.missing import nan_to_null
from linkgauge.functions.names import col
from linkgauge.functions.times import day_interval, timestamp_ntz_literal
from linkgauge.operators.columns import require_columns, union_by_name
from linkgauge.operators.joins import lookup_join, semi_join
from linkgauge.schema import EVENT, LABEL

_TIME_BUCKET = "_block"


def peak_utilization(roles: ColumnRoles = DEFAULT_COLUMN_ROLES) -> Column:
    """Return the greater of the received and transmitted utilization, ignoring null and NaN values."""
    return greatest(
        nan_to_null(col(roles.received)), nan_to_null(col(roles.transmitted))
    )


def flag_events(
    readings_df: DataFrame,
    threshold: float = SATURATION_THRESHOLD,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Add ``overutilization_event_now``: 1 if either direction reaches the threshold, else 0."""
    require_columns(readings=(readings_df, [roles.received, roles.transmitted]))
    return readings_df.withColumn(
        EVENT, when(peak_utilization(roles) >= threshold, 1).otherwise(0)
    )


def label_readings(
    readings_df: DataFrame,
    threshold: float = SATURATION_THRESHOLD,
    horizon_days: int = HORIZON_DAYS,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Add the event flag and ``overutilization_risk``, as defined by :func:`flag_events` and :func:`flag_risk`."""
    check_label_rule(threshold, horizon_days)
    required_cols = [roles.received, roles.transmitted] + (
        [roles.entity, roles.time] if horizon_days else []
    )
    require_columns(readings=(readings_df, required_cols))
    return flag_risk(
        flag_events(readings_df, threshold, roles),
        F.col(EVENT) == 1,
        horizon_days,
        roles,
    )


def flag_risk(
    df: DataFrame,
    is_event: Column,
    horizon_days: int = HORIZON_DAYS,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Add ``overutilization_risk``: 1 if the entity has an event in the window ``(t, t + horizon_days]``.

    Null entities form one group. A row with a null timestamp has risk 0 and does not count as an event for other
    rows. With a horizon of 0, the risk equals the row's own event flag.
    """
    return _flag_risks(df, {LABEL: is_event}, horizon_days, roles)


def _flag_risks(
    df: DataFrame,
    event_conditions: dict[str, Column],
    horizon_days: int,
    roles: ColumnRoles,
) -> DataFrame:
    if horizon_days == 0:
        return df.withColumns(
            {
                name: when(is_event, 1).otherwise(0)
                for name, is_event in event_conditions.items()
            }
        )
    time = col(roles.time)
    bucket = time_bucket(col(roles.time), horizon_days)
    is_current_bucket = F.col(_TIME_BUCKET) == bucket
    event_time_aggs = [
        agg_expr
        for name, is_event in event_conditions.items()
        for agg_expr in (
            F.max(when(is_event & is_current_bucket, time)).alias(f"_last_{name}"),
            F.min(when(is_event & ~is_current_bucket, time)).alias(f"_next_{name}"),
        )
    ]
    event_times_df = (
        df.filter(
            time.isNotNull() & array_contains(array(*event_conditions.values()), True)
        )
        .withColumn(_TIME_BUCKET, explode(array(bucket, bucket - 1)))
        .groupBy(col(roles.entity), _TIME_BUCKET)
        .agg(*event_time_aggs)
    )
    joined_df = lookup_join(
        df.withColumn(_TIME_BUCKET, bucket),
        event_times_df,
        [roles.entity, _TIME_BUCKET],
        _spread_by(df, roles),
    )
    window_end = time + day_interval(horizon_days)
    risk_conditions = {
        name: (col(f"_last_{name}") > time) | (col(f"_next_{name}") <= window_end)
        for name in event_conditions
    }
    flagged_df = joined_df.withColumns(
        {
            name: when(is_at_risk, 1).otherwise(0)
            for name, is_at_risk in risk_conditions.items()
        }
    )
    return flagged_df.drop(*event_times_df.columns[1:])


def filter_to_neighbouring_buckets(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    horizon_days: int,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Return the existing rows that can affect an incoming row's label or be relabelled because of it.

    These are the rows of the same entity in the same or an adjacent time bucket.
    """
    bucket = time_bucket(col(roles.time), max(horizon_days, 1))
    affected_buckets_df = incoming_df.select(
        col(roles.entity),
        explode(array(bucket - 1, bucket, bucket + 1)).alias(_TIME_BUCKET),
    )
    return semi_join(
        existing_df.withColumn(_TIME_BUCKET, bucket),
        affected_buckets_df,
        _spread_by(existing_df, roles),
    ).drop(_TIME_BUCKET)


def flag_censored(
    labelled_df: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Add ``is_censored``: true if the label is 0 but its window extends past the latest timestamp in the data."""
    time = col(roles.time)
    max_time = labelled_df.agg(F.max(time)).first()[0]
    is_window_incomplete = (
        time + day_interval(horizon_days) > timestamp_ntz_literal(max_time)
        if max_time
        else lit(False)
    )
    return labelled_df.withColumn(
        "is_censored", coalesce(is_window_incomplete & (F.col(LABEL) == 0), lit(False))
    )


def sensitivity(
    readings_df: DataFrame,
    thresholds_pct: Sequence[int] = (70, 80, 90),
    horizons_days: Sequence[int] = (0, 7, 14, 30),
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Count events and positive labels for every threshold and horizon in a single scan of the readings."""
    for percent in thresholds_pct:
        for horizon in horizons_days:
            check_label_rule(percent / 100, horizon)
    event_counts = {percent: F.col(f"events_{percent}") for percent in thresholds_pct}
    counts_df = materialize(
        readings_df.groupBy(col(roles.entity), col(roles.time)).agg(
            count("*").alias("n"),
            *(
                count_if(peak_utilization(roles) >= percent / 100).alias(
                    f"events_{percent}"
                )
                for percent in event_counts
            ),
        )
    )

    def summarize_horizon(horizon: int) -> DataFrame:
        flagged_df = _flag_risks(
            counts_df,
            {f"risk_{percent}": n > 0 for percent, n in event_counts.items()},
            horizon,
            roles,
        )
        threshold_stats = [
            struct(
                lit(percent).alias("threshold_pct"),
                lit(horizon).alias("horizon_days"),
                F.sum("n").alias("n_rows"),
                F.sum(n_events).alias("n_events"),
                F.sum(
                    F.col("n") * F.col(f"risk_{percent}") if horizon else n_events
                ).alias("n_positive"),
            )
            for percent, n_events in event_counts.items()
        ]
        return (
            flagged_df.agg(array(*threshold_stats).alias("outcomes"))
            .select(inline("outcomes"))
            .fillna(0)
        )

    summary_dfs = run_concurrently(
        readings_df.sparkSession,
        [partial(summarize_horizon, horizon) for horizon in horizons_days],
    )
    return union_by_name(summary_dfs).withColumn(
        "positive_rate", try_divide("n_positive", "n_rows")
    )


def time_bucket(time: Column, horizon_days: int) -> Column:
    """Return the index of the ``horizon_days``-day bucket that contains the timestamp."""
    return floor(unix_date(time.cast("date")) / horizon_days)


def _spread_by(df: DataFrame, roles: ColumnRoles) -> list[str]:
    candidates = (
        (roles.row_id,)
        if roles.row_id in df.columns
        else (roles.time, roles.received, roles.transmitted)
    )
    return [name for name in candidates if name in df.columns]
