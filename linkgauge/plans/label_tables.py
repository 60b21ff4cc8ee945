"""Incrementally maintained label tables that handle late-arriving readings.

A new reading can only add events, so a stored label can only change from 0 to 1, and only within one horizon
of that reading on the same node. A merge relabels the rows in that range and rewrites only the monthly
partitions that changed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    date_add,
    date_sub,
    greatest,
    lit,
    when,
)

from linkgauge.config import (
    DEFAULT_CONFIG,
    DEFAULT_COLUMN_ROLES,
    RiskConfig,
    ColumnRoles,
)
from linkgauge.execution import materialize
from linkgauge.functions.names import col
from linkgauge.operators.columns import select_columns
from linkgauge.operators.labels import (
    flag_events,
    flag_risk,
    label_readings,
    filter_to_neighbouring_buckets,
)
from linkgauge.operators.ordering import running_maxima
from linkgauge.schema import EVENT, LABEL
from linkgauge.sources.tables import BatchTable


def flag_late(
    readings: DataFrame, roles: ColumnRoles = DEFAULT_COLUMN_ROLES
) -> DataFrame:
    """Add ``is_late``, true if a reading with a lower row id has a later timestamp. Null timestamps are never late."""
    time_col = col(roles.time)
    with_max_time = running_maxima(readings, [roles.row_id], {"_newest": time_col})
    return with_max_time.select(
        *map(col, readings.columns),
        coalesce(F.col("_newest") > time_col, lit(False)).alias("is_late"),
    )


class ReadingLabels:
    """A label table with one row per reading."""

    def __init__(
        self, spark: SparkSession, path: str, config: RiskConfig = DEFAULT_CONFIG
    ):
        self._config = config
        self._columns = [
            config.roles.row_id,
            config.roles.entity,
            config.roles.time,
            EVENT,
        ]
        self.table = BatchTable(
            spark, path, key=[config.roles.row_id], time=config.roles.time
        )

    def rebuild(self, readings: DataFrame) -> None:
        config = self._config
        labelled = label_readings(
            readings, config.saturation_threshold, config.horizon_days, config.roles
        )
        self.table.replace(select_columns(labelled, [*self._columns, LABEL]))

    def merge(self, readings: DataFrame) -> DataFrame:
        """Insert new readings and update the existing labels that they affect.

        Returns the row id, ``change_kind`` (inserted or updated), ``old_risk`` and ``new_risk`` of each change.
        """
        config = self._config
        row_id = self._config.roles.row_id
        incoming = materialize(
            select_columns(
                flag_events(readings, config.saturation_threshold, config.roles),
                self._columns,
            )
        )
        affected = _read_affected_rows(self.table, incoming, config)
        new_rows = incoming.join(affected, row_id, "left_anti")
        merged = affected.withColumnRenamed(LABEL, "old_risk").unionByName(
            new_rows, allowMissingColumns=True
        )
        relabelled = _relabel(merged, F.col(EVENT) == 1, config)
        changes = materialize(
            relabelled.filter(~F.col(LABEL).eqNullSafe(F.col("old_risk")))
        )
        if not changes.isEmpty():
            self.table.upsert(changes.drop("old_risk"))
        change_kind = when(F.col("old_risk").isNull(), "inserted").otherwise("updated")
        return changes.select(
            col(row_id),
            change_kind.alias("change_kind"),
            "old_risk",
            F.col(LABEL).alias("new_risk"),
        )


class NodeLabels:
    """A label table with one row per node and report date, holding ``n_readings``, ``n_events`` and the label."""

    def __init__(
        self, spark: SparkSession, path: str, config: RiskConfig = DEFAULT_CONFIG
    ):
        self._config = config
        self._key = [config.roles.entity, config.roles.time]
        self.table = BatchTable(spark, path, key=self._key, time=config.roles.time)

    def merge(self, readings: DataFrame, token: str) -> None:
        """Merge a batch into the counts, idempotently per ``token``. Readings with a null node or date are ignored."""
        if self.table.is_replay(token):
            return
        config = self._config
        key = [col(name) for name in self._key]
        incoming = materialize(
            flag_events(
                readings.dropna(subset=self._key),
                config.saturation_threshold,
                config.roles,
            )
            .groupBy(*key)
            .agg(count("*").alias("n_readings"), F.sum(EVENT).alias("n_events"))
        )
        merged = incoming.withColumns({LABEL: lit(0), "arrived": lit(True)})
        if self.table.exists():
            affected = _read_affected_rows(self.table, incoming, config)
            merged = merged.unionByName(affected.withColumn("arrived", lit(False)))
        totals = merged.groupBy(*key).agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_events").alias("n_events"),
            F.max(LABEL).alias("old_risk"),
            bool_or("arrived").alias("arrived"),
        )
        relabelled = _relabel(totals, F.col("n_events") > 0, config)
        changed = relabelled.filter(
            F.col("arrived") | (F.col(LABEL) != F.col("old_risk"))
        )
        self.table.upsert(changed.drop("old_risk", "arrived"), token=token)


def _read_affected_rows(
    table: BatchTable, incoming: DataFrame, config: RiskConfig
) -> DataFrame:
    """Read the stored rows that the incoming rows may affect, pruning to monthly partitions within one horizon."""
    day = col(config.roles.time).cast("date")
    horizon = config.horizon_days
    start_date, end_date = incoming.agg(
        date_sub(F.min(day), horizon), date_add(F.max(day), horizon)
    ).first()
    stored = table.read(months=(start_date or date.max, end_date or date.min))
    return filter_to_neighbouring_buckets(stored, incoming, horizon, config.roles)


def _relabel(df: DataFrame, is_event: Column, config: RiskConfig) -> DataFrame:
    """Recompute the labels. An existing positive label is kept because its event may be outside ``df``."""
    relabelled = flag_risk(materialize(df), is_event, config.horizon_days, config.roles)
    return relabelled.withColumn(LABEL, greatest(LABEL, "old_risk"))
