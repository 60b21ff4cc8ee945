"""Category vocabulary and smoothed target encoding for text features.

Node names and site ids are features, so the vocabulary grows with the data and is stored as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    broadcast,
    coalesce,
    concat,
    count,
    exp,
    explode,
    lit,
    map_from_arrays,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from linkgauge.execution import materialize, estimate_row_bytes
from linkgauge.functions.missing import usable_text
from linkgauge.functions.names import col
from linkgauge.operators.joins import get_broadcast_limit, salted_join
from linkgauge.operators.statistics import COLUMN_NAME, unpivot_values, text_values

OTHER = "OTHER"

# Sigmoid smoothing: a category's rate and the prior have equal weight at the midpoint; the scale sets the steepness.
SMOOTHING_MIDPOINT_ROWS = 20
SMOOTHING_SCALE_ROWS = 10
# Each broadcast feature adds a join. Features beyond this limit share a shuffle join to keep the query plan shallow.
MAX_BROADCAST_FEATURES = 64
# Each join accounts for the full size of the table it probes, so features share a broadcast only up to this size.
SHARED_BROADCAST_BYTES = 1024**2


class Fallbacks(NamedTuple):
    """A feature's defaults for missing, rare and unseen values, and the estimated size of its vocabulary."""

    missing_category: str = OTHER
    missing_encoding: float = 0.0
    other_encoding: float = 0.0
    n_bytes: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Target encodings. ``table`` has ``column_name``, ``category``, ``n_rows``, ``positive_rate`` and ``encoding``."""

    table: DataFrame
    features: Mapping[str, Fallbacks]

    @classmethod
    def learn(
        cls, train: DataFrame, columns: Sequence[str], label: Column, min_rows: int
    ) -> Vocabulary:
        """Fit the vocabulary and its target encodings on the training data.

        Missing values are imputed with the mode (the smallest on a tie). Values in fewer than ``min_rows`` rows are
        then grouped into OTHER. The input is scanned once; all later steps use the counts per distinct value.
        """
        value, n_rows = F.col("value"), F.col("n_rows")
        sum_exprs = F.sum(n_rows).alias("n_rows"), F.sum("positives").alias("positives")
        counts_df = materialize(
            unpivot_values(train, text_values(columns), [label.alias("label")])
            .groupBy(COLUMN_NAME, value)
            .agg(count("*").alias("n_rows"), F.sum("label").alias("positives"))
            .withColumn("value", usable_text(value))
        )
        mode = coalesce(
            F.min(when(value.isNotNull(), struct(-n_rows, value))).value, lit(OTHER)
        )
        prior = F.sum("positives") / F.sum(n_rows)
        # Safe to broadcast: one row per feature, regardless of the input size.
        stats_df = broadcast(
            counts_df.groupBy(COLUMN_NAME).agg(mode.alias("mode"), prior.alias("prior"))
        )

        rate = F.col("positives") / n_rows
        weight = 1 / (
            1 + exp((SMOOTHING_MIDPOINT_ROWS - n_rows) / SMOOTHING_SCALE_ROWS)
        )
        vocab_df = materialize(
            counts_df.join(stats_df, COLUMN_NAME)
            .groupBy(*stats_df.columns, coalesce(value, "mode").alias("value"))
            .agg(*sum_exprs)
            .groupBy(
                *stats_df.columns,
                when(n_rows >= min_rows, value).otherwise(OTHER).alias("category"),
            )
            .agg(*sum_exprs)
            .withColumns(
                {
                    "positive_rate": rate,
                    "encoding": weight * rate + (1 - weight) * F.col("prior"),
                }
            )
        )
        fallbacks = _collect_fallbacks(vocab_df)
        table = vocab_df.select(
            COLUMN_NAME, "category", "n_rows", "positive_rate", "encoding"
        )
        return cls(table, {name: fallbacks.get(name, Fallbacks()) for name in columns})

    def encode(
        self, frame: DataFrame, spread_by: Sequence[str]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return ``frame`` with temporary lookup columns, and each feature's encoding as an expression over them."""
        joined_df, encodings = self._look_up(frame, spread_by)
        return joined_df, {
            name: coalesce(
                encodings[name],
                _when_missing(name, fallback.missing_encoding, fallback.other_encoding),
            )
            for name, fallback in self.features.items()
        }

    def collapse(self, frame: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Replace each feature's values with their vocabulary categories."""
        joined_df, encodings = self._look_up(frame, spread_by)
        categories = {
            name: when(
                encodings[name].isNull(),
                _when_missing(name, fallback.missing_category, OTHER),
            ).otherwise(text)
            for (name, fallback), text in zip(
                self.features.items(), text_values(self.features).values(), strict=True
            )
        }
        return joined_df.select(
            [categories.get(name, col(name)).alias(name) for name in frame.columns]
        )

    def _look_up(
        self, frame: DataFrame, spread_by: Sequence[str]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Join each feature's stored encoding, which is null for out-of-vocabulary values.

        The smallest vocabularies share one broadcast. Larger ones are broadcast separately, up to the size limit.
        """
        output_cols = {
            name: f"_encoding_{index}" for index, name in enumerate(self.features)
        }
        limit = get_broadcast_limit(frame.sparkSession)
        total_bytes = 0
        shared = {}
        dedicated = {}
        shuffled = {}
        for rank, name in enumerate(
            sorted(output_cols, key=lambda feature: self.features[feature].n_bytes)
        ):
            total_bytes += self.features[name].n_bytes
            if total_bytes > limit or rank >= MAX_BROADCAST_FEATURES:
                shuffled[name] = output_cols[name]
            else:
                (shared if total_bytes <= SHARED_BROADCAST_BYTES else dedicated)[
                    name
                ] = output_cols[name]
        if shuffled:
            frame = self._shuffled_look_up(frame, shuffled, spread_by)
        if shared:
            frame = self._broadcast_look_up(frame, shared)
        for name, output_col in dedicated.items():
            frame = self._broadcast_look_up(frame, {name: output_col})
        return frame, {
            name: F.col(output_col) for name, output_col in output_cols.items()
        }

    def _broadcast_look_up(
        self, frame: DataFrame, output_cols: Mapping[str, str]
    ) -> DataFrame:
        """Look up encodings with one broadcast join per feature.

        The join key includes the feature number, so all joins have the same build side and Spark broadcasts it once.

        A hash table with a single numeric key is sized to its rows, while one with a string key allocates whole memory
        pages. The key's hash is therefore the only equi-join condition, and a range predicate on the string keeps the
        match exact.
        """
        feature_no = array_position(lit(list(output_cols)), F.col(COLUMN_NAME))
        key = concat(feature_no, lit(":"), "category")
        lookup_df = self.table.filter(F.col(COLUMN_NAME).isin(*output_cols)).select(
            xxhash64(key), key, "encoding"
        )
        probe_keys = (
            concat(lit(f"{idx}:"), col(name).cast("string"))
            for idx, name in enumerate(output_cols, 1)
        )
        frame = frame.withColumns(
            dict(
                zip(
                    (f"{output}_wanted" for output in output_cols.values()),
                    probe_keys,
                    strict=True,
                )
            )
        )
        for output in output_cols.values():
            probe_key = F.col(f"{output}_wanted")
            build_key = F.col(f"{output}_key")
            condition = (
                xxhash64(probe_key) == F.col(f"{output}_hash")
            ) & build_key.between(probe_key, probe_key)
            frame = frame.join(
                broadcast(lookup_df.toDF(f"{output}_hash", f"{output}_key", output)),
                condition,
                "left",
            )
        return frame

    def _shuffled_look_up(
        self, frame: DataFrame, output_cols: Mapping[str, str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Encode each distinct combination of feature values and join it back, so wide rows are shuffled only once.

        The join key is the combination's SHA-256 digest, which is much shorter than the values.
        """
        values = array(*text_values(output_cols).values())
        combinations_df = frame.select(values.alias("values")).distinct()
        exploded_df = materialize(
            combinations_df.withColumn("_digest", _digest(F.col("values")))
        ).select(
            "_digest",
            explode(map_from_arrays(lit(list(output_cols)), "values")).alias(
                COLUMN_NAME, "category"
            ),
        )
        lookup_df = self.table.filter(F.col(COLUMN_NAME).isin(*output_cols)).select(
            COLUMN_NAME, "category", "encoding"
        )
        encodings = [
            F.max(when(F.col(COLUMN_NAME) == name, F.col("encoding"))).alias(output_col)
            for name, output_col in output_cols.items()
        ]
        encoded_df = (
            salted_join(exploded_df, lookup_df, [COLUMN_NAME, "category"], ["_digest"])
            .groupBy("_digest")
            .agg(*encodings)
        )
        return salted_join(
            frame.withColumn("_digest", _digest(values)),
            encoded_df,
            ["_digest"],
            spread_by,
        )


def _digest(values: Column) -> Column:
    return unhex(sha2(to_json(values), 256))


def _collect_fallbacks(vocab_df: DataFrame) -> dict[str, Fallbacks]:
    is_mode = F.col("category") == F.col("mode")
    encoding = F.col("encoding")
    other_encoding = coalesce(
        F.max(when(F.col("category") == OTHER, encoding)), F.max("prior")
    )
    summary_df = vocab_df.groupBy(COLUMN_NAME).agg(
        when(bool_or(is_mode), F.max("mode")).otherwise(OTHER),
        coalesce(F.max(when(is_mode, encoding)), other_encoding),
        other_encoding,
        F.sum(
            estimate_row_bytes(
                [vocab_df.schema["category"], vocab_df.schema["encoding"]]
            )
        ),
    )
    return {name: Fallbacks(*values) for name, *values in summary_df.collect()}


def _when_missing(
    name: str, missing_value: float | str, other_value: float | str
) -> Column:
    return when(
        usable_text(col(name).cast("string")).isNull(), missing_value
    ).otherwise(other_value)
