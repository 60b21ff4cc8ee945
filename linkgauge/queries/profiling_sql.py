"""DuckDB reference SQL for the profiling queries that have exact results."""

from collections.abc import Sequence

from linkgauge.queries.tables_sql import (
    HISTORY_COLUMNS,
    HISTORY_MEASURES,
    HISTORY_NUMERIC_COLUMNS,
    HISTORY_TEXT_COLUMNS,
    LABELS_CTES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    is_missing,
    unpivot_columns,
)


def _column_profile_sql(from_clause: str, columns: Sequence[str]) -> str:
    def get_column_kind(name: str) -> str:
        if name in ("fecha_archivo", "reading_time"):
            return "timestamp"
        return "text" if name in HISTORY_TEXT_COLUMNS else "numeric"

    return " UNION ALL ".join(
        f"""
        SELECT '{name}' AS column_name, '{get_column_kind(name)}' AS kind, count(*) AS n_rows, count(*) - count(v) AS n_missing,
               if(n_rows > 0, 100 * n_missing / n_rows, 0) AS missing_pct, count(DISTINCT v) AS n_unique,
               n_unique + (n_missing > 0)::INT AS n_levels, min(row_id) FILTER (v IS NOT NULL) AS sample_row_id,
               coalesce(arg_min(v, row_id)::VARCHAR, '') AS sample_value, n_unique <= 1 AS is_constant,
               kind = 'text' AND n_unique > 100 AS is_high_cardinality
        FROM (SELECT row_id, if({is_missing(name)}, NULL, "{name}") AS v FROM {from_clause})"""
        for name in columns
    )


def _top_categories_ctes(unpivoted_sql: str, n_columns: int) -> str:
    return f"""
    counts AS (SELECT column_name, v AS category, count(*) AS n_rows, avg(label) AS rate FROM {unpivoted_sql} GROUP BY 1, 2),
    simplest AS (
        SELECT column_name, count(*)::INT AS n_levels FROM counts GROUP BY 1 HAVING n_levels BETWEEN 2 AND 40
        ORDER BY n_levels, column_name LIMIT {n_columns}),
    main_values AS (
        SELECT *, (row_number() OVER (
                   PARTITION BY column_name ORDER BY n_rows DESC, category NULLS LAST))::INT AS rank_no
        FROM counts JOIN simplest USING (column_name) QUALIFY rank_no <= 10)"""


_NUMERIC_SUMMARY_CTES = f"""
cells AS (SELECT * REPLACE (if(isfinite(v), v, NULL) AS v) FROM {unpivot_columns("link_history", HISTORY_NUMERIC_COLUMNS, "DOUBLE")}),
summary AS (
    SELECT column_name, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
           quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
    FROM cells GROUP BY 1),
varying AS (SELECT * FROM summary WHERE n_values >= 100 AND min_value < max_value)"""

_PASSTHROUGH_COLUMNS_SQL = (
    "fecha_archivo, overutilization_risk, overutilization_event_now"
)

_FEATURE_VALUES_CTES = f"""{LABELS_CTES},
cells AS (SELECT * FROM {unpivot_columns("features", NUMERIC_FEATURES, "DOUBLE", _PASSTHROUGH_COLUMNS_SQL)} WHERE isfinite(v))"""

_MISSING_FLAGS = [f"{is_missing(name)}::INT" for name in HISTORY_COLUMNS]

COLUMN_PROFILE = _column_profile_sql("link_history", HISTORY_COLUMNS)

PROFILE_REPORT = f"""
WITH {LABELS_CTES}
SELECT * EXCLUDE (n_levels, sample_row_id, sample_value)
FROM ({_column_profile_sql("features WHERE subset = 'test'", [*NUMERIC_FEATURES, *TEXT_FEATURES, "overutilization_risk"])})"""

DATASET_SUMMARY = f"""
WITH {LABELS_CTES}
SELECT count(*) AS n_rows, 36 AS n_columns, 11 AS n_numeric_columns, 23 AS n_text_columns,
       coalesce(sum({" + ".join(_MISSING_FLAGS)}), 0)::BIGINT AS missing_cells,
       missing_cells / nullif(36 * n_rows, 0) AS missing_fraction, avg(overutilization_risk) AS positive_rate,
       min(fecha_archivo) AS first_date, max(fecha_archivo) AS last_date,
       date_sub('day', first_date, last_date)::INT AS n_days
FROM labelled"""

_MISSING_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER {is_missing(name)} AS n_missing,
           count(*) FILTER ({f"isinf({name})" if name in HISTORY_MEASURES else "false"}) AS n_infinite,
           n_missing / count(*) AS missing_fraction
    FROM link_history""" for name in HISTORY_COLUMNS)

MISSING_AND_INFINITE_COUNTS = f"""
SELECT *, (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS rank_no
FROM ({_MISSING_COUNTS_SQL}) WHERE n_missing + n_infinite > 0"""

MISSING_MASK = f"""
SELECT row_id, concat({", ".join(_MISSING_FLAGS)}) AS mask, {" + ".join(_MISSING_FLAGS)} AS n_missing
FROM link_history"""

NUMERIC_SUMMARY = f"WITH {_NUMERIC_SUMMARY_CTES} SELECT * FROM summary"

OUTLIER_BOX_STATS = f"""
WITH {_NUMERIC_SUMMARY_CTES},
fenced AS (
    SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM cells JOIN summary USING (column_name) WHERE n_values >= 20 AND q3 > q1)
SELECT column_name, n_values, q1, median, q3, min(v) FILTER (inside) AS whisker_low,
       max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers,
       100 * n_outliers / n_values AS outlier_pct
FROM fenced GROUP BY 1, 2, 3, 4, 5"""

SPREAD_HISTOGRAMS = f"""
WITH {_NUMERIC_SUMMARY_CTES},
bins AS (
    SELECT column_name, min_value AS lo, max_value - min_value AS span, unnest(range(30))::INT AS bin_no
    FROM (FROM varying ORDER BY std DESC, column_name LIMIT 6))
SELECT column_name, bin_no, lo + bin_no * span / 30 AS bin_low, lo + (bin_no + 1) * span / 30 AS bin_high,
       (SELECT count(v) FROM cells c
        WHERE c.column_name = b.column_name AND least(floor(30 * (v - lo) / span), 29) = bin_no) AS n_values
FROM bins b"""

CORRELATION_MATRIX = f"""
WITH {_NUMERIC_SUMMARY_CTES},
chosen AS (SELECT cells.* FROM cells SEMI JOIN varying USING (column_name))
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS n_pairs,
       nullif(corr(a.v, b.v), 'nan') AS correlation
FROM chosen a JOIN chosen b ON a.row_id = b.row_id AND a.column_name < b.column_name GROUP BY 1, 2"""

TOP_CATEGORIES = f"""
WITH {_top_categories_ctes(unpivot_columns("link_history", HISTORY_TEXT_COLUMNS, "VARCHAR", "0 AS label"), 6)}
SELECT column_name, rank_no, category, n_rows, n_levels FROM main_values"""

FREQUENT_VALUES = f"""
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v NULLS LAST))::INT AS rank_no,
       v AS category, count(*) AS n_rows
FROM {unpivot_columns("link_history", HISTORY_TEXT_COLUMNS, "VARCHAR")} GROUP BY column_name, v QUALIFY rank_no <= 5"""

MONTHLY_VOLUME_AND_RISK = f"""
WITH {LABELS_CTES}
SELECT strftime(fecha_archivo, '%Y-%m') AS report_month, count(*) AS n_rows,
       sum(overutilization_risk)::BIGINT AS n_at_risk, n_at_risk / n_rows AS risk_rate
FROM features GROUP BY 1"""

FEATURE_DRIFT = f"""
WITH {_FEATURE_VALUES_CTES},
monthly AS (
    SELECT column_name, v, strftime(fecha_archivo, '%Y-%m') AS period,
           min(period) OVER () AS first_month, max(period) OVER () AS last_month
    FROM cells)
SELECT column_name, first_month, last_month, avg(v) FILTER (period = first_month) AS first_mean,
       avg(v) FILTER (period = last_month) AS last_mean, abs(last_mean - first_mean) / stddev_samp(v) AS drift_score
FROM monthly WHERE first_month < last_month GROUP BY 1, 2, 3
HAVING count(*) >= 30 AND min(v) < max(v) AND count(*) FILTER (period = first_month) >= 10
   AND count(*) FILTER (period = last_month) >= 10"""

TARGET_CORRELATIONS = f"""
WITH {_FEATURE_VALUES_CTES}
SELECT column_name, count(*) AS n_pairs, corr(v, overutilization_risk) AS correlation,
       (row_number() OVER (ORDER BY round(abs(correlation), 12) DESC, column_name))::INT AS rank_no
FROM cells GROUP BY 1 HAVING min(v) < max(v) AND count(DISTINCT overutilization_risk) = 2 QUALIFY rank_no <= 15"""

LEAKAGE_CANDIDATES = f"""
WITH {_FEATURE_VALUES_CTES},
screened AS (
    SELECT column_name, v, unnest([30, 0]) AS horizon_days,
           unnest([overutilization_risk, overutilization_event_now]) AS label
    FROM cells)
SELECT horizon_days, column_name, 'high_target_corr' AS reason, abs(corr(v, label)) AS abs_corr
FROM screened GROUP BY 1, 2 HAVING min(v) < max(v) AND min(label) < max(label) AND abs_corr >= 0.9
UNION ALL
SELECT unnest([30, 0]), column_name, 'name_pattern', NULL FROM (DESCRIBE link_history)
WHERE regexp_matches(lower(column_name), 'target|risk|util|porcentaje|received|transmit')"""

CATEGORY_TARGET_SHARES = f"""
WITH {LABELS_CTES}, {_top_categories_ctes(unpivot_columns("features", TEXT_FEATURES, "VARCHAR", "overutilization_risk AS label"), 4)}
SELECT column_name, rank_no, category, n_rows, 1 - rate AS share_safe, rate AS share_at_risk FROM main_values"""
