"""DuckDB reference SQL for the feature preprocessing queries."""

from collections.abc import Sequence

from linkgauge.queries.tables_sql import (
    HISTORY_NUMERIC_COLUMNS,
    HISTORY_TEXT_COLUMNS,
    LABELS_CTES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    TIMELINE_CTE,
    map_columns,
    unpivot_columns,
    usable,
)


def _pivot_columns_sql(columns: Sequence[str]) -> str:
    return map_columns(columns, lambda name: f"max(v) FILTER (column_name = '{name}')")


def _standardize_ctes(table: str, columns: Sequence[str]) -> str:
    return f"""
    numbers AS (
        SELECT * REPLACE (if(isfinite(v), v, NULL) AS v) FROM {unpivot_columns(table, columns, "DOUBLE", "row_id, subset")}),
    medians AS (SELECT column_name, median(v) AS median FROM numbers WHERE subset = 'train' GROUP BY 1),
    filled AS (
        SELECT row_id, subset, column_name, coalesce(v, median) AS v FROM numbers JOIN medians USING (column_name)),
    scales AS (
        SELECT column_name, avg(v) AS mean, if(min(v) = max(v), 1, stddev_pop(v)) AS deviation
        FROM filled WHERE subset = 'train' GROUP BY 1),
    scaled AS (
        SELECT row_id, subset, column_name, coalesce((v - mean) / deviation, 0) AS v
        FROM filled JOIN scales USING (column_name))"""


def _collapse_categories_ctes(table: str, columns: Sequence[str]) -> str:
    return f"""
    words AS (SELECT * REPLACE ({usable("v")} AS v) FROM {unpivot_columns(table, columns, "VARCHAR", "row_id, subset")}),
    modes AS (
        SELECT column_name, v AS commonest FROM words WHERE subset = 'train' AND v IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, v) = 1),
    imputed AS (
        SELECT row_id, subset, column_name, coalesce(v, commonest, 'OTHER') AS word
        FROM words LEFT JOIN modes USING (column_name)),
    collapsed AS (
        SELECT row_id, subset, column_name,
               if(count(*) FILTER (subset = 'train') OVER (PARTITION BY column_name, word) >= 20, word, 'OTHER') AS v
        FROM imputed)"""


_TARGET_ENCODING_CTES = f"""{LABELS_CTES}, {_collapse_categories_ctes("features", TEXT_FEATURES)},
overall AS (SELECT avg(overutilization_risk) AS rate FROM features WHERE subset = 'train'),
encodings AS (
    SELECT column_name, v AS category, count(*) AS n_rows, avg(overutilization_risk) AS positive_rate,
           (FROM overall) + (positive_rate - (FROM overall)) / (1 + exp(-(n_rows - 20) / 10)) AS encoding
    FROM collapsed JOIN features USING (row_id, subset) WHERE subset = 'train' GROUP BY 1, 2)"""

IMPUTE_AND_STANDARDIZE = f"""
WITH {TIMELINE_CTE}, {_standardize_ctes("timeline", HISTORY_NUMERIC_COLUMNS)}
SELECT row_id, subset, {_pivot_columns_sql(HISTORY_NUMERIC_COLUMNS)} FROM scaled GROUP BY 1, 2"""

IMPUTE_AND_COLLAPSE_CATEGORIES = f"""
WITH {TIMELINE_CTE}, {_collapse_categories_ctes("timeline", HISTORY_TEXT_COLUMNS)}
SELECT row_id, subset, {_pivot_columns_sql(HISTORY_TEXT_COLUMNS)} FROM collapsed GROUP BY 1, 2"""

TARGET_ENCODE = f"WITH {_TARGET_ENCODING_CTES} SELECT * FROM encodings"

PREPROCESS_FEATURES = f"""
WITH {_TARGET_ENCODING_CTES}, {_standardize_ctes("features", NUMERIC_FEATURES)},
prepared AS (
    SELECT * FROM scaled
    UNION ALL
    SELECT row_id, subset, c.column_name, coalesce(encoding, (FROM overall))
    FROM collapsed c LEFT JOIN encodings e ON e.column_name = c.column_name AND e.category = c.v)
SELECT row_id, subset, overutilization_risk, {_pivot_columns_sql(NUMERIC_FEATURES + TEXT_FEATURES)}
FROM prepared JOIN (SELECT row_id, overutilization_risk FROM features) USING (row_id) GROUP BY 1, 2, 3"""
