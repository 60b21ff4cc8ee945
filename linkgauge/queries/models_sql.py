"""DuckDB reference SQL for the NaN audit, the only model query whose result does not require a fitted model."""

from collections.abc import Iterable, Sequence

from linkgauge.queries.tables_sql import (
    HISTORY_COLUMNS,
    HISTORY_NUMERIC_COLUMNS,
    LABELS_CTES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    is_missing,
)


def _count_cells_sql(conditions: Iterable[str]) -> str:
    return " + ".join(f"count(*) FILTER ({condition})" for condition in conditions)


def _stage_audit_sql(
    stage: str,
    source: str,
    numeric_cols: Sequence[str],
    other_cols: Sequence[str],
    pass_condition: str,
) -> str:
    return f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, {len(numeric_cols) + len(other_cols)} AS n_columns,
           {_count_cells_sql(map(is_missing, numeric_cols))} AS missing_numbers, {_count_cells_sql(map(is_missing, other_cols))} AS missing_other,
           {_count_cells_sql(f"isinf({name})" for name in numeric_cols)} AS infinite_cells, {pass_condition} AS passed
    FROM {source}"""


_NON_NUMERIC_COLUMNS = [
    name for name in HISTORY_COLUMNS if name not in HISTORY_NUMERIC_COLUMNS
]

NAN_AUDIT = f"""
WITH {LABELS_CTES}
{_stage_audit_sql("loaded", "link_history", HISTORY_NUMERIC_COLUMNS, _NON_NUMERIC_COLUMNS, "true")}
UNION ALL {_stage_audit_sql("dated", "link_history WHERE fecha_archivo IS NOT NULL", HISTORY_NUMERIC_COLUMNS, _NON_NUMERIC_COLUMNS, "true")}
UNION ALL {_stage_audit_sql("features", "features", NUMERIC_FEATURES[:-3], TEXT_FEATURES, "missing_numbers = 0")}
UNION ALL SELECT subset || '_prepared', count(*), 28, 0, 0, 0, true FROM features GROUP BY subset"""
