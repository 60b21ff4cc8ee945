"""DuckDB reference SQL for the cleaning, labelling and splitting queries."""

from linkgauge.queries.tables_sql import (
    HISTORY_NUMERIC_COLUMNS,
    LABELS_CTES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    TIMELINE_CTE,
    unpivot_columns,
)

FUTURE_EVENT_LABEL = f"WITH {LABELS_CTES} SELECT row_id, overutilization_event_now, overutilization_risk FROM labelled"

CLEANING_FUNNEL = f"""
WITH {LABELS_CTES},
sizes AS (
    SELECT [count(*), count(fecha_archivo), (SELECT count(*) FROM complete), (SELECT count(*) FROM clean)] AS n,
           unnest([1, 2, 3]) AS step_no
    FROM link_history)
SELECT step_no, ['dated', 'complete', 'matched'][step_no] AS step_name, n[step_no] AS rows_before,
       n[step_no] - n[step_no + 1] AS rows_removed, n[step_no + 1] AS rows_after,
       if(rows_before > 0, 100 * rows_removed / rows_before, 0) AS pct_lost
FROM sizes"""

FEATURE_TABLE = f"""
WITH {LABELS_CTES}
SELECT row_id, subset, overutilization_risk, {", ".join(NUMERIC_FEATURES + TEXT_FEATURES)} FROM features"""

LABEL_SENSITIVITY = f"WITH {LABELS_CTES} " + " UNION ALL ".join(
    f"""
    SELECT {percent} AS threshold_pct, {horizon} AS horizon_days, count(*) AS n_rows,
           count(*) FILTER (peak >= {percent} / 100) AS n_events, count(*) FILTER (is_positive) AS n_positive,
           avg(is_positive::INT) AS positive_rate
    FROM (SELECT peak, if({horizon} = 0, peak >= {percent} / 100, EXISTS (
              SELECT 1 FROM clean e WHERE e.peak >= {percent} / 100 AND e.node_name = r.node_name
                 AND e.fecha_archivo > r.fecha_archivo AND e.fecha_archivo <= r.fecha_archivo + INTERVAL {horizon} DAY
          )) AS is_positive FROM clean r)"""
    for percent in (70, 80, 90)
    for horizon in (0, 7, 14, 30)
)

LABEL_RELIABILITY = f"""
WITH {LABELS_CTES},
windows AS (
    SELECT *, fecha_archivo + INTERVAL 30 DAY AS window_end, max(fecha_archivo) OVER () AS data_end,
           min(fecha_archivo) FILTER (subset = 'test') OVER () AS test_start
    FROM features)
SELECT if(subset = 'train' AND window_end >= test_start, 'embargoed', subset) AS subset, count(*) AS n_rows,
       sum(overutilization_risk)::BIGINT AS n_positive,
       count(*) FILTER (overutilization_risk = 0 AND window_end > data_end) AS n_censored,
       min(fecha_archivo) AS first_date, max(fecha_archivo) AS last_date
FROM windows GROUP BY 1"""

SATURATION_EPISODES = f"""
WITH {LABELS_CTES},
dates AS MATERIALIZED (
    SELECT node_name, fecha_archivo, sum(overutilization_event_now) AS n, max(peak) AS peak FROM readings
    WHERE node_name IS NOT NULL AND fecha_archivo IS NOT NULL GROUP BY ALL),
saturated AS (
    SELECT *, (SELECT min(fecha_archivo) FROM dates c
               WHERE c.node_name = d.node_name AND c.n = 0 AND c.fecha_archivo > d.fecha_archivo) AS recovered_at
    FROM dates d WHERE n > 0)
SELECT node_name, min(fecha_archivo) AS started_at, max(fecha_archivo) AS last_saturated_at, recovered_at,
       count(*) AS n_dates, sum(n)::BIGINT AS n_events, max(peak) AS peak_utilization
FROM saturated GROUP BY node_name, recovered_at"""

RELABEL_LATE_REPORTS = f"""
WITH {LABELS_CTES},
arrivals AS MATERIALIZED (
    SELECT *, coalesce(max(fecha_archivo) OVER (ORDER BY row_id) > fecha_archivo, false) AS is_late FROM labelled),
changes AS (
    SELECT row_id, if(is_late, 'inserted', 'updated') AS change_kind, if(is_late, NULL, EXISTS (
        SELECT 1 FROM arrivals e
        WHERE NOT e.is_late AND e.overutilization_event_now = 1 AND e.node_name IS NOT DISTINCT FROM r.node_name
          AND e.fecha_archivo > r.fecha_archivo AND e.fecha_archivo <= r.fecha_archivo + INTERVAL 30 DAY
    )::INT) AS old_risk, overutilization_risk AS new_risk
    FROM arrivals r)
SELECT * FROM changes WHERE old_risk IS DISTINCT FROM new_risk"""

_TRAIN_CTE = "train AS (SELECT * FROM features WHERE subset = 'train')"

VALIDATE_TRAINING_SET = f"WITH {LABELS_CTES}, {_TRAIN_CTE} " + " UNION ALL ".join(
    f"""
    SELECT *, n_bad = 0 AS passed FROM (
        SELECT '{dataset}' AS dataset,
               unnest(['not_empty', 'no_missing', 'no_infinite', 'labels_filled']) AS check_name,
               count(DISTINCT row_id) AS n_rows,
               unnest([(count(*) = 0)::BIGINT, count(*) FILTER (v IS NULL OR isnan(v)), count(*) FILTER (isinf(v)),
                       count(DISTINCT row_id) FILTER (overutilization_risk IS NULL)]) AS n_bad
        FROM {unpivot_columns(table, columns, "DOUBLE", "row_id, overutilization_risk")})"""
    for dataset, table, columns in (
        ("raw", "labelled", HISTORY_NUMERIC_COLUMNS),
        ("train", "train", NUMERIC_FEATURES),
    )
)

CLASS_WEIGHTS = f"""
WITH {LABELS_CTES},
classes AS (
    SELECT overutilization_risk, count(*) AS n_rows, sum(count(*)) OVER () AS total
    FROM features WHERE subset = 'train' GROUP BY 1)
SELECT overutilization_risk, n_rows, n_rows / total AS share, total / (2 * n_rows) AS balanced_weight,
       if(overutilization_risk = 1, (total - n_rows) / n_rows, 1) AS boosting_weight
FROM classes"""

TEMPORAL_SPLIT = f"""
WITH {TIMELINE_CTE}
SELECT row_id, time_rank,
       if(subset = 'test', 'test', if(time_rank < (n * 4 // 5) * 85 // 100, 'fit', 'valid')) AS subset
FROM timeline"""

EXPANDING_FOLDS = f"""
WITH {TIMELINE_CTE}
SELECT fold, row_id, if(time_rank < n - (3 - fold) * (n // 4), 'train', 'valid') AS subset
FROM (SELECT row_id, time_rank, n, unnest([0, 1, 2]) AS fold FROM timeline)
WHERE n >= 4 AND time_rank < n - (2 - fold) * (n // 4)"""
