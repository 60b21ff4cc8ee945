"""DuckDB reference SQL for the parsing queries."""

from linkgauge.queries import tables_sql as sql
from linkgauge.queries.tables_sql import (
    HISTORY_MEASURES,
    HISTORY_TEXT_COLUMNS,
    REPORTS_CTES,
    SITE_COLUMNS,
    map_columns,
    unpivot_columns,
)
from linkgauge.schema import (
    MEASURE_COLUMNS,
    PERCENT_COLUMNS,
    RATE_COLUMNS,
    REPORT_COLUMNS,
    VOLUME_COLUMNS,
)

PERCENT_TO_FRACTION = (
    f"SELECT line_id, {map_columns(PERCENT_COLUMNS, sql.measure)} FROM traffic_lines"
)

THROUGHPUT_TO_MBPS = (
    f"SELECT line_id, {map_columns(RATE_COLUMNS, sql.measure)} FROM traffic_lines"
)

BYTES_TO_MB = (
    f"SELECT line_id, {map_columns(VOLUME_COLUMNS, sql.measure)} FROM traffic_lines"
)

CONTRACTED_BANDWIDTH = f"""
SELECT sheet_row, bw, coalesce({sql.whole_number("bw")}, 0) AS whole_number,
       coalesce({sql.first_number("bw")}, 0) AS first_number, {sql.rate("bw")} AS mbps
FROM site_master"""

MEASURE_PARSE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) - count(raw) AS n_missing, count(raw) - count(v) AS n_unreadable,
           count(*) FILTER (v = 0) AS n_zero, count(*) FILTER (v <> 0) AS n_nonzero
    FROM (SELECT {name} AS raw, {sql.parse_measure_or_null(name)} AS v FROM traffic_lines)"""
    for name in MEASURE_COLUMNS
)

REPORT_DATES = f"WITH {REPORTS_CTES} SELECT * FROM reports"

COERCE_TIMESTAMPS = f"""
SELECT line_id, {sql.parse_poll_time("reading_time")} AS parsed_time,
       CASE WHEN reading_time IS NULL THEN 'missing' WHEN parsed_time IS NULL THEN 'failed' ELSE 'parsed' END AS status
FROM traffic_lines"""

INFER_COLUMN_TYPES = f"""
WITH cells AS (
    SELECT 'traffic_lines' AS table_name, column_name, v
    FROM {unpivot_columns("traffic_lines", ["source_file", *REPORT_COLUMNS], "VARCHAR", "line_id")}
    UNION ALL
    SELECT 'site_master', column_name, nullif(nullif(v, '<NA>'), 'NAT')
    FROM {unpivot_columns("site_master", SITE_COLUMNS, "VARCHAR", "sheet_row")}),
cleaned AS (SELECT * REPLACE (if(v IN ('', 'nan', 'NaN', 'None', 'NULL', 'null'), NULL, v) AS v) FROM cells)
SELECT table_name, column_name, count(v) AS n_values, count(v) - count({sql.parse_poll_time("v")}) AS n_unparsed,
       count(DISTINCT v) + (count(v) < count(*))::INT AS n_distinct,
       CASE WHEN n_values > 0 AND n_unparsed = 0 THEN 'timestamp' WHEN n_distinct < 5000 THEN 'category'
            ELSE 'text' END AS inferred_type
FROM cleaned GROUP BY table_name, column_name"""

NULLIFY_INVALID = f"""
SELECT row_id, {map_columns(HISTORY_TEXT_COLUMNS, sql.usable)}, {map_columns(HISTORY_MEASURES, lambda c: f"if(isfinite({c}), {c}, NULL)")}
FROM link_history"""

FILL_MEDIANS = f"""
SELECT row_id, {map_columns(HISTORY_MEASURES, lambda c: f"coalesce({sql.nan_to_null(c)}, median({sql.nan_to_null(c)}) OVER ())")}
FROM link_history"""
