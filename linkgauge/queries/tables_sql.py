"""Shared DuckDB SQL fragments for the reference queries.

The fragments favor clarity over performance, using correlated subqueries and unpartitioned windows, and share only
column names with the Spark implementation. Constants ending in ``_CTE`` or ``_CTES`` hold common table expressions.
"""

from collections.abc import Callable, Iterable

from linkgauge.schema import (
    MEASURE_COLUMNS,
    PERCENT_COLUMNS,
    RATE_COLUMNS,
    VOLUME_COLUMNS,
)

SITE_COLUMNS = """
    ds node_name ip_wan interfaz direccion tipo_de_sede departamento ciudad sede bw siglapapa unidad dependencia medio
    tipo_de_servicio proveedor ip_loopback sap pe_mpls fecha_revision
""".split()
HISTORY_MEASURES = [name for name in MEASURE_COLUMNS if name != "average_received_bps"]
HISTORY_NUMERIC_COLUMNS = [*HISTORY_MEASURES, "canal_critico"]
HISTORY_TEXT_COLUMNS = ["source_file", "servicio", "nombre_de_interface", *SITE_COLUMNS]
HISTORY_COLUMNS = [
    *("source_file", "fecha_archivo", "servicio", "nombre_de_interface"),
    *(*HISTORY_MEASURES, "reading_time", *SITE_COLUMNS, "canal_critico"),
]
NUMERIC_FEATURES = [
    *HISTORY_NUMERIC_COLUMNS[3:],
    "overutilization_event_now",
    "hour",
    "day_of_week",
    "month",
]
TEXT_FEATURES = [
    name
    for name in HISTORY_TEXT_COLUMNS
    if name not in ("node_name", "ip_wan", "interfaz", "direccion")
]

WHITESPACE_PATTERN = r"[\s\x0b\x85\p{Z}]"


def map_columns(columns: Iterable[str], build_expr: Callable[[str], str]) -> str:
    """Build a SELECT list that applies ``build_expr`` to each column and aliases the result to the original name."""
    return ", ".join(f'{build_expr(name)} AS "{name}"' for name in columns)


def unpivot_columns(
    table: str, columns: Iterable[str], sql_type: str, passthrough_sql: str = "row_id"
) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``v`` (value) rows."""
    selects = (
        f"""SELECT {passthrough_sql}, '{name}' AS column_name, "{name}"::{sql_type} AS v FROM {table}"""
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def is_missing(name: str) -> str:
    return (
        f"({name} IS NULL OR isnan({name}))"
        if name in HISTORY_MEASURES
        else f'("{name}" IS NULL)'
    )


def nan_to_null(number: str) -> str:
    """Convert NaN to NULL. Avoids ``nullif``: Parquet statistics exclude NaN, so DuckDB optimizes the comparison away."""
    return f"if(isnan({number}), NULL, {number})"


def usable(text: str) -> str:
    null_tokens = "'', 'nan', 'NaN', 'NAN', 'none', 'None', 'NONE', 'null', 'NULL'"
    return f"CASE WHEN {strip(text)} NOT IN ({null_tokens}) THEN {text} END"


def normalize_decimal_separator(number: str) -> str:
    return f"CASE WHEN contains({number}, '.') THEN replace({number}, ',', '') ELSE replace({number}, ',', '.') END"


def whole_number(text: str) -> str:
    number = normalize_decimal_separator(strip(f"replace({text}, ' ', '')"))
    return rf"try_cast(regexp_extract({number}, '^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$') AS DOUBLE)"


def first_number(text: str) -> str:
    number = rf"regexp_extract({text}, '[-+]?\d[\d.,]*')"
    return f"try_cast({normalize_decimal_separator(number)} AS DOUBLE)"


def parse_quantity(text: str, conversions: dict[str, str]) -> str:
    pattern = rf"'(?i)([-+]?\d[\d.,]*){WHITESPACE_PATTERN}*({'|'.join(conversions)})(?:[^\pL\pN_]|$)'"
    amount = f"try_cast({normalize_decimal_separator(f'regexp_extract({text}, {pattern}, 1)')} AS DOUBLE)"
    cases = " ".join(
        f"WHEN '{unit}' THEN {amount} {conversion}"
        for unit, conversion in conversions.items()
    )
    return f"CASE lower(regexp_extract({text}, {pattern}, 2)) {cases} ELSE {first_number(text)} END"


def rate(text: str) -> str:
    return parse_quantity(
        text, {"gbps": "* 1000", "mbps": "", "kbps": "/ 1000", "bps": "/ 1000000"}
    )


def parse_measure_or_null(name: str) -> str:
    if name in PERCENT_COLUMNS:
        return whole_number(f"replace({name}, '%', '')") + " / 100"
    if name in RATE_COLUMNS:
        return rate(name)
    return parse_quantity(
        name,
        {"tb": "* 1048576", "gb": "* 1024", "mb": "", "kb": "/ 1024", "b": "/ 1048576"},
    )


def measure(name: str) -> str:
    return f"coalesce({parse_measure_or_null(name)}, 0)"


def parse_poll_time(text: str) -> str:
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    formats_by_pattern = {
        rf"\d{{4}}-\d\d-\d\d {time_pattern}:[0-5]\d": "%Y-%m-%d %H:%M:%S",
        rf"\d{{4}}-\d\d-\d\dT{time_pattern}:[0-5]\d": "%Y-%m-%dT%H:%M:%S",
        rf"\d\d/\d\d/\d{{4}} {time_pattern}": "%d/%m/%Y %H:%M",
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    }
    trimmed = strip(text)
    cases = [
        f"WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_strptime({trimmed}, '{fmt}')"
        for pattern, fmt in formats_by_pattern.items()
    ]
    return f"CASE {' '.join(cases)} END"


_FILE_NAME_DATE_PATTERN = rf"'(\d\d?){WHITESPACE_PATTERN}+de{WHITESPACE_PATTERN}+([a-z]+){WHITESPACE_PATTERN}+de{WHITESPACE_PATTERN}+(\d{{4}})'"

REPORTS_CTES = f"""
name_parts AS (
    SELECT source_file, count(*) AS n_lines, regexp_extract(lower(source_file), {_FILE_NAME_DATE_PATTERN}, ['d', 'm', 'y']) AS part,
           list_position(['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
                          'octubre', 'noviembre', 'diciembre'], part['m']) AS month_no
    FROM traffic_lines GROUP BY source_file),
reports AS (
    SELECT source_file,
           try_strptime(concat_ws('-', part['y'], coalesce(month_no, 1), part['d']), '%Y-%m-%d') AS fecha_archivo,
           part['m'] <> '' AND month_no IS NULL AS unknown_month, n_lines
    FROM name_parts)"""


def _null_tokens_to_empty(name: str) -> str:
    return f"CASE WHEN {name} NOT IN ('nan', 'None', '<NA>', 'NAT') THEN {name} ELSE '' END"


def null_token(name: str) -> str:
    return f"CASE WHEN {name} NOT IN ('', 'nan', 'NaN', 'None', 'NULL', 'null') THEN {name} END"


MASTER_CTES = f"""
sites AS (
    SELECT *, nullif(upper({strip("ds")}), '') AS site_key FROM site_master
    QUALIFY site_key IS NULL OR row_number() OVER (PARTITION BY site_key ORDER BY sheet_row DESC) = 1),
corrections AS (
    SELECT upper({strip("ds")}) AS site_key, node_name AS new_name FROM recovered_names
    QUALIFY row_number() OVER (PARTITION BY site_key ORDER BY sheet_row DESC) = 1),
plain_master AS (SELECT sheet_row, {map_columns(SITE_COLUMNS, _null_tokens_to_empty)} FROM sites),
master AS (
    SELECT sheet_row, {map_columns(SITE_COLUMNS, _null_tokens_to_empty)}
    FROM (SELECT sites.* REPLACE (coalesce(new_name, node_name) AS node_name)
          FROM sites LEFT JOIN corrections USING (site_key)))"""

_CLEANED_COLUMNS_SQL = f"""{map_columns(HISTORY_TEXT_COLUMNS, null_token)}, coalesce(canal_critico = 'SÍ', false)::INT AS canal_critico"""

ENRICHED_CTES = f"""{REPORTS_CTES}, {MASTER_CTES},
matched AS (
    SELECT line_id, t.source_file, fecha_archivo, t.servicio, nombre_de_interface,
           {map_columns(PERCENT_COLUMNS + RATE_COLUMNS + VOLUME_COLUMNS, measure)},
           reading_time, {", ".join(SITE_COLUMNS)}, canal_critico, sheet_row
    FROM traffic_lines t JOIN reports USING (source_file)
    LEFT JOIN master m ON m.node_name = nullif(t.servicio, '')
    LEFT JOIN critical_channels c ON c.servicio = nullif(t.servicio, '')),
enriched AS (SELECT * EXCLUDE (sheet_row) FROM matched),
model_ready AS (SELECT * REPLACE ({_CLEANED_COLUMNS_SQL}) FROM enriched)"""

NUMBERED_MATCHES_CTES = f"""{ENRICHED_CTES},
numbered AS (
    SELECT * EXCLUDE (sheet_row),
           (row_number() OVER (PARTITION BY source_file, line_id ORDER BY sheet_row, canal_critico))::INT AS match_no
    FROM (SELECT * REPLACE ({_CLEANED_COLUMNS_SQL}) FROM matched))"""

LABELS_CTES = f"""
readings AS (
    SELECT *, greatest({nan_to_null("received_percent_utilization")}, {nan_to_null("transmit_percent_utilization")}) AS peak,
           coalesce(peak >= 0.7, false)::INT AS overutilization_event_now
    FROM link_history),
labelled AS (
    SELECT *, EXISTS (
        SELECT 1 FROM readings e
        WHERE e.overutilization_event_now = 1 AND e.node_name IS NOT DISTINCT FROM r.node_name
          AND e.fecha_archivo > r.fecha_archivo AND e.fecha_archivo <= r.fecha_archivo + INTERVAL 30 DAY
    )::INT AS overutilization_risk
    FROM readings r),
complete AS (
    SELECT * FROM readings
    WHERE NOT ({" OR ".join(map(is_missing, ["fecha_archivo", "reading_time", *HISTORY_NUMERIC_COLUMNS]))})),
clean AS (SELECT * FROM complete WHERE node_name IS NOT NULL),
features AS MATERIALIZED (
    SELECT *, EXISTS (
        SELECT 1 FROM clean e
        WHERE e.overutilization_event_now = 1 AND e.node_name = r.node_name
          AND e.fecha_archivo > r.fecha_archivo AND e.fecha_archivo <= r.fecha_archivo + INTERVAL 30 DAY
    )::INT AS overutilization_risk,
    hour(fecha_archivo)::INT AS "hour", (isodow(fecha_archivo) - 1)::INT AS day_of_week,
    month(fecha_archivo)::INT AS "month",
    if(row_number() OVER (ORDER BY fecha_archivo, row_id) <= count(*) OVER () * 4 // 5, 'train', 'test') AS subset
    FROM clean r)"""

TIMELINE_CTE = """
timeline AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY fecha_archivo NULLS LAST, row_id) - 1 AS time_rank, count(*) OVER () AS n,
           if(time_rank < n * 4 // 5, 'train', 'test') AS subset
    FROM link_history)"""
