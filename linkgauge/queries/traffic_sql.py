"""DuckDB SQL that computes the expected results of the traffic queries."""

from collections.abc import Callable

from linkgauge.queries.tables_sql import (
    ENRICHED_CTES,
    MASTER_CTES,
    NUMBERED_MATCHES_CTES,
    SITE_COLUMNS,
    null_token,
    strip,
)

ENRICH_TRAFFIC = f"WITH {ENRICHED_CTES} SELECT * FROM enriched"

TRAFFIC_TRANSFORM = f"WITH {ENRICHED_CTES} SELECT * EXCLUDE (reading_time, fecha_revision) FROM model_ready"

TRANSFORM_MANIFEST = f"WITH {ENRICHED_CTES}" + "\nUNION ALL".join(f"""
SELECT '{name}' AS table_name, count(*) AS n_rows, 39 AS n_columns, count(*) - count(fecha_archivo) AS n_undated,
       count(*) - count(node_name) AS n_unmatched
FROM {name}""" for name in ("enriched", "model_ready"))


def _rewritten_rows_sql(table_name: str, to_stored_expr: Callable[[str], str]) -> str:
    """Build SQL that counts a table's rows from reports where a master update changes any line's stored site values."""
    sites_expr = (
        f"list([{', '.join(map(to_stored_expr, SITE_COLUMNS))}] ORDER BY sheet_row)"
    )
    old_sites, new_sites = (
        f"coalesce((SELECT {sites_expr} FROM {master_table} WHERE node_name = nullif(servicio, '')), "
        f"[[{', '.join(['NULL'] * len(SITE_COLUMNS))}]])"
        for master_table in ("plain_master", "master")
    )
    return f"""
SELECT '{table_name}' AS table_name, count(DISTINCT source_file)::INT AS n_reports, count(*) AS n_rows,
       count(*) - count({to_stored_expr("node_name")}) AS n_unmatched
FROM enriched WHERE source_file IN (SELECT source_file FROM traffic_lines WHERE {old_sites} IS DISTINCT FROM {new_sites})
HAVING n_rows > 0"""


SITE_UPDATE_MANIFEST = f"""
WITH {ENRICHED_CTES} {_rewritten_rows_sql("enriched", str)}
UNION ALL {_rewritten_rows_sql("model_ready", null_token)}"""

REENRICH_AFTER_MASTER_CHANGE = f"""
WITH {NUMBERED_MATCHES_CTES},
matches AS (
    SELECT line_id,
           (SELECT list(sheet_row ORDER BY sheet_row) FROM plain_master WHERE node_name = nullif(servicio, '')) AS old,
           (SELECT list(sheet_row ORDER BY sheet_row) FROM master WHERE node_name = nullif(servicio, '')) AS new
    FROM traffic_lines)
SELECT line_id, match_no, coalesce(len(old), 0)::INT AS old_matches, coalesce(len(new), 0)::INT AS new_matches,
       fecha_archivo, servicio, received_percent_utilization, transmit_percent_utilization, ds, node_name,
       departamento, ciudad, canal_critico
FROM numbered JOIN matches USING (line_id) WHERE old IS DISTINCT FROM new"""

MASTER_MATCH_RATE = f"""
WITH {MASTER_CTES},
matches AS (
    SELECT source_file, (SELECT count(*) FROM master WHERE node_name = nullif(servicio, '')) AS n_exact,
           (SELECT count(*) FROM master
            WHERE upper({strip("node_name")}) = nullif(upper({strip("servicio")}), '')) AS n_loose
    FROM traffic_lines)
SELECT source_file, count(*) AS n_lines, count(*) FILTER (n_exact > 0) AS n_matched,
       count(*) FILTER (n_exact > 1) AS n_multiplied, count(*) FILTER (n_exact = 0 AND n_loose > 0) AS n_near,
       n_matched / n_lines AS match_rate, match_rate >= 0.7 AS passed
FROM matches GROUP BY source_file"""

REGIONAL_RISK_OUTLOOK = f"""
WITH {ENRICHED_CTES},
placed AS MATERIALIZED (
    SELECT departamento, fecha_archivo, node_name,
           greatest(received_percent_utilization, transmit_percent_utilization) >= 0.7 AS is_event
    FROM model_ready WHERE node_name IS NOT NULL AND fecha_archivo IS NOT NULL),
outlook AS (
    SELECT *, EXISTS (
        SELECT 1 FROM placed e WHERE e.is_event AND e.node_name = r.node_name
           AND e.fecha_archivo > r.fecha_archivo AND e.fecha_archivo <= r.fecha_archivo + INTERVAL 30 DAY) AS at_risk
    FROM placed r)
SELECT departamento, fecha_archivo, count(*) AS n_readings, count(*) FILTER (is_event) AS n_events,
       count(*) FILTER (at_risk) AS n_at_risk, count(DISTINCT node_name) AS n_nodes,
       count(DISTINCT node_name) FILTER (at_risk) AS n_nodes_at_risk, n_at_risk / n_readings AS risk_rate
FROM outlook GROUP BY departamento, fecha_archivo"""
