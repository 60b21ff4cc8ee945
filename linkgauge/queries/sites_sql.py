"""DuckDB reference SQL for the site master queries."""

from linkgauge.queries.tables_sql import MASTER_CTES, strip

MONTHLY_MASTER_REFRESH = f"WITH {MASTER_CTES} SELECT * FROM master"

PUBLISH_MASTER_SNAPSHOTS = f"""
WITH {MASTER_CTES}
SELECT '202602' AS run_tag, sheet_row, ds, node_name, false AS is_current FROM plain_master
UNION ALL SELECT '202603', sheet_row, ds, node_name, true FROM master"""

_SHEET_HEADERS_CTES = f"""
header_rows AS (
    SELECT file_name, row_no AS header_row, [upper({strip("cell")}) FOR cell IN cells] AS titles,
           row_no <= 10 AND coalesce(regexp_matches(
               upper(array_to_string([coalesce(cell, '') FOR cell IN cells], ' ')), 'NODE NAME|DS_INSTALA'), false
           ) AS detected
    FROM monthly_sheets QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY detected DESC, row_no) = 1),
headers AS (
    SELECT *, list_position([contains(t, 'NODE') OR contains(t, 'SERVICIO') FOR t IN titles], true) AS name_position,
           list_position([contains(t, 'DS') AND contains(t, 'INSTALA') FOR t IN titles], true) AS id_position
    FROM header_rows)"""

DETECT_SHEET_HEADERS = f"""
WITH {_SHEET_HEADERS_CTES}
SELECT file_name, header_row, detected, name_position, id_position, titles[name_position] AS name_header,
       titles[id_position] AS id_header,
       (SELECT count(*) FROM monthly_sheets s WHERE s.file_name = h.file_name AND row_no > header_row) AS n_data_rows
FROM headers h"""

IDENTIFIER_MAP = f"""
WITH {_SHEET_HEADERS_CTES}
SELECT upper({strip("cells[name_position]")}) AS node_name, upper({strip("cells[id_position]")}) AS ds_instalacion
FROM monthly_sheets JOIN headers USING (file_name)
WHERE suffix(file_name, '.xlsx') AND row_no > header_row AND node_name IS NOT NULL AND ds_instalacion <> ''
QUALIFY row_number() OVER (PARTITION BY node_name ORDER BY file_name DESC, row_no DESC) = 1"""

TRACE_UNMATCHED_NODES = f"""
WITH {MASTER_CTES}, identifiers AS ({IDENTIFIER_MAP}),
unmatched AS (
    SELECT servicio, count(*) AS n_lines, nullif(upper({strip("servicio")}), '') AS loose_name FROM traffic_lines
    WHERE servicio <> '' AND servicio NOT IN (SELECT node_name FROM master) GROUP BY servicio),
traced AS (
    SELECT servicio, n_lines, ds_instalacion,
           (SELECT max(sheet_row) FROM master m WHERE upper({strip("m.node_name")}) = loose_name) AS by_spelling,
           (SELECT max(sheet_row) FROM master m WHERE upper({strip("m.ds")}) = ds_instalacion) AS by_identifier
    FROM unmatched LEFT JOIN identifiers ON node_name = loose_name)
SELECT servicio, n_lines, ds_instalacion,
       CASE WHEN by_spelling IS NOT NULL THEN 'spelling' WHEN by_identifier IS NOT NULL THEN 'identifier'
            WHEN ds_instalacion IS NOT NULL THEN 'unlisted' ELSE 'unknown' END AS finding, sheet_row, node_name
FROM traced LEFT JOIN master ON sheet_row = coalesce(by_spelling, by_identifier)"""
