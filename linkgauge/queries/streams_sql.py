"""DuckDB reference SQL for the final output tables of the streaming queries."""

from linkgauge.queries.tables_sql import ENRICHED_CTES, LABELS_CTES

STREAM_ENRICH_TRAFFIC = f"WITH {ENRICHED_CTES} SELECT * FROM enriched"

STREAM_RISK_LABELS = f"""
WITH {LABELS_CTES}
SELECT node_name, fecha_archivo, count(*) AS n_readings, sum(overutilization_event_now)::BIGINT AS n_events,
       max(overutilization_risk) AS overutilization_risk
FROM labelled WHERE node_name IS NOT NULL AND fecha_archivo IS NOT NULL GROUP BY 1, 2"""
