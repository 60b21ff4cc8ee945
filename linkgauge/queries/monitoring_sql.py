"""DuckDB reference SQL for the monitoring queries."""

from linkgauge.queries.tables_sql import (
    ENRICHED_CTES,
    LABELS_CTES,
    NUMERIC_FEATURES,
    REPORTS_CTES,
    TEXT_FEATURES,
    measure,
    unpivot_columns,
    usable,
)
from linkgauge.schema import RECEIVED_UTILIZATION, TRANSMIT_UTILIZATION

LINK_CAPACITY_FORECAST = f"""
WITH {REPORTS_CTES},
polls(servicio, nombre_de_interface, fecha_archivo, rx, tx) AS (
    SELECT servicio, nombre_de_interface, fecha_archivo, {RECEIVED_UTILIZATION}, {TRANSMIT_UTILIZATION} FROM link_history
    UNION ALL SELECT servicio, nombre_de_interface, fecha_archivo, {measure(RECEIVED_UTILIZATION)}, {measure(TRANSMIT_UTILIZATION)}
    FROM traffic_lines JOIN reports USING (source_file)),
daily AS (
    SELECT servicio, nombre_de_interface, fecha_archivo::DATE AS polled,
           max(greatest(if(isfinite(rx), rx, NULL), if(isfinite(tx), tx, NULL))) AS peak
    FROM polls WHERE servicio IS NOT NULL AND nombre_de_interface IS NOT NULL AND fecha_archivo IS NOT NULL
    GROUP BY ALL HAVING peak IS NOT NULL),
lines AS (
    SELECT servicio, nombre_de_interface, count(*) AS n_days, max(polled) AS last_day,
           quantile_cont(peak, 0.95) AS p95_load, if(n_days >= 3, regr_slope(peak, ahead), NULL) AS growth_per_day,
           if(n_days >= 3, regr_intercept(peak, ahead), NULL) AS today
    FROM (SELECT *, polled - max(polled) OVER (PARTITION BY servicio, nombre_de_interface) AS ahead FROM daily)
    GROUP BY servicio, nombre_de_interface)
SELECT * EXCLUDE (today), today + 30 * growth_per_day AS forecast_load,
       CASE WHEN today >= 0.7 THEN 0
            WHEN today + 365 * growth_per_day >= 0.7 THEN (0.7 - today) / growth_per_day END AS days_to_saturation
FROM lines"""

_FEATURE_COLUMNS_SQL = ", ".join(
    f'"{name}"' for name in [*NUMERIC_FEATURES, *TEXT_FEATURES]
)

TRAINING_SERVING_SKEW = f"""
WITH {ENRICHED_CTES}, {LABELS_CTES},
served AS (
    SELECT *, (greatest({RECEIVED_UTILIZATION}, {TRANSMIT_UTILIZATION}) >= 0.7)::INT AS overutilization_event_now,
           hour(fecha_archivo) AS "hour", isodow(fecha_archivo) - 1 AS day_of_week, month(fecha_archivo) AS "month"
    FROM model_ready WHERE node_name IS NOT NULL AND fecha_archivo IS NOT NULL),
sides AS MATERIALIZED (
    SELECT NULL AS month_start, {_FEATURE_COLUMNS_SQL} FROM features WHERE subset = 'train'
    UNION ALL SELECT date_trunc('month', fecha_archivo)::DATE, {_FEATURE_COLUMNS_SQL} FROM served),
numbers AS MATERIALIZED (
    SELECT month_start, column_name, if(isfinite(v), v, NULL) AS x
    FROM {unpivot_columns("sides", NUMERIC_FEATURES, "DOUBLE", "month_start")}),
edges AS (
    SELECT column_name, [known[k * (len(known) - 1) // 10 + 1] FOR k IN range(1, 10)] AS edges
    FROM (SELECT column_name, list(x ORDER BY x) FILTER (month_start IS NULL AND x IS NOT NULL) AS known
          FROM numbers GROUP BY column_name)),
texts AS (
    SELECT *, count(*) FILTER (month_start IS NULL) OVER (PARTITION BY column_name, x) AS n_seen
    FROM (SELECT month_start, column_name, {usable("v")} AS x
          FROM {unpivot_columns("sides", TEXT_FEATURES, "VARCHAR", "month_start")})),
binned AS MATERIALIZED (
    SELECT month_start, column_name, bin, count(*) AS n, count(*) FILTER (is_unseen) AS n_unseen FROM (
        SELECT month_start, column_name, false AS is_unseen,
               if(x IS NULL, 'missing', len([e FOR e IN edges IF x - e > 1e-7])::VARCHAR) AS bin
        FROM numbers JOIN edges USING (column_name)
        UNION ALL SELECT month_start, column_name, x IS NOT NULL AND n_seen = 0,
               CASE WHEN x IS NULL THEN 'missing' WHEN n_seen >= 20 THEN '=' || x ELSE 'rare' END
        FROM texts)
    GROUP BY ALL),
shares AS (
    SELECT column_name, months.month_start, bin, found.n, found.n_unseen,
           greatest(found.n / sum(found.n) OVER in_month, 0.0001) AS p,
           greatest(trained.n / sum(trained.n) OVER in_month, 0.0001) AS q
    FROM (SELECT DISTINCT column_name, month_start FROM binned WHERE month_start IS NOT NULL) months
    JOIN (SELECT DISTINCT column_name, bin FROM binned) USING (column_name)
    LEFT JOIN binned found USING (column_name, month_start, bin)
    LEFT JOIN (SELECT column_name, bin, n FROM binned WHERE month_start IS NULL) trained USING (column_name, bin)
    WHERE EXISTS (FROM binned WHERE month_start IS NULL)
    WINDOW in_month AS (PARTITION BY column_name, months.month_start))
SELECT column_name, month_start, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (bin = 'missing'), 0)::BIGINT AS n_missing, sum(n_unseen)::BIGINT AS n_unseen,
       sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL"""

# Isotonic regression by the max-min formula: the fit at score i is max over j <= i of min over k >= i of mean(actual[j..k]).
CALIBRATE_SCORES = """
WITH counted AS (
    FROM model_scores WHERE predicted_probability BETWEEN 0 AND 1 AND NOT isnan(predicted_probability)),
steps AS (
    SELECT model, predicted_probability AS score, sum(actual) AS positives, count(*) AS n
    FROM counted WHERE subset = 'valid' AND actual IN (0, 1) GROUP BY ALL),
runs AS (
    SELECT model, opening.score AS opened, steps.score,
           sum(steps.positives) OVER so_far / sum(steps.n) OVER so_far AS mean
    FROM steps opening JOIN steps USING (model) WHERE opening.score <= steps.score
    WINDOW so_far AS (PARTITION BY model, opening.score ORDER BY steps.score)),
knots AS MATERIALIZED (
    SELECT model, score, max(lowest) AS risk
    FROM (SELECT *, min(mean) OVER (PARTITION BY model, opened ORDER BY score DESC) AS lowest FROM runs) GROUP BY ALL)
SELECT c.model, row_id, subset, predicted_probability,
       if(below.score < above.score,
          below.risk + (above.risk - below.risk) * (predicted_probability - below.score) / (above.score - below.score),
          coalesce(below.risk, above.risk)) AS calibrated_probability
FROM counted c
ASOF LEFT JOIN knots below ON c.model = below.model AND predicted_probability >= below.score
ASOF LEFT JOIN knots above ON c.model = above.model AND predicted_probability <= above.score"""

_REPORT_ZONES_CTES = rf"""{REPORTS_CTES},
zoned AS (
    SELECT source_file, nullif(regexp_extract(source_file, '\bZ[0-9]+\b'), '') AS "zone", fecha_archivo::DATE AS "day",
           n_lines
    FROM reports)"""

REPORT_DELIVERIES = f"""
WITH {_REPORT_ZONES_CTES},
deliveries AS MATERIALIZED (
    SELECT "zone", "day", count(*) AS n_reports, sum(n_lines)::BIGINT AS n_lines FROM zoned GROUP BY ALL),
compared AS (
    SELECT *,
           (SELECT list_median(list(e.n_lines ORDER BY e.day DESC)[:5]) FROM deliveries e
            WHERE e.zone IS NOT DISTINCT FROM d.zone AND e.day < d.day) AS usual_lines,
           coalesce((SELECT min(e.day) FROM deliveries e WHERE e.zone IS NOT DISTINCT FROM d.zone AND e.day > d.day),
                    (SELECT max("day") FROM deliveries)) - d.day AS waited
    FROM deliveries d)
SELECT * EXCLUDE (waited), coalesce(len(range(11, waited + 1, 7)), 0) AS n_missed,
       CASE WHEN "day" IS NULL THEN 'undated' WHEN usual_lines IS NULL THEN 'first'
            WHEN n_lines * 1.5 < usual_lines THEN 'short' WHEN n_lines > usual_lines * 1.5 THEN 'swollen'
            ELSE 'ok' END AS status
FROM compared"""

SILENT_LINKS = f"""
WITH {_REPORT_ZONES_CTES},
loads AS (
    SELECT "zone", servicio, nombre_de_interface, "day",
           unnest([{measure("received_percent_utilization")}, {measure("transmit_percent_utilization")}]) AS share
    FROM traffic_lines JOIN zoned USING (source_file)
    WHERE "day" IS NOT NULL AND servicio IS NOT NULL AND nombre_de_interface IS NOT NULL),
sightings AS MATERIALIZED (
    SELECT "zone", servicio, nombre_de_interface, "day" AS last_seen, max(share) FILTER (isfinite(share)) AS last_load
    FROM loads GROUP BY ALL),
spells AS (
    SELECT *, (SELECT min(l.last_seen) FROM sightings l
               WHERE l.zone IS NOT DISTINCT FROM s.zone AND l.servicio = s.servicio
                 AND l.nombre_de_interface = s.nombre_de_interface AND l.last_seen > s.last_seen) AS back_on
    FROM sightings s)
SELECT s.zone, servicio, nombre_de_interface, last_seen, back_on, count(DISTINCT z.day) AS n_missed, last_load,
       coalesce(last_load >= 0.7, false) AS was_saturated
FROM spells s JOIN zoned z
  ON z.zone IS NOT DISTINCT FROM s.zone AND z.day > last_seen AND z.day < coalesce(back_on, 'infinity'::DATE)
GROUP BY ALL"""
