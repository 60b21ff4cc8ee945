"""DuckDB reference SQL for the evaluation queries."""

from linkgauge.queries.labels_sql import SATURATION_EPISODES
from linkgauge.schema import BUSINESS_COLUMNS, EVENT, LABEL

_IS_VALID_SCORE = (
    "predicted_probability BETWEEN 0 AND 1 AND NOT isnan(predicted_probability)"
)

_VALID_PREDICTIONS_CTE = f"""
counted AS (
    SELECT row_id, model, subset, actual, predicted_probability AS score FROM model_scores
    WHERE actual IN (0, 1) AND {_IS_VALID_SCORE})"""

_CLASSIFICATION_METRICS = """coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def _confusion_counts_sql(threshold: str) -> str:
    return f"""count(*) FILTER (actual = 1 AND score >= {threshold}) AS tp,
        count(*) FILTER (actual = 0 AND score < {threshold}) AS tn,
        count(*) FILTER (actual = 0 AND score >= {threshold}) AS fp,
        count(*) FILTER (actual = 1 AND score < {threshold}) AS fn"""


def _metrics_ctes(table: str, group_by: str) -> str:
    """Build the CTEs that compute classification metrics per group.

    Average precision is the mean precision at the positive rows' scores. ROC AUC is derived from their midranks.
    """
    return f"""
    placed AS (
        SELECT *, avg(actual) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS precision_here,
               rank() OVER (PARTITION BY {group_by} ORDER BY score)
                   + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS midrank
        FROM {table}),
    measured AS (
        SELECT {group_by}, count(*) AS n_rows, sum(actual)::BIGINT AS n_positive, {_confusion_counts_sql("0.7")}, {_CLASSIFICATION_METRICS},
               coalesce(avg(precision_here) FILTER (actual = 1), 0) AS average_precision,
               (avg(midrank) FILTER (actual = 1) - (n_positive + 1) / 2) / nullif(n_rows - n_positive, 0) AS roc_auc
        FROM placed GROUP BY {group_by})"""


_CURVE_POINTS_CTES = f"""{_VALID_PREDICTIONS_CTE},
steps AS (
    SELECT model, subset, score, row_number() OVER falling AS point_no, count(*) OVER whole AS n_points,
           (sum(sum(actual)) OVER falling)::BIGINT AS tp, (sum(sum(1 - actual)) OVER falling)::BIGINT AS fp,
           nullif(sum(sum(actual)) OVER whole, 0) AS positives, nullif(sum(sum(1 - actual)) OVER whole, 0) AS negatives
    FROM counted GROUP BY 1, 2, 3
    WINDOW whole AS (PARTITION BY model, subset), falling AS (PARTITION BY model, subset ORDER BY score DESC))"""

_THRESHOLD_SWEEP_CTES = f"""{_VALID_PREDICTIONS_CTE},
sweep AS (
    SELECT model, subset, step_no, step_no / 20 AS threshold, {_confusion_counts_sql("step_no / 20")}, {_CLASSIFICATION_METRICS}
    FROM (SELECT *, unnest(range(1, 20))::INT AS step_no FROM counted) GROUP BY 1, 2, 3)"""

SELECT_MODEL = f"""
WITH {_VALID_PREDICTIONS_CTE}, {_metrics_ctes("counted", "model, subset")}
SELECT model, f.precision AS fit_precision, f.recall AS fit_recall, f.f1 AS fit_f1,
       f.average_precision AS fit_average_precision, v.precision AS valid_precision, v.recall AS valid_recall,
       v.f1 AS valid_f1, v.average_precision AS valid_average_precision, f.f1 - v.f1 AS f1_gap,
       row_number() OVER (
           ORDER BY round(v.average_precision, 12) DESC, v.f1 DESC, v.recall DESC, v.precision DESC, abs(f.f1 - v.f1),
                    list_position(['logistic_regression', 'random_forest', 'boosted_trees'], model) NULLS LAST, model
       ) = 1 AS is_winner
FROM measured f JOIN measured v USING (model) WHERE f.subset = 'fit' AND v.subset = 'valid'"""

MODEL_LEADERBOARD = f"""
WITH {_VALID_PREDICTIONS_CTE}, {_metrics_ctes("counted", "model, subset")}
SELECT model, subset, n_rows, "precision", recall, f1, average_precision, roc_auc,
       (row_number() OVER (
           PARTITION BY subset ORDER BY round(average_precision, 12) DESC, f1 DESC, model))::INT AS rank_no
FROM measured"""

OPERATIONAL_COST = f"""
WITH {_VALID_PREDICTIONS_CTE}
SELECT model, subset, {_confusion_counts_sql("0.7")}, (fp + 5 * fn)::DOUBLE AS total_cost, total_cost / count(*) AS cost_per_row,
       (row_number() OVER (PARTITION BY subset ORDER BY total_cost, model))::INT AS rank_no
FROM counted GROUP BY 1, 2"""

PR_CURVE = f"""
WITH {_CURVE_POINTS_CTES}
SELECT model, subset, point_no, score AS threshold, tp / (tp + fp) AS "precision", coalesce(tp / positives, 0) AS recall
FROM steps
UNION ALL SELECT DISTINCT model, subset, 0, NULL, 1, 0 FROM steps"""

ROC_CURVE = f"""
WITH {_CURVE_POINTS_CTES},
corners AS (
    SELECT * FROM steps WINDOW line AS (PARTITION BY model, subset ORDER BY point_no)
    QUALIFY point_no IN (1, n_points) OR 2 * tp <> lag(tp) OVER line + lead(tp) OVER line
         OR 2 * fp <> lag(fp) OVER line + lead(fp) OVER line)
SELECT model, subset, row_number() OVER (PARTITION BY model, subset ORDER BY score DESC) AS point_no,
       score AS threshold, fp, tp, fp / negatives AS fpr, tp / positives AS tpr
FROM corners
UNION ALL SELECT DISTINCT model, subset, 0, NULL, 0, 0, 0 / negatives, 0 / positives FROM steps"""

PER_CLASS_REPORT = f"""
WITH {_VALID_PREDICTIONS_CTE},
classes AS (
    SELECT model, subset, class, count(*) FILTER (actual = class) AS support,
           count(*) FILTER (actual = class AND predicted = class) AS tp,
           count(*) FILTER (actual <> class AND predicted = class) AS fp, support - tp AS fn, {_CLASSIFICATION_METRICS}
    FROM (SELECT *, (score >= 0.7)::INT AS predicted, unnest([0, 1]) AS class FROM counted) GROUP BY 1, 2, 3)
SELECT model, subset, class::VARCHAR AS entry, "precision", recall, f1, support FROM classes
UNION ALL
SELECT model, subset, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY 1, 2
UNION ALL
SELECT model, subset, 'weighted', wavg("precision", support), wavg(recall, support), wavg(f1, support),
       sum(support)::BIGINT
FROM classes GROUP BY 1, 2
UNION ALL
SELECT model, subset, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support)::BIGINT FROM classes GROUP BY 1, 2"""

THRESHOLD_SWEEP = f"WITH {_THRESHOLD_SWEEP_CTES} SELECT * EXCLUDE (tn) FROM sweep"

THRESHOLD_POLICY = f"""
WITH {_THRESHOLD_SWEEP_CTES},
merits AS (
    SELECT *, (fp + 5 * fn)::DOUBLE AS total_cost, unnest(['recall_floor', 'precision_floor', 'least_cost']) AS policy,
           unnest([if(recall >= 0.75, "precision", NULL), if("precision" >= 0.4, recall, NULL), -fp - 5 * fn]) AS merit
    FROM sweep),
best AS (
    SELECT * FROM merits WHERE merit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model, subset, policy ORDER BY merit DESC, threshold DESC) = 1)
SELECT model, subset, policy, threshold, "precision", recall, total_cost
FROM (SELECT DISTINCT model, subset, policy FROM merits) LEFT JOIN best USING (model, subset, policy)"""

CALIBRATION_TABLE = f"""
WITH {_VALID_PREDICTIONS_CTE},
sorted AS (SELECT model, subset, list(score ORDER BY score) AS scores FROM counted GROUP BY 1, 2),
edges AS MATERIALIZED (
    SELECT model, subset, [scores[k * (len(scores) - 1) // 10 + 1] FOR k IN range(1, 10)] AS edges FROM sorted)
SELECT model, subset, len([edge FOR edge IN edges IF edge < score])::INT AS bin_no, count(*) AS n_rows,
       avg(score) AS mean_predicted_probability, avg(actual) AS observed_positive_rate
FROM counted JOIN edges USING (model, subset) GROUP BY 1, 2, 3"""

SCORE_SUMMARY = f"""
SELECT model, subset, count(*) AS n_rows, count(score) AS n_scored, count(*) FILTER (score >= 0.7) AS n_positive,
       avg((score >= 0.7)::INT) AS positive_share, avg(score) AS mean_probability
FROM (SELECT *, if({_IS_VALID_SCORE}, predicted_probability, NULL) AS score FROM model_scores)
GROUP BY 1, 2"""

METRICS_BY_PERIOD = f"""
WITH {_VALID_PREDICTIONS_CTE},
periods AS (
    SELECT model, actual, score, unnest(['week', 'month']) AS period_kind,
           unnest([date_trunc('week', fecha_archivo), date_trunc('month', fecha_archivo)])::DATE AS period_start
    FROM counted JOIN link_history USING (row_id) WHERE fecha_archivo IS NOT NULL),
{_metrics_ctes("periods", "model, period_kind, period_start")}
SELECT model, period_kind, period_start, n_rows, n_positive, "precision", recall, f1, average_precision FROM measured"""

PREDICTION_EXPORT = f"""
WITH risks AS (
    SELECT row_id, model, if({_IS_VALID_SCORE}, predicted_probability, NULL) AS risk_probability,
           (risk_probability >= 0.7)::INT AS risk_prediction
    FROM model_scores WHERE subset = 'test')
SELECT {", ".join(name for name in BUSINESS_COLUMNS if name not in (EVENT, LABEL))}, row_id,
       received_percent_utilization, transmit_percent_utilization, porcentaje_de_utilizacion, node_name, ip_wan,
       interfaz, direccion, canal_critico, model
FROM risks JOIN link_history USING (row_id)"""

ALERT_LEAD_TIME = f"""
SELECT model, node_name, started_at, count(*) AS n_scores, count(*) FILTER (predicted_probability >= 0.7) AS n_alerts,
       min(fecha_archivo) FILTER (predicted_probability >= 0.7) AS first_alert_at,
       floor((epoch(started_at) - epoch(first_alert_at)) / 86400)::INT AS lead_days
FROM model_scores JOIN link_history USING (row_id) JOIN ({SATURATION_EPISODES}) USING (node_name)
WHERE {_IS_VALID_SCORE} AND started_at > fecha_archivo AND started_at <= fecha_archivo + INTERVAL 30 DAY
GROUP BY model, node_name, started_at"""

PREDICTION_COMPARABILITY = f"""
WITH judged AS (
    SELECT model, row_id, EXISTS (SELECT 1 FROM link_history h WHERE h.row_id = s.row_id) AS is_known,
           (SELECT count(DISTINCT actual) FROM model_scores o WHERE o.row_id = s.row_id) AS n_outcomes,
           (SELECT count(DISTINCT subset) FROM model_scores o WHERE o.row_id = s.row_id) AS n_subsets,
           predicted_risk = 0 AND {_IS_VALID_SCORE} AND predicted_probability >= (
               SELECT min(predicted_probability) FROM model_scores o
               WHERE o.model IS NOT DISTINCT FROM s.model AND predicted_risk = 1 AND {_IS_VALID_SCORE}) AS is_passed_over
    FROM model_scores s),
counts AS (
    SELECT model, count(*) AS n_rows, count(row_id) - count(DISTINCT row_id) AS key_unique,
           count(*) FILTER (NOT is_known) AS key_known,
           (SELECT count(DISTINCT row_id) FROM model_scores) - count(DISTINCT row_id) AS readings_complete,
           count(*) FILTER (n_outcomes > 1) AS outcomes_agree, count(*) FILTER (n_subsets > 1) AS subsets_agree,
           count(*) FILTER (is_passed_over) AS one_threshold
    FROM judged GROUP BY model)
SELECT model, check_name, n_rows, n_bad, n_bad = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (model, n_rows)) INTO NAME check_name VALUE n_bad)"""
