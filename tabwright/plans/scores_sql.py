"""DuckDB SQL for classifier evaluation."""

from tabwright.plans.sql import CONFUSION_AGGREGATES, finite_or_null, aggregate_with_auc

_WITH_CASES = """
WITH cases AS (
    SELECT *, probability + 0 AS score, (probability >= 0.5)::INT AS predicted
    FROM scored_cases WHERE label IN (0, 1) AND isfinite(probability))"""

_WITH_CURVE = f"""{_WITH_CASES},
steps AS (
    SELECT model, score AS threshold, sum(1 - label) AS across, sum(label) AS up
    FROM cases GROUP BY ALL
    UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM cases),
curve AS (
    SELECT model, row_number() OVER w - 1 AS point, threshold,
           (sum(across) OVER w)::BIGINT AS fp, (sum(up) OVER w)::BIGINT AS tp,
           fp / nullif(sum(across) OVER (PARTITION BY model), 0) AS fpr,
           tp / nullif(sum(up) OVER (PARTITION BY model), 0) AS tpr
    FROM steps WINDOW w AS (PARTITION BY model ORDER BY threshold DESC NULLS FIRST))"""

_CALIBRATION = (
    "count(*) AS n, avg(score) AS mean_probability, avg(label) AS positive_share"
)

SCORE_FALLBACK = f"""
SELECT score_id, model, CASE WHEN label IN (0, 1) THEN label END AS label,
       CASE WHEN count(p) OVER w > 0 THEN 'probability'
            WHEN count(m) OVER w > 0 THEN 'margin' ELSE 'vote' END AS score_source,
       CASE score_source WHEN 'probability' THEN p WHEN 'vote' THEN v
            ELSE (m - min(m) OVER w) / (max(m) OVER w - min(m) OVER w + 1e-9) END AS score,
       coalesce(v, CASE WHEN score_source = 'probability' THEN (score >= 0.5)::INT END) AS predicted
FROM (SELECT *, {finite_or_null("probability")} AS p, {finite_or_null("margin")} AS m,
             CASE WHEN vote IN (0, 1) THEN vote END AS v FROM scored_cases)
WINDOW w AS (PARTITION BY model)"""

SCORE_MODEL_COMPARISON = f"""
WITH usable AS (SELECT * FROM ({SCORE_FALLBACK}) WHERE label + score + predicted IS NOT NULL)
{aggregate_with_auc("usable", "model")}"""

PROBABILITY_AUC = _WITH_CASES + aggregate_with_auc(
    "cases",
    "model",
    "sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative",
)

SCORE_ROC_CURVE = f"{_WITH_CURVE} SELECT * FROM curve"

SCORE_ROC_CORNERS = f"""{_WITH_CURVE},
marked AS (
    SELECT *, (fp - lag(fp) OVER w) * (lead(tp) OVER w - tp)
              = (tp - lag(tp) OVER w) * (lead(fp) OVER w - fp) AS straight,
           coalesce((fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2, 0) AS strip
    FROM curve WHERE fpr + tpr IS NOT NULL WINDOW w AS (PARTITION BY model ORDER BY point))
SELECT model, point, threshold, fpr, tpr,
       sum(strip) OVER (PARTITION BY model ORDER BY point) AS area_so_far
FROM marked QUALIFY straight IS NOT true"""

SCORE_CALIBRATION_UNIFORM = f"""{_WITH_CASES}
SELECT model, len(list_filter(range(1, 10), lambda tenth: tenth / 10 < score))::INT AS bin,
       {_CALIBRATION}
FROM cases GROUP BY model, bin"""

# ``below`` is the largest score <= the bin edge, so score <= edge is equivalent to score <= below.
SCORE_CALIBRATION_DECILES = f"""{_WITH_CASES},
sorted AS (
    SELECT model, list(score ORDER BY score) AS scores, unnest(range(11)) * (count(*) - 1) AS tenths
    FROM cases GROUP BY model),
edges AS (
    SELECT DISTINCT model, scores[tenths // 10 + 1] AS below,
           scores[(tenths + 9) // 10 + 1] AS above,
           CASE WHEN below < above THEN tenths % 10 ELSE 0 END AS part,
           below + part / 10 * (above - below) AS edge
    FROM sorted),
bins AS (
    SELECT model, greatest(row_number() OVER w - 1, 1)::INT AS bin,
           coalesce(lag(edge) OVER w, edge) AS lower_edge, edge AS upper_edge,
           coalesce(lag(below) OVER w, '-inf'::DOUBLE) AS beyond, below AS up_to
    FROM edges WINDOW w AS (PARTITION BY model ORDER BY below, part))
SELECT model, bin, lower_edge, upper_edge, {_CALIBRATION}
FROM (SELECT * REPLACE (max(upper_edge) OVER (PARTITION BY model, bin) AS upper_edge) FROM bins)
JOIN cases USING (model) WHERE score > beyond AND score <= up_to GROUP BY ALL"""

SCORE_FOLD_SUMMARY = f"""{_WITH_CASES}
SELECT model, count(*) AS n_folds, count(roc_auc) AS n_auc_folds, avg(roc_auc) AS roc_auc_mean,
       stddev_pop(roc_auc) AS roc_auc_sd, avg(accuracy) AS accuracy_mean,
       stddev_pop(accuracy) AS accuracy_sd
FROM ({aggregate_with_auc("cases", "model, fold")}) WHERE fold IS NOT NULL GROUP BY model"""

STREAM_SCORE_MONITOR = f"""{_WITH_CASES}
SELECT model, scored_at::DATE AS day, {CONFUSION_AGGREGATES} FROM cases GROUP BY ALL"""
