"""DuckDB SQL equivalents of the queries in ``plans.evaluation``."""

from commentlab.plans.shared_sql import (
    LABELED_PAIRS,
    SENTIMENT_MODELS,
    label_class_sql,
    numbered_terms_sql,
    model_scores_sql,
)

_VALID_PAIRS = f"(SELECT *, {label_class_sql('label')} AS judged FROM {LABELED_PAIRS} WHERE judged <> 'invalid')"

_SCORED_EXAMPLES_CTE = f"""
WITH examples AS {numbered_terms_sql(_VALID_PAIRS)},
scored AS MATERIALIZED (
    SELECT *, CAST(judged = polarity AS INT) AS truth
    FROM {model_scores_sql("examples", SENTIMENT_MODELS)})"""

_ROC_POINTS = """(
    SELECT model_id, margin, row_number() OVER falling AS point_no,
        sum(sum(truth)) OVER falling::BIGINT AS true_hits,
        sum(sum(1 - truth)) OVER falling::BIGINT AS false_hits,
        sum(sum(truth)) OVER (PARTITION BY model_id)::BIGINT AS true_total,
        sum(sum(1 - truth)) OVER (PARTITION BY model_id)::BIGINT AS false_total
    FROM scored GROUP BY model_id, margin
    WINDOW falling AS (PARTITION BY model_id ORDER BY margin DESC))"""


def _rank_sum_auc(group_cols: str) -> str:
    """Build a subquery for AUC per group, using the Mann-Whitney formula with average ranks."""
    return f"""(
        SELECT {group_cols}, sum(truth)::BIGINT AS true_rows, sum(1 - truth)::BIGINT AS false_rows,
            (sum(truth * mean_rank) - true_rows * (true_rows + 1) / 2)
                / nullif(true_rows * false_rows, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY margin)
                + (count(*) OVER (PARTITION BY {group_cols}, margin) - 1) / 2 AS mean_rank
            FROM scored)
        GROUP BY {group_cols})"""


RELOAD_AND_SCORE_EXAMPLES = f"""{_SCORED_EXAMPLES_CTE}
SELECT model_id, id, retrieved_on, truth, margin, probability, flagged FROM scored"""

ROC_AUC = f"{_SCORED_EXAMPLES_CTE} SELECT * FROM {_rank_sum_auc('model_id')}"

ROC_CURVE = f"""{_SCORED_EXAMPLES_CTE}
SELECT model_id, point_no, margin, true_hits, false_hits,
    true_hits / nullif(true_total, 0) AS recall, false_hits / nullif(false_total, 0) AS false_rate,
    true_hits / (true_hits + false_hits) AS precision
FROM {_ROC_POINTS}"""

CONFUSION_MATRIX = f"""{_SCORED_EXAMPLES_CTE}
SELECT model_id,
    count(*) FILTER (flagged = 1 AND truth = 1) AS tp,
    count(*) FILTER (flagged = 1 AND truth = 0) AS fp,
    count(*) FILTER (flagged = 0 AND truth = 1) AS fn,
    count(*) FILTER (flagged = 0 AND truth = 0) AS tn,
    (tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    avg(CASE WHEN wrong_way > 50 THEN wrong_way ELSE ln(1 + exp(wrong_way)) END) AS log_loss
FROM (SELECT *, margin * (1 - 2 * truth) AS wrong_way FROM scored) GROUP BY model_id"""

BEST_THRESHOLD = f"""{_SCORED_EXAMPLES_CTE}
SELECT model_id, margin AS cut_margin, 1 / (1 + exp(-margin)) AS cut_probability,
    true_hits AS tp, false_hits AS fp, true_total - true_hits AS fn,
    2 * tp / (2 * tp + fp + fn) AS f1
FROM {_ROC_POINTS}
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, margin DESC) = 1"""

CALIBRATION_TABLE = f"""{_SCORED_EXAMPLES_CTE}
SELECT model_id, least(floor(probability * 10), 9)::INT AS bin_no, count(*) AS examples,
    sum(truth)::BIGINT AS true_rows, avg(truth) AS true_share,
    avg(probability) AS mean_probability, avg((probability - truth) ** 2) AS brier
FROM scored GROUP BY model_id, bin_no"""

AUC_BY_FORUM = f"""{_SCORED_EXAMPLES_CTE}
SELECT model_id, forum, part.true_rows + part.false_rows AS examples, part.true_rows, part.auc,
    whole.auc AS overall_auc
FROM {_rank_sum_auc("model_id, forum")} part
JOIN {_rank_sum_auc("model_id")} whole USING (model_id)"""

WORST_ERRORS = f"""{_SCORED_EXAMPLES_CTE}
SELECT model_id, CASE truth WHEN 0 THEN 'false_alarm' ELSE 'miss' END AS kind,
    row_number() OVER (
        PARTITION BY model_id, truth ORDER BY margin * (2 * truth - 1), id, retrieved_on
    )::INT AS place,
    id, retrieved_on, body, probability
FROM (SELECT DISTINCT model_id, id, retrieved_on, truth, body, margin, probability
      FROM scored WHERE flagged <> truth)
QUALIFY place <= 100"""
