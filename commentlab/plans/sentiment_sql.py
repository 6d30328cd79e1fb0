"""DuckDB reference queries for ``plans.sentiment``."""

from commentlab.plans.shared_sql import (
    CREATED_DAY,
    CURRENT_MODELS,
    IS_SCORABLE,
    LABELED_PAIRS,
    SCORABLE_COMMENTS,
    label_class_sql,
    numbered_terms_sql,
    model_scores_sql,
    sentiment_scores_sql,
)

SCORED_COMMENTS_CTE = f"""
WITH texts AS {numbered_terms_sql(SCORABLE_COMMENTS)}, scored AS MATERIALIZED {sentiment_scores_sql("texts")}"""

FLAG_COUNTS = """count(*) AS comments, count(*) FILTER (pos = 1) AS pos_comments,
    count(*) FILTER (neg = 1) AS neg_comments"""

_FLAG_SHARES = f"""{FLAG_COUNTS},
    pos_comments / count(*) AS pos_share, neg_comments / count(*) AS neg_share"""

_LATEST_SUBMISSIONS = """(
    SELECT * FROM submissions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1)"""

_LATEST_SCORABLE_COMMENTS = f"""(
    SELECT * FROM comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1 AND {IS_SCORABLE})"""

SCORE_COMMENTS = f"""{SCORED_COMMENTS_CTE}
SELECT id, retrieved_on, pos_probability, neg_probability, pos, neg FROM scored"""

SCORE_SUBMISSION_TITLES = f"""
WITH titles AS {numbered_terms_sql(_LATEST_SUBMISSIONS, "title")}
SELECT id, title, pos_probability, neg_probability, pos, neg FROM {sentiment_scores_sql("titles")}"""

SENTIMENT_BY_DAY = f"""{SCORED_COMMENTS_CTE}
SELECT {CREATED_DAY} AS created_day, {_FLAG_SHARES} FROM scored GROUP BY created_day"""

SENTIMENT_BY_FLAIR = f"""{SCORED_COMMENTS_CTE}
SELECT nullif(lower(trim(author_flair, ' ')), '') AS flair, {_FLAG_SHARES},
    (pos_comments - neg_comments) / count(*) AS net_share
FROM scored GROUP BY flair"""

SENTIMENT_BY_THREAD = f"""{SCORED_COMMENTS_CTE}
SELECT thread_id, s.title, s.score AS submission_score, {_FLAG_SHARES}
FROM scored LEFT JOIN {_LATEST_SUBMISSIONS} s ON s.id = thread_id
WHERE thread_id IS NOT NULL GROUP BY thread_id, s.title, s.score"""

TOP_THREADS_BY_SENTIMENT = f"""
SELECT polarity,
    row_number() OVER (
        PARTITION BY polarity ORDER BY flagged_share DESC, comments DESC, thread_id)::INT AS place,
    thread_id, title, comments, flagged_share
FROM (
    SELECT *, unnest(['positive', 'negative']) AS polarity,
        unnest([pos_share, neg_share]) AS flagged_share
    FROM ({SENTIMENT_BY_THREAD}) WHERE comments >= 10)
QUALIFY place <= 10"""

SENTIMENT_BY_VOTES = f"""{SCORED_COMMENTS_CTE}
SELECT kind, votes, {_FLAG_SHARES}
FROM (
    SELECT unnest(['comment', 'submission']) AS kind, unnest([scored.score, s.score]) AS votes,
        pos, neg
    FROM scored LEFT JOIN {_LATEST_SUBMISSIONS} s ON s.id = thread_id)
GROUP BY kind, votes"""

SENTIMENT_OF_REPLIES = f"""
WITH texts AS {numbered_terms_sql(_LATEST_SCORABLE_COMMENTS)}, scored AS MATERIALIZED {sentiment_scores_sql("texts")}
SELECT parent_pos, parent_neg, {_FLAG_SHARES}
FROM scored JOIN (
    SELECT id AS parent_id, coalesce(pos, 0) AS parent_pos, coalesce(neg, 0) AS parent_neg
    FROM scored) USING (parent_id)
GROUP BY parent_pos, parent_neg"""

_UNLABELED_TEXTS = f"""(
    SELECT body, min(id) AS id FROM {_LATEST_SCORABLE_COMMENTS}
    ANTI JOIN (SELECT body FROM {LABELED_PAIRS} WHERE {label_class_sql("label")} <> 'invalid') USING (body)
    GROUP BY body)"""

COMMENTS_TO_LABEL = f"""
WITH texts AS {numbered_terms_sql(_UNLABELED_TEXTS)}
SELECT polarity,
    row_number() OVER (
        PARTITION BY polarity ORDER BY abs(probability - threshold), id)::INT AS place,
    id, body, probability
FROM {model_scores_sql("texts", CURRENT_MODELS)} JOIN saved_models USING (model_id, polarity)
QUALIFY place <= 100"""

EXPORT_STANDARD_MODELS = f"""
WITH texts AS {numbered_terms_sql("comments")}
SELECT model_id, polarity, id, retrieved_on, probability, flagged
FROM {model_scores_sql("texts", CURRENT_MODELS)}"""

SORTED_PROBABILITIES = f"""
WITH texts AS {numbered_terms_sql(SCORABLE_COMMENTS)}
SELECT forum, polarity, list(probability ORDER BY probability) AS probabilities
FROM {model_scores_sql("texts", CURRENT_MODELS)} GROUP BY forum, polarity"""

EXPLAIN_FLAGS = f"""
WITH texts AS {numbered_terms_sql(f"(SELECT DISTINCT id, retrieved_on, body FROM {SCORABLE_COMMENTS})")}
SELECT id, retrieved_on, polarity,
    row_number() OVER (PARTITION BY row_no, model_id ORDER BY weight DESC, term)::INT AS place,
    term, weight
FROM {model_scores_sql("texts", CURRENT_MODELS)}
JOIN (SELECT row_no, unnest(list_distinct(terms)) AS term FROM texts) USING (row_no)
JOIN model_terms USING (model_id, term)
WHERE flagged = 1 AND weight > 0 QUALIFY place <= 3"""

MODEL_VERSION_CHANGES = f"""
WITH texts AS {numbered_terms_sql(SCORABLE_COMMENTS)},
scored AS MATERIALIZED {model_scores_sql("texts", "saved_models")}
SELECT model_id AS new_model_id, old_model_id, old_flag, flagged AS new_flag,
    count(*) AS comments, avg(shift) AS mean_shift, max(shift) AS max_shift
FROM (
    SELECT *, lag(model_id) OVER versions AS old_model_id, lag(flagged) OVER versions AS old_flag,
        abs(probability - lag(probability) OVER versions) AS shift
    FROM scored WINDOW versions AS (PARTITION BY row_no, polarity ORDER BY model_id))
WHERE old_model_id IS NOT NULL GROUP BY ALL"""
