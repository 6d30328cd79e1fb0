"""DuckDB SQL equivalents of the queries in ``plans.labels``."""

from commentlab.plans.shared_sql import IS_SCORABLE, LABELED_PAIRS, label_class_sql

_BY_TARGET = f"""unnest(['label', 'label_b', 'label_c']) AS target,
    unnest([{label_class_sql("label")}, {label_class_sql("label_b")}, {label_class_sql("label_c")}]) AS label_class"""

POLARITY_EXAMPLES = f"""
SELECT id, retrieved_on, label, CAST(judged = 'positive' AS INT) AS poslabel,
    CAST(judged = 'negative' AS INT) AS neglabel
FROM (SELECT *, nullif({label_class_sql("label")}, 'invalid') AS judged FROM {LABELED_PAIRS})"""

LABEL_JOIN_AUDIT = """
SELECT input_id,
    CASE WHEN input_id IS NULL THEN 'null_key' WHEN comment_rows = 0 THEN 'unmatched'
        WHEN label_rows > 1 AND comment_rows > 1 THEN 'both_repeated'
        WHEN label_rows > 1 THEN 'label_repeated' ELSE 'comment_repeated' END AS problem,
    label_rows, comment_rows, label_rows * comment_rows AS corpus_rows
FROM (
    SELECT input_id, count(*) AS label_rows,
        (SELECT count(*) FROM comments WHERE id = input_id) AS comment_rows
    FROM comment_labels GROUP BY input_id)
WHERE label_rows * comment_rows <> 1"""

LABEL_CONFLICTS = f"""
SELECT input_id, target, count(*) FILTER (label_class = 'positive') AS pos_votes,
    count(*) FILTER (label_class = 'negative') AS neg_votes,
    count(*) FILTER (label_class = 'neutral') AS neutral_votes
FROM (SELECT input_id, {_BY_TARGET} FROM comment_labels)
WHERE input_id IS NOT NULL AND label_class <> 'invalid'
GROUP BY input_id, target HAVING count(DISTINCT label_class) > 1"""

LABEL_AGREEMENT = f"""
WITH votes AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY target, input_id) AS size
    FROM (SELECT input_id, {_BY_TARGET} FROM comment_labels)
    WHERE input_id IS NOT NULL AND label_class <> 'invalid' QUALIFY size > 1)
SELECT target, count(DISTINCT input_id) AS comments, count(*) AS judgements,
    avg((same_here - 1) / (size - 1)) AS agreement,
    avg(same_anywhere - 1) / (count(*) - 1) AS chance_agreement,
    1 - (1 - agreement) / nullif(1 - chance_agreement, 0) AS alpha
FROM (
    SELECT *, count(*) OVER (PARTITION BY target, label_class, input_id) AS same_here,
        count(*) OVER (PARTITION BY target, label_class) AS same_anywhere
    FROM votes)
GROUP BY target"""

LABEL_BALANCE = f"""
SELECT target, label_class, count(*) AS corpus_rows, count(DISTINCT id) AS distinct_comments,
    count(*) / (SELECT count(*) FROM {LABELED_PAIRS}) AS class_share,
    count(*) FILTER (NOT {IS_SCORABLE}) AS dropped_rows
FROM (SELECT id, body, {_BY_TARGET} FROM {LABELED_PAIRS}) GROUP BY target, label_class"""
