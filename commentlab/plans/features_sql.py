"""DuckDB SQL equivalents of the queries in ``plans.features``."""

from commentlab.plans.shared_sql import (
    CREATED_MONTH,
    LABELED_PAIRS,
    SCORABLE_COMMENTS,
    TERM_COUNTS,
    analyzed,
    label_class_sql,
    numbered_terms_sql,
)

TERM_POLARITY_COUNTS = f"""
SELECT term, count(*) AS doc_freq, count(*) FILTER (judged = 'positive') AS pos_docs,
    count(*) FILTER (judged = 'negative') AS neg_docs,
    count(*) FILTER (judged = 'neutral') AS neutral_docs,
    count(*) FILTER (judged = 'invalid') AS invalid_docs
FROM (SELECT {label_class_sql("label")} AS judged, unnest(list_distinct(terms)) AS term
      FROM {analyzed(LABELED_PAIRS)})
GROUP BY term HAVING doc_freq >= 10"""

FIT_VOCABULARY = f"""
SELECT term, (row_number() OVER (ORDER BY term_freq DESC, term) - 1)::INT AS idx,
    doc_freq, term_freq
FROM {TERM_COUNTS} WHERE doc_freq >= 10 QUALIFY idx < 262144"""

BINARY_FEATURES = f"""
WITH pairs AS {numbered_terms_sql(LABELED_PAIRS)}, vocabulary AS ({FIT_VOCABULARY})
SELECT id, retrieved_on, label, (SELECT count(*) FROM vocabulary)::INT AS vector_size,
    coalesce(found, []) AS indices
FROM pairs LEFT JOIN (
    SELECT row_no, list(idx ORDER BY idx) AS found
    FROM (SELECT row_no, unnest(list_distinct(terms)) AS term FROM pairs)
    JOIN vocabulary USING (term) GROUP BY row_no) USING (row_no)"""

VOCABULARY_COVERAGE = f"""
WITH texts AS {numbered_terms_sql(SCORABLE_COMMENTS)}, vocabulary AS ({FIT_VOCABULARY})
SELECT {CREATED_MONTH} AS created_month, count(*) AS comments,
    coalesce(sum(held), 0)::BIGINT AS terms, coalesce(sum(known), 0)::BIGINT AS known_terms,
    sum(known) / sum(held) AS coverage, count(*) FILTER (coalesce(known, 0) = 0) AS blind_comments
FROM texts LEFT JOIN (
    SELECT row_no, count(*) AS held, count(idx) AS known
    FROM (SELECT row_no, unnest(list_distinct(terms)) AS term FROM texts)
    LEFT JOIN vocabulary USING (term) GROUP BY row_no) USING (row_no)
GROUP BY created_month"""

VOCABULARY_SIZE_BY_MIN_ROWS = f"""
WITH pairs AS {numbered_terms_sql(LABELED_PAIRS)}, counts AS {TERM_COUNTS},
commonest AS (
    SELECT row_no, max(doc_freq) AS doc_freq
    FROM (SELECT row_no, unnest(terms) AS term FROM pairs) JOIN counts USING (term) GROUP BY row_no)
SELECT min_rows,
    (SELECT count(*) FROM counts WHERE doc_freq >= min_rows) AS vocabulary_size,
    (SELECT coalesce(sum(doc_freq), 0) FROM counts WHERE doc_freq >= min_rows)::BIGINT
        AS feature_ones,
    (SELECT count(*) FROM pairs) - (SELECT count(*) FROM commonest WHERE doc_freq >= min_rows)
        AS empty_rows
FROM (SELECT unnest([1, 2, 5, 10, 20, 50, 100]) AS min_rows)"""
