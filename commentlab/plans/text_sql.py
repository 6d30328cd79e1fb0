"""DuckDB reference queries for ``plans.text``."""

from commentlab.plans.shared_sql import SCORABLE_COMMENTS, analyzed

CLEAN_TEXT = f"SELECT id, retrieved_on, cleaned FROM {analyzed('comments')}"

CLEANING_STEPS = f"""
SELECT id, retrieved_on, lowered, evened, unlinked, cleaned, words FROM {analyzed("comments")}"""

TOKENIZE_COMMENTS = f"SELECT id, retrieved_on, tokens FROM {analyzed('comments')}"

NGRAM_STRINGS = f"""
SELECT id, retrieved_on, array_to_string(tokens, ' ') AS parsed_text,
    array_to_string(unigrams, ' ') AS unigrams, array_to_string(bigrams, ' ') AS bigrams,
    array_to_string(trigrams, ' ') AS trigrams
FROM {analyzed("comments")}"""

SANITIZE_COMMENTS = f"SELECT id, retrieved_on, terms FROM {analyzed('comments')}"

DROP_SARCASM_AND_QUOTES = f"SELECT * FROM {SCORABLE_COMMENTS}"

FILTER_DROP_REPORT = r"""
SELECT forum, outcome, count(*) AS comments,
    count(*) / sum(count(*)) OVER (PARTITION BY forum) AS forum_share
FROM (
    SELECT forum, CASE WHEN body IS NULL THEN 'null_body'
        WHEN body LIKE '&gt%' THEN 'quote'
        WHEN regexp_matches(body, '(^|[ \t\n\r])/s($|[^A-Za-z0-9])') THEN 'sarcasm_tag'
        WHEN body LIKE '%/s%' THEN 'other_slash_s' ELSE 'kept' END AS outcome
    FROM comments)
GROUP BY forum, outcome"""

CLEANING_LOSS_REPORT = f"""
SELECT forum, count(*) AS comments, sum(length(evened))::BIGINT AS chars,
    count(*) FILTER (unlinked <> evened) AS link_comments,
    sum(length(evened) - length(unlinked))::BIGINT AS link_chars,
    count(*) FILTER (cleaned <> unlinked) AS url_comments,
    sum(length(unlinked) - length(cleaned))::BIGINT AS url_chars,
    count(*) FILTER (len(tokens) = 0) AS tokenless_comments
FROM {analyzed("comments")} WHERE body IS NOT NULL GROUP BY forum"""
