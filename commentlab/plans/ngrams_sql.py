"""DuckDB SQL equivalents of ``plans.ngrams``, with exact counts for its approximate queries."""

from commentlab.plans.shared_sql import (
    CREATED_MONTH,
    IS_SCORABLE,
    SCORABLE_COMMENTS,
    analyzed,
)

_NGRAM_OCCURRENCES = f"""(
    SELECT row_no, forum, month, scorable, n, unnest(ngrams) AS ngram FROM (
        SELECT row_no, forum, {CREATED_MONTH} AS month, {IS_SCORABLE} AS scorable,
            unnest([1, 2, 3]) AS n, unnest([unigrams, bigrams, trigrams]) AS ngrams
        FROM {analyzed("(SELECT row_number() OVER () AS row_no, * FROM comments)")}))"""

CORPUS_NGRAM_COUNTS = f"""
SELECT n, ngram, count(DISTINCT row_no) AS doc_freq, count(*) AS occurrences
FROM {_NGRAM_OCCURRENCES} GROUP BY n, ngram HAVING doc_freq >= 10"""

TOP_NGRAMS_BY_FORUM = f"""
SELECT c.forum, n,
    row_number() OVER (PARTITION BY c.forum, n ORDER BY doc_freq DESC, ngram)::INT AS place,
    ngram, doc_freq, doc_freq / comments AS doc_share
FROM (SELECT forum, n, ngram, count(DISTINCT row_no) AS doc_freq
      FROM {_NGRAM_OCCURRENCES} WHERE scorable GROUP BY ALL) c
JOIN (SELECT forum, count(*) AS comments FROM {SCORABLE_COMMENTS} GROUP BY forum) f
    ON c.forum IS NOT DISTINCT FROM f.forum
QUALIFY place <= 20"""

EXACT_DISTINCT_NGRAMS = f"""
SELECT coalesce(month, 'all') AS period, n, count(*) AS occurrences,
    count(DISTINCT ngram) AS distinct_ngrams
FROM {_NGRAM_OCCURRENCES} GROUP BY GROUPING SETS ((month, n), (n))"""

EXACT_NGRAM_USES = f"""
SELECT n, ngram, count(*) AS occurrences, sum(count(*)) OVER (PARTITION BY n)::BIGINT AS total
FROM {_NGRAM_OCCURRENCES} GROUP BY n, ngram"""
