"""DuckDB reference SQL for the columns of ``queries`` that have an exact expected value."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_VERBATIM_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _build_ngram_subquery(
    table: str, key_col: str, words_expr: str, ngram_size: int
) -> str:
    """Build a subquery of each ``word``, its 0-based ``place`` and the n-gram (``run``) it starts."""
    return f"""(
        SELECT *, list(word) OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
        ) AS run
        FROM (
            SELECT {key_col}, row_no, len(words) AS n_words, unnest(words) AS word,
                unnest(range(len(words))) AS place
            FROM (SELECT {key_col}, row_number() OVER () AS row_no, {words_expr} AS words FROM {table})))"""


def _count_matches(pattern: str, condition: str) -> str:
    return f"len([m FOR m IN regexp_extract_all(coalesce(text, ''), '{pattern}') IF {condition}])"


BENCHMARK_CONTAMINATION = f"""
WITH windows AS (
    SELECT item_id, run FROM {_build_ngram_subquery("benchmark", "item_id", _NORMALISED_WORDS, 10)}
    WHERE len(run) = least(n_words, 10)),
starts AS (
    SELECT doc_id, place, run, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS length
    FROM {_build_ngram_subquery("documents", "doc_id", _NORMALISED_WORDS, 10)}),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + length)) AS hit
    FROM starts JOIN windows ON starts.run[1:length] = windows.run AND length = len(windows.run))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len({_NORMALISED_WORDS}) AS n_words FROM documents)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

SOURCE_MIX = f"""
WITH RECURSIVE sized AS (SELECT doc_id, source, len({_VERBATIM_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source),
levels (step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT sum(if(level * weight > 3 * source_size, -2, 1) * source_size)
            / sum(if(level * weight > 3 * source_size, 0, weight))
        FROM sources)
    FROM levels WHERE step <= (SELECT count(*) FROM sources))
SELECT doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT arg_max(level, step) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

LICENSE_REPORT = f"""
WITH places AS (
    SELECT doc_id, place, CASE WHEN run[1:2] = ['cc', 'by'] THEN 'cc-by'
        WHEN run = ['general', 'public', 'license'] THEN 'gpl'
        WHEN run = ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM {_build_ngram_subquery("documents", "doc_id", _NORMALISED_WORDS, 3)} WHERE label IS NOT NULL)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len({_NORMALISED_WORDS}) AS n_words FROM documents)
LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words"""

_DIGITS = "regexp_extract_all(reverse(m), '[0-9]')::INT[]"
_LUHN_SUM = f"list_sum([if(i % 2 = 1, d, 2 * d % 10 + d // 5) FOR d, i IN {_DIGITS}])"
_EMAIL_COUNT = _count_matches(
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "true"
)
_IP_COUNT = _count_matches(
    r"[0-9]+(\.[0-9]+){3}", "list_max(string_split(m, '.')::DOUBLE[]) <= 255"
)
_CARD_COUNT = _count_matches(
    "[0-9]([ -]?[0-9])+", f"len({_DIGITS}) BETWEEN 13 AND 19 AND {_LUHN_SUM} % 10 = 0"
)
_PHONE_COUNT = _count_matches(
    r"\+[0-9][ ().0-9-]+[0-9]", f"len({_DIGITS}) BETWEEN 9 AND 15"
)

PERSONAL_DATA_REPORT = f"""
SELECT doc_id, {_EMAIL_COUNT} AS n_email, {_IP_COUNT} AS n_ip, {_CARD_COUNT} AS n_card, {_PHONE_COUNT} AS n_phone
FROM documents"""

REPEATED_PASSAGES = f"""
WITH windows AS (
    SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated
    FROM {_build_ngram_subquery("documents", "doc_id", _VERBATIM_WORDS, 13)}),
words AS (
    SELECT doc_id, place, word,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM windows)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN words USING (doc_id) GROUP BY doc_id"""
