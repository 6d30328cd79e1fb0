"""Shared DuckDB SQL fragments for the ``*_sql`` modules.

Each rule is implemented as simply as possible and independently of the Spark code, so the two
implementations can be validated against each other.
"""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
MARKDOWN_LINK_PATTERN = r"(\[.*\])(\(.*\))"
URL_PATTERN = r"((https?://)?www.\S+)|(https?://\S+)"
PUNCTUATION_PATTERN = "[!.,?;:]"

_PREFIX = r"regexp_extract(w, '^([^\p{L}\p{N}]*)[\p{L}\p{N}]', 1)"
_CORE = r"regexp_extract(w, '[\p{L}\p{N}](?:.*[\p{L}\p{N}])?')"
_SUFFIX = r"regexp_extract(w, '[^\p{L}\p{N}]*$')"
_WORD_TOKENS = f"""regexp_extract_all({_PREFIX}, '{PUNCTUATION_PATTERN}')
    || [regexp_replace({_PREFIX}, '[^'']', '', 'g') || {_CORE}
        || regexp_replace({_SUFFIX}, '[^'']', '', 'g')]
    || regexp_extract_all({_SUFFIX}, '{PUNCTUATION_PATTERN}')"""

# Text processing stages in dependency order. "slots" is the token list with punctuation nulled.
_STAGES = {
    "evened": f"regexp_replace(lowered, '{WHITESPACE_PATTERN}', ' ', 'g')",
    "unlinked": rf"regexp_replace(evened, '{MARKDOWN_LINK_PATTERN}', '\1', 'g')",
    "cleaned": f"regexp_replace(unlinked, '{URL_PATTERN}', '', 'g')",
    "words": "[w FOR w IN string_split(cleaned, ' ') IF w <> '']",
    "tokens": f"[t FOR t IN flatten([{_WORD_TOKENS} FOR w IN words]) IF t <> '']",
    "slots": f"[if(regexp_full_match(t, '{PUNCTUATION_PATTERN}'), NULL, t) FOR t IN tokens]",
    "runs": "if(slots IS NULL, NULL, list_zip(slots, slots[2:], slots[3:]))",
    "unigrams": "[g FOR g IN slots IF g NOTNULL]",
    "bigrams": "[g FOR g IN [r[1] || '_' || r[2] FOR r IN runs] IF g NOTNULL]",
    "trigrams": "[g FOR g IN [r[1] || '_' || r[2] || '_' || r[3] FOR r IN runs] IF g NOTNULL]",
    "terms": "tokens || unigrams || bigrams || trigrams",
}


def analyzed(source: str, text_column: str = "body") -> str:
    """Build a subquery adding a column per stage, ``lowered`` through ``terms``, to ``source``."""
    query = f"(SELECT *, lower({text_column}) AS lowered FROM {source})"
    for name, expression in _STAGES.items():
        query = f"(SELECT *, {expression} AS {name}\nFROM {query})"
    return query


def label_class_sql(label_column: str) -> str:
    """Build an expression that maps a raw label to its class."""
    number_expr = (
        rf"regexp_extract({label_column}, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1)"
    )
    return f"""CASE WHEN coalesce({number_expr}, '') = '' THEN 'invalid'
        WHEN TRY_CAST({number_expr} AS DOUBLE) = 1 THEN 'positive'
        WHEN TRY_CAST({number_expr} AS DOUBLE) = -1 THEN 'negative' ELSE 'neutral' END"""


def model_scores_sql(texts: str, models: str) -> str:
    """Build a subquery scoring ``texts`` with each model. Requires ``row_no`` and ``terms``."""
    return f"""(
        SELECT t.* EXCLUDE (terms), m.polarity,
            round(m.intercept + coalesce(s.total, 0), 9) AS margin,
            1 / (1 + exp(-margin)) AS probability,
            CAST(probability > m.threshold AS INT) AS flagged
        FROM (SELECT *, unnest((SELECT list(model_id) FROM {models})) AS model_id FROM {texts}) t
        JOIN {models} m USING (model_id)
        LEFT JOIN (
            SELECT row_no, model_id, sum(weight) AS total
            FROM (SELECT row_no, unnest(list_distinct(terms)) AS term FROM {texts})
            JOIN model_terms USING (term) GROUP BY ALL) s USING (row_no, model_id))"""


def sentiment_scores_sql(texts: str) -> str:
    """Build a subquery adding the current positive and negative model scores to ``texts``."""
    return f"""(
        SELECT t.* EXCLUDE (terms), s.* EXCLUDE (row_no) FROM {texts} t LEFT JOIN (
            SELECT row_no,
                max(probability) FILTER (polarity = 'positive') AS pos_probability,
                max(probability) FILTER (polarity = 'negative') AS neg_probability,
                max(flagged) FILTER (polarity = 'positive') AS pos,
                max(flagged) FILTER (polarity = 'negative') AS neg
            FROM {model_scores_sql(texts, CURRENT_MODELS)} GROUP BY row_no) s USING (row_no))"""


def numbered_terms_sql(source: str, text_column: str = "body") -> str:
    """Build a materialized CTE body that adds ``row_no`` and ``terms`` to ``source``."""
    intermediate_columns = ", ".join(["lowered", *_STAGES][:-1])
    return f"""MATERIALIZED (
        SELECT row_number() OVER () AS row_no, * EXCLUDE ({intermediate_columns})
        FROM {analyzed(source, text_column)})"""


def json_text(path: str) -> str:
    """Build an expression that extracts a field of the JSON ``record`` as a string."""
    return f"json_extract_string(record, '$.{path}')"


def json_integer(path: str) -> str:
    """Build an expression that extracts a field of the JSON ``record`` as a 64-bit integer.

    Accepts quoted and unquoted integers. Any other value becomes null.
    """
    return f"TRY_CAST(nullif(regexp_extract({json_text(path)}, '^-?[0-9]+$'), '') AS BIGINT)"


def json_records(lines_table: str) -> str:
    """Build a subquery that classifies each non-blank line as a ``record`` or a ``bad_line``."""
    return f"""(
        SELECT *, CASE WHEN json_valid(line) THEN
                CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS record,
            CASE WHEN record IS NULL THEN line END AS bad_line
        FROM {lines_table} WHERE trim(line, ' ') <> '')"""


IS_SCORABLE = "coalesce(body NOT LIKE '%/s%' AND body NOT LIKE '&gt%', false)"
SCORABLE_COMMENTS = f"(SELECT * FROM comments WHERE {IS_SCORABLE})"
LABELED_PAIRS = "(SELECT * FROM comment_labels JOIN comments ON input_id = id)"
CREATED_DAY = "(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INT))"
CREATED_MONTH = f"strftime({CREATED_DAY}, '%Y-%m')"

SENTIMENT_MODELS = (
    "(SELECT * FROM saved_models WHERE polarity IN ('positive', 'negative'))"
)
CURRENT_MODELS = f"""(
    SELECT * FROM {SENTIMENT_MODELS}
    QUALIFY model_id = max(model_id) OVER (PARTITION BY polarity))"""

TERM_COUNTS = f"""(
    WITH corpus AS {numbered_terms_sql(LABELED_PAIRS)}
    SELECT term, count(DISTINCT row_no) AS doc_freq, count(*) AS term_freq
    FROM (SELECT row_no, unnest(terms) AS term FROM corpus) GROUP BY term)"""

COMMENT_COLUMNS = "id, body, author, author_flair, forum, thread_id, parent_id, created_utc, retrieved_on, score"

PARSED_COMMENT_DUMP = f"""(
    SELECT line_id, file_name, {json_text("id")} AS id, {json_text("body")} AS body,
        {json_text("author")} AS author, {json_text("author_flair")} AS author_flair,
        {json_text("forum")} AS forum, {json_text("thread_id")} AS thread_id,
        {json_text("parent_id")} AS parent_id, {json_integer("created_utc")} AS created_utc,
        {json_integer("retrieved_on")} AS retrieved_on, {json_integer("score")} AS score, bad_line
    FROM {json_records("comment_lines")})"""

PARSED_LABEL_DUMP = """(
    SELECT cells[1] AS input_id, cells[2] AS label, cells[3] AS label_b, cells[4] AS label_c FROM (
        SELECT list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda c: nullif(CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
        ) AS cells
        FROM label_lines WHERE trim(line, ' ') <> ''
        QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)))"""
