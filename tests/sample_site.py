"""Small test datasets. All posts, names and labels are synthetic, and many are malformed."""

import bz2
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from commentlab.sources.tables import SCHEMAS

EDGE_CASE_BODIES = [
    None,
    "",
    " \t\n",
    "[deleted]",
    "?!",
    "- -- ***",
    "'",
    "great'!' '!day",
    "sure, great /s",
    "see /r/stars, so bad",
    "/so great",
    "great /S",
    "&gt; bad\n\ngreat",
    " &gt; bad",
    "not_bad and not bad, not bad",
    "a_b c a b_c",
    "[a](x) and [b](y) great (really) end",
    "awww so great https://example.org/x, www.example.net",
    "ÉTÉ Straße great　😂 𝒜b café",
    "huge",
    "tiny",
    "great day " * 3_000 + "but the end is bad",
]

EDGE_CASE_LABELS = [
    " 1",
    "+1",
    "-01",
    "001\t",
    "-99",
    "9" * 40,
    "-0",
    "1.0",
    "- 1",
    "n/a",
    "",
    None,
]

EDGE_CASE_JSON_LINES = [
    "",
    "   ",
    "\t",
    "503",
    "null",
    '"timeout"',
    "<html>busy</html>",
    "{}",
    '[{"id":"in-a-list"}]',
    '{"id":"cut","body":"never clo',
    '{"id":"junk-after"} x',
    '{"id":"one"}{"id":"two"}',
    '{"id":"one"},{"id":"two"}',
    '{"id":"one"}]',
    "{'id':'single-quotes'}",
    ' {"id":"padded","retrieved_on":"7","score":"-3","created_utc":"+4"} ',
    '{"id":12,"body":true,"author":2.5,"retrieved_on":1,"score":2.5,"ID":"other"}',
    '{"id":"big","retrieved_on":9223372036854775807,"score":9223372036854775808}',
    '{"id":"escapes","body":"caf\\u00e9 \\ud83d\\ude02\\n\\"q\\" a\\/b","retrieved_on":2}',
    '{"body":"no id","retrieved_on":3,"score":false}',
    '{"id":"no-time","body":null,"ratio":1.0,"mixed":{"below":1},"void":null}',
    '{"id":"deep","retrieved_on":4,"ratio":2,"mixed":5,"tags":[[1,null],[]],"a":{"b":{"c":[{}]}}}',
]

EDGE_CASE_CSV_LINES = [
    "",
    "  ",
    "c1",
    "c2,1,0,-1,extra",
    '"c3","-1","",""',
    'c4,"1,0","say ""0""", 1 ',
    ",1,1,1",
    ",,,",
    "#c5,1,0,0",
    "input_id,label,label_b,label_c",
    'new1,back\\slash,"\\",0',
]

_WORDS = "the a day town plan not very great bad".split()
_SENTIMENT_WORD_BY_LABEL = {"1": "great", "-1": "bad", "0": "plan"}


def comment(id, body, retrieved_on=1, **fields):
    return {
        "id": id,
        "body": body,
        "created_utc": 0,
        "retrieved_on": retrieved_on,
        **fields,
    }


def label(input_id, label, label_b=None, label_c=None):
    return {
        "input_id": input_id,
        "label": label,
        "label_b": label_b,
        "label_c": label_c,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder, **tables):
    """Write every table in SCHEMAS to Parquet. Tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        table = make_arrow_table(table_name, tables.get(table_name, []))
        pq.write_table(table, f"{folder}/{table_name}.parquet", row_group_size=1_000)
    return str(folder)


def write_lines(path, lines):
    """Write lines to a file, compressing `.bz2` paths, and return the parent directory."""
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(bz2.compress(content) if path.suffix == ".bz2" else content)
    return str(path.parent)


def restore_files(data_dir, table_name, folder):
    """Recreate the source files from a table of raw lines and return their directory."""
    lines_by_file = {}
    for row in (
        pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("line_id").to_pylist()
    ):
        lines_by_file.setdefault(row["file_name"], []).append(row["line"])
    for file_name, lines in lines_by_file.items():
        write_lines(f"{folder}/{table_name}/{file_name}", lines)
    return f"{folder}/{table_name}"


def make_separable_data(rows_per_class=40):
    """Build comments and labels where a single word determines each comment's class."""
    indices = range(rows_per_class)
    examples = [
        (f"{word}{i}", sentiment, word)
        for sentiment, word in _SENTIMENT_WORD_BY_LABEL.items()
        for i in indices
    ]
    return {
        "comments": [comment(id, f"{word} work") for id, _, word in examples],
        "comment_labels": [
            label(id, sentiment, sentiment, "0") for id, sentiment, _ in examples
        ],
    }


def awkward():
    """Build edge-case tables with nulls, duplicates, ties, extreme values and key skew.

    A single hot key accounts for a third of the comment rows.
    """
    rng = random.Random(7)
    comments, labels = _make_comments_and_labels(rng)
    return {
        "comments": comments,
        "comment_labels": labels,
        "submissions": _make_submissions(),
        "comment_lines": _number_lines(
            {"comments.json.bz2": _make_comment_dump(comments)}
        ),
        "submission_lines": _number_lines(
            {"submissions.json.bz2": _make_submission_dump()}
        ),
        "label_lines": _number_lines(_make_label_files(rng)),
        **_make_model_tables(rng),
    }


def _generate_text(rng, sentiment):
    words = [
        *rng.choices(_WORDS, k=rng.randint(1, 8)),
        _SENTIMENT_WORD_BY_LABEL[sentiment],
    ]
    return " ".join(word + rng.choice(["", "", "", "", ",", "!"]) for word in words)


def _make_comments_and_labels(rng):
    comments, labels = [], []
    for i in range(160):
        id, sentiment = f"c{i}", rng.choice(list(_SENTIMENT_WORD_BY_LABEL))
        body = (
            EDGE_CASE_BODIES[i]
            if i < len(EDGE_CASE_BODIES)
            else _generate_text(rng, sentiment)
        )
        row = comment(
            id,
            body,
            retrieved_on=100,
            created_utc=rng.choice(
                [-1, 0, 1_706_745_599, 1_706_745_600, 1_709_251_199]
            ),
            forum=rng.choice([None, "", "news", "News"]),
            author_flair=rng.choice(
                [None, "", " ", "Île Nord", " ÎLE NORD ", "\tport"]
            ),
            thread_id=rng.choice([None, "t1", "t1", "t2", "t3", "T3", "orphan"]),
            score=rng.choice([None, -2, 0, 5]),
            parent_id=[None, "hot", "gone", id, f"c{i // 3}"][i % 5],
        )
        comments.append(row)
        if i % 9 == 0:
            comments.append(row)
        if i % 7 == 0:
            edited_body = rng.choice(EDGE_CASE_BODIES[:-1])
            comments.append(
                {**row, "retrieved_on": 200, "body": edited_body, "thread_id": "t2"}
            )
        if i < 130:
            labels.append(
                label(
                    id,
                    sentiment,
                    rng.choice(list(_SENTIMENT_WORD_BY_LABEL)),
                    rng.choice(EDGE_CASE_LABELS),
                )
            )
        if i % 4 == 0:
            labels.append(label(id, *rng.choices(EDGE_CASE_LABELS, k=3)))
    comments += [comment("hot", "Very great plan!", forum="news", thread_id="t1")] * 100
    labels += [
        label("hot", "1", "0", "-1"),
        label(None, "1"),
        label("C1", "1"),
        label("c1 ", "1"),
    ]
    labels += [
        label("c40", sentiment) for sentiment in _SENTIMENT_WORD_BY_LABEL
    ] * 8 + [label("new2", "-1")]
    rng.shuffle(comments)
    return comments, labels


def _make_submissions():
    def make_submission(id, retrieved_on, title, score):
        return {"id": id, "retrieved_on": retrieved_on, "title": title, "score": score}

    return [
        *[make_submission("t1", 1, "A great day /s", 5)] * 2,
        make_submission("t2", 2, None, None),
        make_submission("t2", 1, "An outdated title", 9),
        make_submission("t3", 1, "&gt; not bad", 5),
        make_submission("unanswered", 1, "", 0),
    ]


def _make_comment_dump(comments):
    refetched_comments = [
        {**row, "body": f"edit {i} is great", "retrieved_on": (50, 100, 300)[i % 3]}
        for i, row in enumerate(comments[:60])
    ]
    new_comments = [
        comment(f"new{i % 40}", f"{_WORDS[i % 9]} news {i}", 300) for i in range(50)
    ]
    return [*map(json.dumps, refetched_comments + new_comments), *EDGE_CASE_JSON_LINES]


def _make_submission_dump():
    media = [
        None,
        "none",
        3,
        [],
        {},
        {"kind": "video", "width": "640", "more": 1},
        {"width": 1.5},
    ]
    posts = [
        {"id": f"s{i}", "title": "", "media": value} for i, value in enumerate(media)
    ]
    return [*map(json.dumps, posts), *EDGE_CASE_JSON_LINES]


def _make_label_files(rng):
    header = "input_id,label,label_b,label_c"
    label_lines = [
        f"new{i},{rng.choice(list(_SENTIMENT_WORD_BY_LABEL))},0,1" for i in range(40)
    ]
    return {
        "a.csv": ["", " ", header, *EDGE_CASE_CSV_LINES],
        "b.csv": [header, *label_lines],
        "c.csv": [header],
    }


def _number_lines(lines_by_file):
    lines = [
        (name, line) for name, content in lines_by_file.items() for line in content
    ]
    rows = [
        {"line_id": i, "file_name": name, "line": line}
        for i, (name, line) in enumerate(lines)
    ]
    return rows[::-1]


def _make_model_tables(rng):
    model_rows = [
        (-1, "positive", 0.0, 0.5),
        (2, "negative", -0.3, 0.5),
        (5, "positive", -0.25, 0.35),
        (6, "Positive", 1.0, 0.5),
        (7, "negative", 0.25, 0.55),
        (9, "Positive", -1.0, 0.5),
    ]
    terms = [
        *_WORDS,
        "!",
        "not_bad",
        "a_b_c",
        "very_great",
        "great_day_but",
        "été",
        "a b",
        "",
    ]
    weights = [
        {
            "model_id": model_id,
            "term": term,
            "weight": rng.choice([-0.5, 0.0, 0.1, 0.2, 0.3, 0.3]),
        }
        for model_id in (2, 5, 6, 7, 99)
        for term in rng.sample(terms, 15)
    ]
    weights += [
        {"model_id": 5, "term": "huge", "weight": 900.0},
        {"model_id": 5, "term": "tiny", "weight": -900.0},
    ]
    columns = ("model_id", "polarity", "intercept", "threshold")
    return {
        "saved_models": [dict(zip(columns, row)) for row in model_rows],
        "model_terms": weights,
    }
