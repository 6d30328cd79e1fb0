"""Test ingestion of raw files into Parquet. The malformed lines are synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from commentlab.jobs import ingest
from commentlab.operators.field_profile import profile_fields
from commentlab.plans.shared_sql import (
    COMMENT_COLUMNS,
    PARSED_COMMENT_DUMP,
    PARSED_LABEL_DUMP,
)
from commentlab.sources.tables import create_small_dataframe
from tests.sample_site import restore_files, write_lines
from tests.support import (
    Interrupted,
    assert_matches_sql,
    assert_same_rows,
    get_file_stats,
    collect_sorted_rows,
    settings,
    stop_before_finishing,
)


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def raw(tmp_path):
    comment_lines = [
        '{"id":"a","body":"Hi there"}',
        '{"id":"b"}',
        '{"id":"c',
        '{"id":"b"}',
    ]
    return (
        write_lines(tmp_path / "raw-comments/dump.json.bz2", comment_lines),
        write_lines(
            tmp_path / "raw-labels/labels.csv", ["Key,Main,B,C", "a,1", "b,0", "z,1"]
        ),
    )


def test_comment_ingestion_matches_duckdb(spark, data_dir, tmp_path):
    raw_dir = restore_files(data_dir, "comment_lines", tmp_path)
    comments_df = ingest.ingest_comments(spark, raw_dir, f"{tmp_path}/copy").rows.drop(
        "further_fields"
    )
    assert_matches_sql(
        comments_df,
        data_dir,
        f"SELECT {COMMENT_COLUMNS}, bad_line FROM {PARSED_COMMENT_DUMP}",
    )


def test_label_ingestion_matches_duckdb(spark, data_dir, tmp_path):
    raw_dir = restore_files(data_dir, "label_lines", tmp_path)
    labels_df = ingest.ingest_labels(spark, raw_dir, f"{tmp_path}/copy").rows
    assert_matches_sql(labels_df, data_dir, f"SELECT * FROM {PARSED_LABEL_DUMP}")


def test_preserves_nested_and_extra_fields(spark, tmp_path):
    posts = [
        {
            "id": "a",
            "media": {"kind": "clip", "width": "640", "fps": 25},
            "tags": ["x", {"y": 1}],
        },
        {"id": "b", "media": {"width": 1.5}, "pinned": False},
        {"id": "c", "media": "none"},
    ]
    raw_dir = write_lines(tmp_path / "raw/posts.json.bz2", map(json.dumps, posts))
    submissions_df = ingest.ingest_submissions(spark, raw_dir, f"{tmp_path}/copy").rows
    assert_same_rows(
        submissions_df.select("id", "media", "further_fields"),
        [
            ("a", ("clip", 640, {"fps": "25"}), {"tags": '["x",{"y":1}]'}),
            ("b", (None, None, {}), {"pinned": "false"}),
            ("c", None, {}),
        ],
    )


def test_field_profile_handles_duplicate_keys_and_oversized_numbers(spark):
    lines = [
        '{"id":"b","only_here":2,"awards":{"k":"x","k":2}}',
        f'{{"id":"{{}}","big":{"9" * 1_200},"list":[1e400,null,1]}}',
    ]
    assert_same_rows(
        profile_fields(create_small_dataframe(spark, list(zip(lines)), "line string")),
        [
            ("id", "string", 2, 2),
            ("only_here", "bigint", 1, 1),
            ("awards", "struct", 1, 1),
            ("awards.k", "bigint", 1, 1),
            ("big", "double", 1, 1),
            ("list", "array", 1, 1),
            ("list[]", "double", 3, 2),
        ],
    )


def test_writes_extra_fields_to_corpus_as_typed_parquet_columns(spark, raw, tmp_path):
    posts = [
        {
            "id": "a",
            "awards": {"stars": 2, "kinds": []},
            "ratio": 1,
            "edited": False,
            "Label": {},
        },
        {
            "id": "b",
            "awards": {"kinds": ["x"]},
            "ratio": 0.5,
            "edited": 17,
            "a b": [{"on": True}],
        },
    ]
    write_lines(f"{raw[0]}/dump.json.bz2", map(json.dumps, posts))
    ingest.prepare(
        spark, *raw, f"{tmp_path}/work", raw_format=ingest.RawFormat(typed_fields=True)
    )
    corpus_df = spark.read.parquet(f"{tmp_path}/work/corpus/current")
    assert_same_rows(
        corpus_df.select(
            "label", "awards.kinds", "awards.stars", "ratio", "edited", "Label_", "a_b"
        ),
        [
            ("1", [], 2, 1.0, "false", "{}", None),
            ("0", ["x"], None, 0.5, "17", None, [(True,)]),
        ],
    )


def test_ingest_json_infers_schema(spark, tmp_path):
    raw_dir = write_lines(
        tmp_path / "raw/a.json.bz2", ['{"a":1}', '{"a":2.5,"b":{"c":[true]}}']
    )
    assert ingest.ingest_json(spark, raw_dir, f"{tmp_path}/copy").rows.dtypes == [
        ("a", "double"),
        ("b", "struct<c:array<boolean>>"),
    ]


def test_rerun_reuses_existing_output_unless_refreshed(spark, raw, tmp_path):
    ingest.ingest_comments(spark, raw[0], f"{tmp_path}/copy")
    write_lines(f"{raw[0]}/dump.json.bz2", ['{"id":"changed"}'])
    assert ingest.ingest_comments(spark, raw[0], f"{tmp_path}/copy").rows.count() == 4
    assert (
        ingest.ingest_comments(
            spark, raw[0], f"{tmp_path}/copy", refresh=True
        ).rows.count()
        == 1
    )


def test_restart_reruns_only_incomplete_stage(spark, raw, tmp_path, monkeypatch):
    work_dir = f"{tmp_path}/work"
    missing_dir = f"{tmp_path}/gone"
    with stop_before_finishing(monkeypatch, "/corpus/"), pytest.raises(Interrupted):
        ingest.prepare(spark, *raw, work_dir)
    stats_before = get_file_stats(work_dir)
    assert collect_sorted_rows(
        ingest.prepare(spark, missing_dir, missing_dir, work_dir).report()
    ) == [
        ("comments", "reused", 4, 2, None),
        ("corpus", "built", 3, 2, 5),
        ("labels", "reused", 3, 3, None),
    ]
    assert stats_before.items() <= get_file_stats(work_dir).items()
    assert not ingest.prepare(spark, missing_dir, missing_dir, work_dir).corpus.built


def test_rebuilds_corpus_after_input_refresh(spark, raw, tmp_path):
    work_dir = f"{tmp_path}/work"
    ingest.prepare(spark, *raw, work_dir)
    write_lines(f"{raw[1]}/more.csv", ["header", "a,-1"])
    ingest.ingest_labels(spark, raw[1], f"{work_dir}/labels", refresh=True)
    corpus = ingest.prepare(spark, *raw, work_dir).corpus
    assert corpus.built and corpus.rows.filter(col("id") == "a").count() == 2


def test_sanitize_dump_counts_malformed_lines(spark, tmp_path):
    lines = [
        '{"body":"Hi, you","id":"a"}',
        "",
        "busy",
        '{"body":"--"}',
        '{"id":"c"}',
        "[1]",
    ]
    raw_dir = write_lines(tmp_path / "raw/dump.json", lines)
    result = ingest.sanitize_dump(spark, raw_dir, f"{tmp_path}/terms")
    assert result.broken_lines == 2
    assert_same_rows(
        result.rows,
        [
            ("a", "Hi, you", ["hi", ",", "you", "hi", "you"]),
            (None, "--", []),
            ("c", None, None),
        ],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        ingest.sanitize_dump(spark, raw_dir, f"{tmp_path}/terms")


@pytest.mark.parametrize("lines, broken", [([], 0), ([""], 0), (["busy"], 1)])
def test_sanitize_dump_with_no_valid_records(spark, tmp_path, lines, broken):
    raw_dir = write_lines(tmp_path / "raw/dump.json", lines)
    result = ingest.sanitize_dump(spark, raw_dir, f"{tmp_path}/terms")
    assert (result.rows.count(), result.broken_lines) == (0, broken)
