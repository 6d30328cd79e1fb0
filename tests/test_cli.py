"""End-to-end CLI tests, from raw file ingestion to scoring."""

import json

import pytest

from commentlab.cli import main
from commentlab.jobs.merge import CommentStore
from commentlab.plans.catalog import get_named_queries
from commentlab.sources.models import load_models, read_model_tables, save_models
from commentlab.sources.tables import read_table
from tests import sample_site
from tests.sample_site import comment, write_lines
from tests.support import assert_same_rows, collect_sorted_rows


def run(*words, **options):
    option_pairs = [
        (f"--{name.replace('_', '-')}", str(value)) for name, value in options.items()
    ]
    main([*words, *(arg for pair in option_pairs for arg in pair)])


@pytest.fixture
def raw(spark, tmp_path):
    tables = sample_site.make_separable_data()
    records = [
        *tables["comments"],
        comment("ironic", "great /s"),
        comment("quote", "&gt; bad"),
    ]
    label_lines = [
        "{input_id},{label},{label_b}".format(**row) for row in tables["comment_labels"]
    ]
    return {
        # The last comment line is intentionally truncated.
        "raw_comments": write_lines(
            tmp_path / "c/c.json.bz2", [*map(json.dumps, records), '{"id']
        ),
        "raw_labels": write_lines(
            tmp_path / "l/l.csv", ["header", *label_lines, "ironic,n/a"]
        ),
    }


@pytest.fixture
def models(spark, awkward_tables, tmp_path):
    save_models(read_model_tables(spark, awkward_tables), f"{tmp_path}/models")
    return f"{tmp_path}/models"


def test_train_retrain_and_score(spark, raw, tmp_path):
    work_dir = tmp_path / "work"
    run("train", **raw, work_dir=work_dir, models=tmp_path / "first", folds=2)
    classifiers = load_models(spark, f"{tmp_path}/first").classifiers
    assert [
        (classifier.cv_auc, classifier.invalid_rows) for classifier in classifiers
    ] == [(1, 1)] * 2

    model_options = {"models": tmp_path / "second", "target": "label_b"}
    run(
        "retrain",
        corpus=work_dir / "corpus",
        folds=2,
        regularization=0.01,
        **model_options,
    )
    run(
        "score",
        comments=work_dir / "comments",
        output=tmp_path / "scores",
        **model_options,
    )
    predictions_df = spark.read.parquet(f"{tmp_path}/scores").select("id", "pos", "neg")
    ids = [row["id"] for row in sample_site.make_separable_data()["comments"]]
    assert_same_rows(
        predictions_df, [(id, int("great" in id), int("bad" in id)) for id in ids]
    )


def test_fit_with_custom_column_names_and_export(spark, tmp_path):
    tables = sample_site.make_separable_data()
    posts_df = sample_site.make_dataframe(spark, "comments", tables["comments"]).select(
        "body", "id"
    )
    posts_df.toDF("the.text", "post key").write.parquet(f"{tmp_path}/posts")
    for start, header, template in (
        (0, "item,mood", "{0},{1}"),
        (1, "mood,label,item", "{1},n/a,{0}"),
    ):
        lines = [
            template.format(*row.values()) for row in tables["comment_labels"][start::2]
        ]
        labels_dir = write_lines(tmp_path / f"labels/{start}.csv", [header, *lines])
    paths = {
        "comments": tmp_path / "posts",
        "raw_labels": labels_dir,
        "models": tmp_path / "models",
    }
    column_options = {
        "comment_key": "post key",
        "text": "the.text",
        "label_key": "item",
    }
    with pytest.raises(SystemExit, match="0.csv has no column 'label'"):
        run("fit", **paths, **column_options)
    run("fit", **paths, **column_options, target="mood")
    positive_weights_df = (
        load_models(spark, f"{tmp_path}/models").coefficients().filter("weight > 0")
    )
    assert_same_rows(
        positive_weights_df.filter("term NOT LIKE '%work'").select(
            "polarity", "term", "examples"
        ),
        [("positive", "great", 120), ("negative", "bad", 120)],
    )
    run("export", models=tmp_path / "models", output=tmp_path / "exports")
    assert (tmp_path / "exports/model=2/metadata").is_dir()


def test_ingest_and_sanitize_print_summaries(raw, tmp_path, capsys):
    for _ in range(2):
        run("ingest", "labels", raw=raw["raw_labels"], copy=tmp_path / "copy")
    run("sanitize", raw=raw["raw_comments"], output=tmp_path / "terms")
    assert capsys.readouterr().out.splitlines() == [
        f"built {tmp_path}/copy: 121 rows",
        f"reused {tmp_path}/copy: 121 rows",
        "wrote 122 comments, skipped 1 broken lines",
    ]


def test_merge_keeps_last_line_of_last_file_on_timestamp_tie(spark, tmp_path):
    for file_name, bodies in {
        "a.json": ["first", "second"],
        "b.json": ["third", "last"],
    }.items():
        raw_dir = write_lines(
            tmp_path / "raw" / file_name,
            [json.dumps(comment("a", body)) for body in bodies],
        )
    run("merge", raw=raw_dir, store=tmp_path / "store")
    assert_same_rows(
        CommentStore(spark, f"{tmp_path}/store").read().select("body"), [("last",)]
    )


def test_score_reads_only_latest_versions_from_store(spark, models, tmp_path):
    data_dir = sample_site.write_tables(tmp_path, comments=[comment("a", "tiny", 1)])
    raw_dir = write_lines(
        tmp_path / "raw/dump.json", [json.dumps(comment("a", "huge", 2))]
    )
    run(
        "merge",
        raw=raw_dir,
        store=tmp_path / "store",
        start_from=f"{data_dir}/comments.parquet",
    )
    run("score", comments=tmp_path / "store", models=models, output=tmp_path / "scores")
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    assert_same_rows(scores_df.select("id", "retrieved_on", "pos"), [("a", 2, 1)])


def test_query_writes_result_to_parquet(spark, small_tables, tmp_path):
    run("query", "label_balance", tables=small_tables, output=tmp_path / "result")
    expected = collect_sorted_rows(
        get_named_queries()["label_balance"](spark, small_tables)
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_stream_commands_process_available_data_and_exit(
    spark, small_tables, models, tmp_path
):
    lines_dir, comments_dir, labels_dir = (
        f"{tmp_path}/{name}" for name in ("lines", "comments", "labels")
    )
    input_dirs = {
        "comment_lines": lines_dir,
        "comments": comments_dir,
        "comment_labels": labels_dir,
    }
    for table_name, input_dir in input_dirs.items():
        read_table(spark, small_tables, table_name).write.parquet(input_dir)

    commands = {
        ("stream-lines",): {"inbox": lines_dir},
        ("stream-comments", "hours"): {"inbox": comments_dir, "models": models},
        ("stream-labels", "terms"): {"inbox": labels_dir, "comments": comments_dir},
        ("stream-corpus",): {"label_inbox": labels_dir, "comment_inbox": comments_dir},
    }
    for command, options in commands.items():
        output_dir = f"{tmp_path}/{command[0]}-result"
        run(*command, **options, folder=tmp_path / command[0], output=output_dir)
        assert not spark.read.parquet(output_dir).isEmpty()


def test_invalid_arguments_exit_with_clear_error(small_tables, models, tmp_path):
    comments_path = f"{small_tables}/comments.parquet"
    output_dir = tmp_path / "new"
    with pytest.raises(SystemExit, match="no classifier for label_b"):
        run(
            "score",
            comments=comments_path,
            models=models,
            output=output_dir,
            target="label_b",
        )
    with pytest.raises(SystemExit, match="no completely saved models"):
        run("score", comments=comments_path, models=tmp_path, output=output_dir)
    with pytest.raises(SystemExit, match="at least two folds"):
        run("retrain", corpus=comments_path, models=output_dir, folds=1)
    with pytest.raises(SystemExit, match="already exists"):
        run("retrain", corpus=comments_path, models=models)
