"""Train sentiment classifiers on labeled comments and apply them.

Paths may be on any file system that Spark can access. The master and all other Spark settings come
from spark-submit.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from commentlab.functions.labels import MAIN_TARGET, TARGETS
from commentlab.jobs import ingest
from commentlab.jobs.merge import CommentStore
from commentlab.jobs.publish import publish_reports
from commentlab.jobs.refresh import IncrementalCorpus
from commentlab.jobs.score import score_and_store
from commentlab.jobs.train import (
    ColumnNames,
    Recipe,
    fit_on_named_columns,
    train_and_validate,
    train_from_files,
)
from commentlab.operators.fitting import FitSettings
from commentlab.operators.vocabulary import VocabularyConfig
from commentlab.plans.catalog import get_named_queries
from commentlab.sources import dumps
from commentlab.sources.copies import read_parquet
from commentlab.sources.exports import export_classifier
from commentlab.sources.label_files import read_label_files
from commentlab.sources.models import ModelSet, load_models, model_folder
from commentlab.streaming.ingest import CommentIngestion
from commentlab.streaming.job import MAX_FILE_AGE_DAYS, StreamJob, read_file_stream
from commentlab.streaming.labels import (
    LabeledCorpus,
    Retraining,
    TermCounts,
    union_labels_and_comments,
)
from commentlab.streaming.sentiment import (
    CommentScores,
    HourlySentiment,
    ThreadSentiment,
)

_INGEST_FUNCTIONS = {
    "comments": ingest.ingest_comments,
    "typed-comments": ingest.ingest_typed_comments,
    "submissions": ingest.ingest_submissions,
    "labels": ingest.ingest_labels,
    "json": ingest.ingest_json,
}
_SENTIMENT_STREAMS = {
    "scores": CommentScores,
    "hours": HourlySentiment,
    "threads": ThreadSentiment,
}
_LABEL_STREAMS = {"terms": TermCounts, "models": Retraining}
_QUERY_OPTIONS = ("model_path", "corpus_path", "refresh")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("commentlab").setLevel(logging.INFO)
    try:
        args.run(SparkSession.builder.getOrCreate(), args)
    except (FileExistsError, FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"commentlab: {exc}") from exc


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest raw files into a Parquet dataset, unless a complete one already exists."""
    dataset = _INGEST_FUNCTIONS[args.kind](spark, args.raw, args.copy, args.refresh)
    print(f"{dataset.action} {args.copy}: {dataset.rows.count()} rows")


def _sanitize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the body and term list of every comment in a JSON Lines dump."""
    result = ingest.sanitize_dump(spark, args.raw, args.output)
    print(
        f"wrote {result.rows.count()} comments, skipped {result.broken_lines} broken lines"
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save both classifiers from raw comment dumps and label files."""
    paths = args.raw_comments, args.raw_labels, args.work_dir, args.models
    raw_format = ingest.RawFormat(args.label_columns, args.typed_fields)
    train_from_files(
        spark, *paths, _build_training_config(args), args.refresh, raw_format
    ).show()


def _fit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save both classifiers from Parquet comments and CSV labels with any column names."""
    columns = ColumnNames(args.comment_key, args.text, args.label_key, args.target)
    weights = fit_on_named_columns(
        spark, args.comments, args.raw_labels, args.models, columns
    )
    weights.orderBy("weight", ascending=False).show()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the latest classifiers as Spark ML pipelines."""
    models = _load_current_models(spark, args)
    for classifier in models.classifiers:
        path = model_folder(args.output, classifier.model_id)
        export_classifier(models, classifier, path)
        print(f"{classifier.polarity}: {path}")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new comment and submission dumps into their stores and refresh scores and reports."""
    paths = args.raw_comments, args.raw_submissions, args.folder
    publish_reports(spark, *paths, _load_current_models(spark, args)).filter(
        "report = 'all'"
    ).show()


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save both classifiers from a stored labeled corpus."""
    train_and_validate(
        read_parquet(spark, args.corpus), args.models, _build_training_config(args)
    ).report.show()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score comments with saved classifiers, excluding sarcasm and quotes."""
    models = _load_current_models(spark, args)
    scores = score_and_store(_read_comments(spark, args.comments), models, args.output)
    print(
        f"scored {scores.count()} comments with {len(models.classifiers)} classifiers"
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a JSON Lines dump into a store that keeps the latest version of each comment."""
    store = CommentStore(spark, args.store)
    if args.start_from:
        store.create(_read_comments(spark, args.start_from))
    result = store.merge(dumps.read_ordered_lines(spark, args.raw))
    result.rows.groupBy("action").count().show()
    print(f"set aside {result.rejected.count()} lines")


def _extend_corpus(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a numbered batch of raw comments and labels to an incremental labeled corpus."""
    corpus = IncrementalCorpus(spark, args.folder)
    comments = dumps.parse_comments(dumps.read_lines(spark, args.raw_comments))
    corpus.add(args.delivery, read_label_files(spark, args.raw_labels), comments)
    print(f"{corpus.pairs.path} holds {corpus.read().count()} pairs")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a directory of tables."""
    query = get_named_queries()[args.kind]
    options = {
        name: getattr(args, name) for name in _QUERY_OPTIONS if getattr(args, name)
    }
    unsupported_options = options.keys() - inspect.signature(query).parameters.keys()
    if unsupported_options:
        raise ValueError(
            f"{args.kind} takes no {' or '.join(sorted(unsupported_options))}"
        )
    _write_or_show(query(spark, args.tables, **options), args)


def _stream_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse dump lines streamed from an input directory."""
    lines = _read_input_stream(spark, args.inbox, "comment_lines", args)
    _follow(CommentIngestion(spark, args.folder), lines, args)


def _stream_comments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score comments streamed from an input directory."""
    job = _SENTIMENT_STREAMS[args.kind](
        spark, args.folder, _load_current_models(spark, args)
    )
    _follow(job, _read_input_stream(spark, args.inbox, "comments", args), args)


def _stream_labels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update term counts or classifiers with labels streamed from an input directory."""
    job = _LABEL_STREAMS[args.kind](
        spark, args.folder, _read_comments(spark, args.comments)
    )
    _follow(job, _read_input_stream(spark, args.inbox, "comment_labels", args), args)


def _stream_corpus(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join labels and comments streamed from two input directories."""
    combined_stream = union_labels_and_comments(
        _read_input_stream(spark, args.label_inbox, "comment_labels", args),
        _read_input_stream(spark, args.comment_inbox, "comments", args),
    )
    _follow(LabeledCorpus(spark, args.folder), combined_stream, args)


def _read_input_stream(
    spark: SparkSession, input_dir: str, table: str, args: argparse.Namespace
) -> DataFrame:
    return read_file_stream(
        spark, input_dir, table, args.files_per_batch, args.max_file_age_days
    )


def _follow(job: StreamJob, stream: DataFrame, args: argparse.Namespace) -> None:
    job.start(stream, args.every).awaitTermination()
    _write_or_show(job.result(), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _read_comments(spark: SparkSession, path: str) -> DataFrame:
    """Read comments from a ``merge`` store, an ``ingest`` dataset or plain Parquet."""
    store = CommentStore(spark, path)
    return store.read() if store.exists() else read_parquet(spark, path)


def _load_current_models(spark: SparkSession, args: argparse.Namespace) -> ModelSet:
    models = load_models(spark, args.models).current(args.target)
    if not models.classifiers:
        raise ValueError(f"{args.models} holds no classifier for {args.target}")
    return models


def _build_training_config(args: argparse.Namespace) -> Recipe:
    param_grid = [
        FitSettings(reg_param, args.max_iterations) for reg_param in args.regularization
    ]
    vocab_config = VocabularyConfig(args.min_rows, args.max_terms)
    return Recipe(
        args.target,
        vocab_config,
        param_grid,
        args.folds,
        args.seed,
        args.split_by_comment,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="commentlab", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str, kinds=()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if kinds:
            subparser.add_argument(
                "kind", choices=sorted(kinds), metavar="kind", help="%(choices)s"
            )
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    load = add_command("ingest", _ingest, "raw", "copy", kinds=_INGEST_FUNCTIONS)
    add_command("sanitize", _sanitize, "raw", "output")
    train = add_command(
        "train", _train, "raw-comments", "raw-labels", "work-dir", "models"
    )
    retrain = add_command("retrain", _retrain, "corpus", "models")
    score = add_command("score", _score, "comments", "models", "output")
    fit = add_command("fit", _fit, "comments", "raw-labels", "models")
    export = add_command("export", _export, "models", "output")
    publish = add_command(
        "publish", _publish, "raw-comments", "raw-submissions", "folder", "models"
    )
    merge = add_command("merge", _merge, "raw", "store")
    extend = add_command(
        "extend", _extend_corpus, "raw-comments", "raw-labels", "folder"
    )
    query = add_command("query", _query, "tables", kinds=get_named_queries())
    stream_options = "inbox", "folder"
    stream_comments = add_command(
        "stream-comments",
        _stream_comments,
        *stream_options,
        "models",
        kinds=_SENTIMENT_STREAMS,
    )
    stream_parsers = [
        stream_comments,
        add_command("stream-lines", _stream_lines, *stream_options),
        add_command(
            "stream-labels",
            _stream_labels,
            *stream_options,
            "comments",
            kinds=_LABEL_STREAMS,
        ),
        add_command(
            "stream-corpus", _stream_corpus, "label-inbox", "comment-inbox", "folder"
        ),
    ]

    train.add_argument(
        "--label-columns",
        nargs="+",
        metavar="NAME",
        help="the headers of the key and of the targets to read as label, label_b and label_c",
    )
    train.add_argument(
        "--typed-fields", action="store_true", help="type the further fields too"
    )
    for name, default in vars(ColumnNames()).items():
        fit.add_argument(f"--{name.replace('_', '-')}", default=default, metavar="NAME")
    merge.add_argument(
        "--start-from", metavar="PATH", help="comments to fill an empty store with"
    )
    extend.add_argument("--delivery", type=int, required=True, help="1, 2, 3 and so on")
    query.add_argument(
        "--model-path", metavar="PATH", help="where to keep trained classifiers"
    )
    query.add_argument(
        "--corpus-path", metavar="PATH", help="where to keep the labeled corpus"
    )
    for subparser in (query, *stream_parsers):
        subparser.add_argument(
            "--output", metavar="PATH", help="without it, the first rows are shown"
        )
    for subparser in (load, train, query):
        subparser.add_argument(
            "--refresh", action="store_true", help="supersede finished copies"
        )
    for subparser in (train, retrain, score, export, publish, stream_comments):
        subparser.add_argument(
            "--target", choices=TARGETS, default=MAIN_TARGET, help="the label column"
        )
    for subparser in (train, retrain):
        _add_training_options(subparser)
    for subparser in stream_parsers:
        subparser.add_argument(
            "--every", help='such as "5 minutes"; without it, catch up and stop'
        )
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument(
            "--max-file-age-days",
            type=int,
            default=MAX_FILE_AGE_DAYS,
            help="forget and pass over files that are so much older than the newest",
        )
    return parser


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    training_defaults = Recipe()
    fit_defaults = FitSettings()
    parser.add_argument(
        "--min-rows", type=int, default=training_defaults.vocabulary.min_rows
    )
    parser.add_argument(
        "--max-terms", type=int, default=training_defaults.vocabulary.max_terms
    )
    parser.add_argument(
        "--max-iterations", type=int, default=fit_defaults.max_iterations
    )
    parser.add_argument("--folds", type=int, default=training_defaults.folds)
    parser.add_argument("--seed", type=int, default=training_defaults.seed)
    parser.add_argument(
        "--split-by-comment",
        action="store_true",
        help="keep all judgements and fetches of a comment in the same half and fold",
    )
    parser.add_argument(
        "--regularization",
        type=float,
        nargs="+",
        default=[fit_defaults.regularization],
        help="the candidates that cross-validation chooses from",
    )
