"""Test helpers for comparing results and inspecting Spark execution."""

import io
import math
import re
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb

from commentlab.sources import files


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows):
    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(df, expected):
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )


def duckdb_query(data_dir, sql):
    """Query the Parquet files in `data_dir` with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def duckdb_rows(data_dir, sql):
    return duckdb_query(data_dir, sql)[1]


def assert_matches_sql(df, data_dir, sql):
    columns, rows = duckdb_query(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, rows)


def get_executed_plan(df):
    """Execute a DataFrame and return the operator details of its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    blocks = [block.strip() for block in explain_output.getvalue().split("\n\n")]
    details = {block.split()[0]: block for block in blocks if block.startswith("(")}
    tree = [
        line
        for block in blocks
        if not block.startswith("(")
        for line in block.splitlines()
    ]
    operators, skipped_depth = [], None
    for line in tree:
        depth = len(line) - len(line.lstrip(" :+-"))
        if skipped_depth is None or depth < skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else None
            operators += [
                details[node_id] for node_id in re.findall(r" (\(\d+\))(?:,|$)", line)
            ]
    return "\n".join(operators)


def count_scanned_rows(df):
    """Return the number of rows output by a DataFrame's file scans.

    The DataFrame must already have been collected, and its plan must have no shuffles.
    """
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the Spark stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages += map(store.lastStageAttempt, stage_ids)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Interrupted(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_finishing(monkeypatch, folder_part):
    """Interrupt writes to matching directories after the data is written but before the commit."""
    original_mark_finished = files.mark_finished

    def mark_finished_or_raise(spark, folder):
        if folder_part in folder:
            raise Interrupted(folder)
        original_mark_finished(spark, folder)

    with monkeypatch.context() as patch:
        patch.setattr(files, "mark_finished", mark_finished_or_raise)
        yield


def get_file_stats(directory):
    """Return the size and modification time of every file under a directory, keyed by path."""
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in paths}


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
