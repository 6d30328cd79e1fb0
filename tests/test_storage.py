"""Tests for persisted tables, Parquet copies and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from commentlab.sources import files, keyed
from commentlab.sources.keyed import BucketedTable
from commentlab.sources.tables import create_small_dataframe
from commentlab.streaming.totals import RunningTotals
from tests.support import collect_sorted_rows, count_scanned_rows


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def fail_on_rebuild():
    raise AssertionError("a finished copy must not be built again")


def make_fake_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={files.CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=context
    )


def test_sparse_key_lookup_scans_small_fraction_of_bucketed_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "BUCKETS", 1_024)
    monkeypatch.setattr(keyed, "ROW_GROUP_BYTES", 8_192)
    table = BucketedTable(spark, str(tmp_path), "id string, body string", key="id")
    table.accumulate(
        spark.range(50_000).selectExpr("string(id)", "md5(string(id)) AS body"), 0
    )
    lookup_keys = {str(i) for i in range(1, 50_000, 4_999)}
    candidates = table.near(
        create_small_dataframe(spark, [*zip(lookup_keys), (None,)], "key string")
    )
    assert (
        lookup_keys <= set(collect_ids(candidates))
        and count_scanned_rows(candidates) < 5_000
    )
    assert table.near(create_small_dataframe(spark, [], "key string")).isEmpty()


def test_running_totals_are_correct_after_replay_and_compaction(spark, tmp_path):
    schema = "key string, amount bigint"
    totals = RunningTotals(spark, str(tmp_path), schema, ["key"])
    for batch_id in (0, 1, 1, 4, 6, 7, 7, 8):
        totals.add(
            create_small_dataframe(spark, [("a", 10**batch_id), (None, -1)], schema),
            batch_id,
        )
    assert collect_sorted_rows(totals.read()) == [("a", 111_010_011), (None, -6)]
    assert [part.number for part in totals.table.parts()] == [0, 1, 7, 8]


def test_scratch_paths_are_unique_and_under_shared_directory():
    session = make_fake_cluster_session("hdfs:///shared/")
    first, second = (files.new_scratch_path(session, "rows") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/commentlab/rows-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=files.CHECKPOINT_SETTING):
        files.new_scratch_path(make_fake_cluster_session(None), "rows")
