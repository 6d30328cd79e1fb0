"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from commentlab.plans.catalog import get_named_queries
from tests import sample_site
from tests.support import assert_matches_sql


def _iter_queries_with_sql():
    for name, query in get_named_queries().items():
        if importlib.util.find_spec(f"{query.__module__}_sql"):
            sql = getattr(
                importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
            )
            if sql:
                yield name, (query, sql)


QUERIES_WITH_SQL = dict(_iter_queries_with_sql())
EMPTY_INPUT_QUERIES = [name for name in QUERIES_WITH_SQL if name != "binary_features"]


def compare(spark, name, data_dir):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@contextmanager
def comparisons(spark, names, data_dir):
    """Run comparisons concurrently, since single-threaded planning dominates small queries."""
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, spark, name, data_dir) for name in names}


@pytest.fixture(scope="module", params=["small_tables", "awkward_tables"])
def on_filled_tables(spark, request):
    with comparisons(
        spark, QUERIES_WITH_SQL, request.getfixturevalue(request.param)
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    data_dir = sample_site.write_tables(tmp_path_factory.mktemp("empty"))
    with comparisons(spark, EMPTY_INPUT_QUERIES, data_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(on_filled_tables, name):
    on_filled_tables[name].result()


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_query_handles_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.parametrize(
    "kept_ids", [(), (-1,), (2,)], ids=["none", "no weights", "one polarity"]
)
@pytest.mark.parametrize(
    "name", ["score_comments", "sentiment_by_day", "explain_flags", "roc_auc"]
)
def test_query_handles_missing_models(spark, tmp_path, name, kept_ids):
    tables = sample_site.awkward()
    tables["saved_models"] = [
        row for row in tables["saved_models"] if row["model_id"] in kept_ids
    ]
    compare(spark, name, sample_site.write_tables(tmp_path, **tables))
