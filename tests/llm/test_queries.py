"""Check the corpus report queries against their reference SQL in DuckDB."""

import pytest

from commentlab.llm import queries, queries_sql
from tests.llm.support import generate_text, sha256
from tests.support import assert_same_rows, duckdb_query

REFERENCE_SQL = {
    "benchmark_contamination": queries_sql.BENCHMARK_CONTAMINATION,
    "source_mix": queries_sql.SOURCE_MIX,
    "license_report": queries_sql.LICENSE_REPORT,
    "personal_data_report": queries_sql.PERSONAL_DATA_REPORT,
    "repeated_passages": queries_sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("tables", ["medium_tables", "odd_corpus"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    columns, rows = duckdb_query(data_dir, REFERENCE_SQL[name])
    assert_same_rows(getattr(queries, name)(spark, data_dir).select(columns), rows)


def test_pii_spans_are_sorted_by_type_and_use_code_point_offsets(spark, odd_corpus):
    row = queries.personal_data_report(spark, odd_corpus).filter("doc_id = 197").first()
    offset = len(generate_text("e"))
    expected = f"email:{offset + 3}:{offset + 25},ip:{offset + 27}:{offset + 36},phone:{offset + 51}:{offset + 68}"
    assert (row.spans, row.base_sha256) == (expected, sha256(expected))
