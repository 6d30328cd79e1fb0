"""End-to-end tests for the five-stage corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from commentlab.llm.tables import read_table
from commentlab.sources.files import materialize_scratch_table
from tests.llm.conftest import INSULT, BENCHMARK_ITEMS
from tests.llm.support import with_conflicting_columns


def run_stages(spark, docs, data_dir):
    outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize_scratch_table(stage(spark, docs, data_dir))
    return outputs


@pytest.fixture(scope="module")
def outputs(spark, odd_corpus):
    docs = with_conflicting_columns(read_table(spark, odd_corpus, "documents"))
    return run_stages(spark, docs.union(docs.filter("doc_id < 3")), odd_corpus)


@pytest.fixture(scope="module")
def texts(outputs):
    return {
        name: dict(docs.select("doc_id", "text").collect())
        for name, docs in outputs.items()
    }


def test_every_stage_preserves_input_columns(outputs):
    *upstream_outputs, mixed = outputs.values()
    assert all(docs.dtypes == outputs["input"].dtypes for docs in upstream_outputs)
    assert mixed.columns == [*outputs["input"].columns, "copy_"]
    assert mixed.filter(
        "n_chars <> length(text) OR scan <> 'scan' OR size <> 'size'"
    ).isEmpty()


@pytest.mark.parametrize(
    "before, stage, dropped, changed",
    [
        ("input", "toxicity", set(range(150, 190)), set()),
        ("toxicity", "near_dedup", {191, 192, 201}, set()),
        ("near_dedup", "decontamination", {194}, {193, 196}),
        ("decontamination", "pii", set(), {197, 198}),
    ],
)
def test_each_stage_drops_or_changes_only_expected_documents(
    texts, before, stage, dropped, changed
):
    assert texts[before].keys() - texts[stage].keys() == dropped
    assert {
        doc_id for doc_id, _ in texts[stage].items() - texts[before].items()
    } == changed


def test_full_run_produces_clean_mix_matching_staged_output(spark, odd_corpus, outputs):
    mixed = corpus_pipeline.run(spark, odd_corpus).select("doc_id", "text").collect()
    assert Counter(mixed) == Counter(
        outputs["mixing"].select("doc_id", "text").collect()
    )
    assert 1 < max(Counter(mixed).values()) <= 3
    assert not any(
        banned in (text or "")
        for _, text in mixed
        for banned in (INSULT, BENCHMARK_ITEMS[0][1], "@")
    )


def test_every_stage_handles_empty_input(spark, odd_corpus):
    empty_df = read_table(spark, odd_corpus, "documents").limit(0)
    assert run_stages(spark, empty_df, odd_corpus)["mixing"].isEmpty()
