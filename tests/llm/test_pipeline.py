"""Test that each corpus pipeline stage processes the output of the previous stage."""

import pytest

import corpus_pipeline
from tallyhouse.scratch import materialize
from tests.comparing import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, prose, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = range(200)
JUNK = range(200, 240)
TOXIC = range(240, 280)
COPIES = range(280, 300)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write synthetic documents of each kind, with labels for even IDs, and return the path."""
    texts = [prose(n, 120) for n in CLEAN]
    texts += [prose(n).replace(" ", "### ") for n in JUNK]
    texts += [f"{prose(n)} zorgles" for n in TOXIC]
    texts += [prose(n % 10, 120) + " again" * (n % 3) for n in COPIES]
    rows = [
        (n, text, None, "hot" if n % 4 else None, None)
        for n, text in enumerate(texts + EDGE_CASE_TEXTS)
    ]
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in range(0, 280, 2)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents_df = spark.createDataFrame(
        [*rows, rows[50], (None, *rows[51][1:])], DOCUMENT_SCHEMA
    )
    conflicting_df = with_conflicting_columns(
        documents_df, "kept", "toxic", "row", "epoch", "length"
    )
    conflicting_df.coalesce(2).write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.coalesce(1).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_filters_expected_rows_without_modifying_data(spark, corpus):
    input_df = stage_df = spark.read.parquet(f"{corpus}/documents.parquet")
    input_rows = set(input_df.collect())
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = materialize(stage(spark, stage_df, corpus))
        assert stage_df.dtypes == input_df.dtypes
        assert set(stage_df.collect()) <= input_rows
        ids_by_stage[name] = [row.doc_id for row in stage_df.collect()]

    assert set(ids_by_stage["quality_rules"]) == {None, *CLEAN, *TOXIC, *COPIES}
    assert set(ids_by_stage["toxicity"]) == {None, *CLEAN, *COPIES}
    assert sorted(ids_by_stage["near_duplicates"]) == list(CLEAN)
    assert (
        len(set(ids_by_stage["source_mixing"]))
        == len(ids_by_stage["source_mixing"])
        == 160
    )
    assert set(CLEAN[::4]) <= set(ids_by_stage["source_mixing"])
    packed_df = corpus_pipeline.run(spark, corpus)
    assert_rows(
        packed_df.select("doc_id"),
        [(doc_id,) for doc_id in ids_by_stage["source_mixing"]],
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, corpus, stage):
    assert (
        stage(spark, spark.createDataFrame([], DOCUMENT_SCHEMA), corpus).collect() == []
    )
