"""Tests for each stage of the corpus pipeline. The injected texts and key are synthetic."""

from collections import Counter

import corpus_pipeline
from matchlake.llm.rows import materialize_compact
from tests.llm.corpus import (
    row_multiset,
    documents,
    mutate_text,
    edge_case_rows,
    generate_text,
)
from tests.support.checks import table


def test_each_stage_affects_only_its_target_rows(spark, samples):
    data_dir = f"{samples}/sf0.01"
    original_text = generate_text(1, 400)
    rows = [
        (1, original_text),
        (2, original_text),
        (3, mutate_text(original_text, 0, 2)),
        (4, f"{generate_text(4, 100)} stupid idiot, worthless loser"),
        (5, f"{generate_text(5, 100)} {table(data_dir, 'benchmark').text[0]}"),
        (6, "the password = madeUp123 here"),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize_compact(
            stage(spark, docs_df, data_dir)
        )
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in row_multiset(input_df, "doc_id")
            - row_multiset(docs_df, "doc_id")
        }
    assert list(dropped_ids.values()) == [{4}, {2, 3, 9005}, {5}, set()]
    expected_docs = {
        (1, original_text),
        (6, "the password = [SECRET] here"),
        *edge_case_rows(),
    }
    expected_rows = Counter(
        (i, text, None if text is None else len(text)) for i, text in expected_docs
    )
    assert row_multiset(docs_df, "doc_id", "text", "n_chars") == expected_rows
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert row_multiset(packed_df.where("piece = 0"), "doc_id") == row_multiset(
        docs_df, "doc_id"
    )


def test_every_stage_handles_empty_input(spark, samples):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), f"{samples}/sf0.001").isEmpty()


def test_end_to_end_run_retains_most_documents_and_packs_efficiently(spark, samples):
    packed_pdf = corpus_pipeline.run(spark, f"{samples}/sf0.01").drop("ids").toPandas()
    assert 750 < packed_pdf.doc_id.nunique() < 900
    sequence_lengths = packed_pdf.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 2000
