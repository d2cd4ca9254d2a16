from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from pipewatch.folders import materialize
from tests.llm.corpus import (
    collect_multiset,
    apply_random_edits,
    frame,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def run_pipeline_stages(spark, docs) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, ""), name))
    return results


def test_each_stage_consumes_previous_stage_output(spark):
    rows = [(n, generate_text(n, 150)) for n in range(60)]
    # Synthetic text, deliberately corrupted for this test.
    rows += [
        (100, " | ".join(split_words(generate_text(100, 150)))),
        (101, generate_text(101, 20)),
    ]
    rows += [
        (102, rows[2][1].replace(" ", "  ")),
        (103, apply_random_edits(rows[3][1], 1, 1)),
    ]
    rows += make_edge_case_rows()[:-1]
    source_col = when(col("doc_id") % 6 > 0, "large")
    docs = frame(spark, rows).withColumn("source", source_col)
    *filtered_dfs, mixed_df, encoded_df = run_pipeline_stages(spark, docs)

    assert all(df.columns == docs.columns for df in [*filtered_dfs, mixed_df])
    ids_by_stage = [
        Counter(row.doc_id for row in df.collect()) for df in [docs, *filtered_dfs]
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [
        Counter([100, 101, 900, 901, 902, 903, 904, None, -908]),
        Counter([102, None, 906]),
        Counter([103]),
    ]
    before = collect_multiset(filtered_dfs[-1], "source")
    after = collect_multiset(mixed_df, "source")
    assert after[None,] > before[None,] and after["large",] < before["large",]
    assert collect_multiset(
        encoded_df.filter("round_trip AND n_tokens > 0"), "doc_id"
    ) == collect_multiset(mixed_df, "doc_id")


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_yields_no_rows(spark, rows):
    docs = frame(spark, rows).withColumn("source", lit("only"))
    assert [df.count() for df in run_pipeline_stages(spark, docs)] == [0] * 5


def test_tokenizes_sample_corpus(spark, corpus):
    round_trip_counts = collect_multiset(
        corpus_pipeline.run(spark, corpus), "round_trip"
    )
    assert round_trip_counts.keys() == {(True,)} and round_trip_counts[True,] > 500
