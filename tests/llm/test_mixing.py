from collections import Counter, defaultdict

import numpy as np
import pytest

from pipewatch.llm.mixing import (
    MixtureConfig,
    mix,
    build_sampling_schedule,
    compute_source_weights,
)
from tests.llm.corpus import (
    collect_multiset,
    frame,
    make_edge_case_rows,
    generate_text,
    split_words,
)

TOKEN_COUNTS = np.array([9_000_000, 700_000, 250_000, 50_000])


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 16 + ["books"] * 3 + [None]
    rows = [(n, generate_text(n, 10 + n % 37), sources[n % 20]) for n in range(1_000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def compute_mixture_weights(
    spark, config: MixtureConfig
) -> tuple[float, np.ndarray, float]:
    totals_df = spark.createDataFrame(zip(TOKEN_COUNTS.tolist()), "source_tokens long")
    rows = compute_source_weights(totals_df, config).collect()
    return (
        rows[0].exponent,
        np.array([row.weight for row in rows]),
        max(row.epochs for row in rows),
    )


def test_exponent_achieves_target_entropy(spark):
    exponent, weights, _ = compute_mixture_weights(
        spark, MixtureConfig(target_entropy=0.8, max_epochs=1_000)
    )
    assert weights == pytest.approx(
        TOKEN_COUNTS**exponent / (TOKEN_COUNTS**exponent).sum()
    )
    assert -(weights * np.log(weights)).sum() == pytest.approx(
        0.8 * np.log(4), abs=1e-5
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    *_, epochs = compute_mixture_weights(
        spark, MixtureConfig(target_entropy=1, max_epochs=4, budget=0.5)
    )
    assert 3.999 < epochs <= 4


@pytest.mark.parametrize("target, exponent", [(0.1, 1), (1, 0)])
def test_exponent_reaches_bounds_for_extreme_targets(spark, target, exponent):
    assert (
        compute_mixture_weights(
            spark, MixtureConfig(target_entropy=target, max_epochs=1_000)
        )[0]
        == exponent
    )


def test_sources_fill_token_budgets_with_one_permutation_per_epoch(docs):
    config = MixtureConfig(max_epochs=3.5, block_tokens=300)
    samples = build_sampling_schedule(docs, config).collect()
    assert Counter(samples) == Counter(
        build_sampling_schedule(docs.repartition(5), config).collect()
    )
    total_tokens, ids_by_source = 0, defaultdict(set)
    for doc in docs.collect():
        total_tokens += len(split_words(doc.text))
        ids_by_source[doc.source].add(doc.doc_id)

    for source, doc_ids in ids_by_source.items():
        source_samples = sorted(
            (s for s in samples if s.source == source),
            key=lambda sample: sample.position,
        )
        end_offsets = np.cumsum([sample.n_tokens for sample in source_samples])
        assert [sample.token_offset for sample in source_samples] == [
            0,
            *end_offsets[:-1],
        ]
        max_doc_tokens = max(sample.n_tokens for sample in samples)
        assert (
            abs(end_offsets[-1] - source_samples[0].weight * total_tokens)
            < max_doc_tokens
        )
        epochs = [
            [s.doc_id for s in source_samples if s.epoch == n]
            for n in range(source_samples[-1].epoch + 1)
        ]
        assert all(sorted(epoch) == sorted(doc_ids) != epoch for epoch in epochs[:-1])
        assert len(set(epochs[-1])) == len(epochs[-1])
        assert len(set(map(tuple, epochs))) == len(epochs)
        assert len(epochs) == {"web": 1, "books": 2, None: 4}[source]


def test_many_small_sources_meet_budget_in_aggregate(spark):
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id", "'word' AS text", "least(id, 4000) source"
    )
    schedule_df = build_sampling_schedule(docs, MixtureConfig(max_epochs=1.4))
    assert schedule_df.filter("source < 4000").count() == pytest.approx(
        1.4 * 4_000, rel=0.02
    )


def test_mixed_rows_follow_schedule_order(docs):
    samples = build_sampling_schedule(docs).orderBy("position", "doc").collect()
    assert [row.doc_id for row in mix(docs).collect()] == [
        sample.doc_id for sample in samples
    ]


def test_single_source_keeps_all_edge_case_rows_with_words(spark):
    docs = frame(spark, make_edge_case_rows()).selectExpr("*", "string(NULL) AS source")
    mixed_df = mix(docs)
    assert mixed_df.columns == docs.columns
    assert collect_multiset(mixed_df, "doc_id", "text") == Counter(
        row for row in make_edge_case_rows() if split_words(row[1])
    )


def test_empty_table_and_infeasible_budget(docs):
    assert mix(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=3, max_epochs=2)
