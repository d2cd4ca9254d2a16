from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from pipewatch.llm.quality import (
    MAX_RULES,
    drop_low_quality,
    fit_label_model,
    score_quality,
)
from pipewatch.llm.queries import quality_votes, read_table
from tests.llm.corpus import (
    collect_multiset,
    frame,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    split_words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_brute_force(spark):
    texts = ["a b c\na b c\n\n \n \na b c\r\nx", "a a a a", "a a a", "<é> #|"]
    texts += [generate_text(1, 49), generate_text(1, 50)]
    texts += [
        f"{generate_text(2, 25)} {generate_text(3, size)} {generate_text(2, 25)}"
        for size in (49, 50)
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    scored_df = score_quality(frame(spark, rows))
    assert collect_multiset(scored_df, "doc_id", *BASE_METRIC_COLUMNS) == Counter(
        (n, *brute_force_metrics(text)) for n, text in rows
    )
    assert collect_multiset(scored_df, "base_failed", "kept").keys() == {
        (True, False),
        (False, True),
    }


def test_label_model_recovers_simulated_rule_accuracies(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.99, 0.8])
    accuracy_on_bad = np.array([0.8, 0.6, 0.9, 0.4, 0.75])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    model = fit_label_model(
        spark.createDataFrame(zip(votes.tolist()), "votes array<int>"), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_drops_low_quality_docs_but_tolerates_one_negative_vote(spark):
    # Synthetic text, deliberately corrupted for this test.
    corruptions = " | ".join, "### ".join, lambda words: "!! ".join(words).upper()
    rows = [(n, generate_text(n, 120)) for n in range(100)] + [
        (100, generate_text(100, 120).replace(".", ""))
    ]
    rows += [
        (-n, corruptions[n % 3](split_words(generate_text(n + 200, 120))))
        for n in range(1, 16)
    ]
    docs = frame(spark, [*rows, (None, None), (7, rows[7][1])])
    assert score_quality(docs).filter("doc_id = 100").first().objections == [
        "sentence_ends"
    ]
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        [*range(101), 7]
    )


def test_non_latin_prose_gets_no_negative_votes(spark):
    to_cyrillic = str.maketrans(
        "abcdefghijklmnopqrstuvwxyzéñ", "абцдефгхийклмнопщрстувшжызэю"
    )
    (scored_row,) = score_quality(
        frame(spark, [(1, generate_text(1, 120).translate(to_cyrillic))])
    ).collect()
    assert scored_row.kept and scored_row.objections == []


def test_empty_table_and_too_many_rules(spark):
    assert drop_low_quality(frame(spark, [])).collect() == []
    with pytest.raises(ValueError, match="rules"):
        fit_label_model(frame(spark, []), MAX_RULES + 1)


def test_report_agrees_with_held_out_labels(spark, corpus):
    report_df = quality_votes(spark, corpus)
    expected = Counter(
        (n, *brute_force_metrics(text)) for n, text in read_sample_rows(corpus)
    )
    assert collect_multiset(report_df, "doc_id", *BASE_METRIC_COLUMNS) == expected
    labels_df = read_table(spark, corpus, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    evaluation_df = report_df.filter("NOT base_failed").join(labels_df, "doc_id")
    assert evaluation_df.agg(expr("avg(int(kept = good))")).first()[0] > 0.99
