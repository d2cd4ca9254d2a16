import random
from collections import Counter

import numpy as np
import pytest

from pipewatch.llm import substrings
from pipewatch.llm.substrings import remove_repeats
from pipewatch.llm.words import gram_hashes
from tests.llm.corpus import (
    Rows,
    collect_multiset,
    apply_random_edits,
    frame,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_substring_dedup(rows: Rows, window: int) -> Counter:
    words_by_doc = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [" ".join(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    result = Counter()
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), deduped_text] += 1
    return result


def assert_matches_reference(spark, rows: Rows, window: int, **options) -> None:
    # Disable partition coalescing, or Spark would put all blocks of this small corpus in one task.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_rows = remove_repeats(
        frame(session, rows), window=window, **options
    ).collect()
    assert all(
        sum(span.end - span.start for span in row.spans) == row.n_removed
        for row in result_rows
    )
    actual = Counter((*row[:3], " ".join(split_words(row.text))) for row in result_rows)
    assert actual == brute_force_substring_dedup(rows, window)


def make_small_vocab_rows(seed: int) -> Rows:
    rng = random.Random(seed)
    return [(n, " ".join(rng.choices("abc", k=rng.randint(0, 60)))) for n in range(60)]


@pytest.mark.parametrize("block_segments", [256, 2])
def test_matches_brute_force_on_shared_passages_and_edge_cases(spark, block_segments):
    passages = [generate_text(100 + size, size) for size in (34, 35, 36, 90)]
    rows = [
        (
            n,
            f"{generate_text(n, 5 + 3 * n)}\t{passages[n % 4]}  {generate_text(n + 500, 40)}",
        )
        for n in range(24)
    ]
    rows += [
        (30 + n, apply_random_edits(generate_text(50, 300), n, 4)) for n in range(5)
    ]
    rows += [
        (40, "ha " * 35),
        (41, "ho " * 36),
        (42, "a b c " * 400),
        (43, generate_text(51, 40) * 3),
    ]
    assert_matches_reference(
        spark, rows + make_edge_case_rows(), 35, block_segments=block_segments
    )


@pytest.mark.parametrize(
    "window, block_segments", [(1, 256), (7, 1), (8, 5), (9, 10_000)]
)
def test_matches_brute_force_with_frequent_anchors(spark, window, block_segments):
    assert_matches_reference(
        spark, make_small_vocab_rows(window), window, block_segments=block_segments
    )


def test_window_unique_within_block_matches_duplicates_in_another_block(spark):
    assert_matches_reference(
        spark,
        [(n, generate_text(n % 40, 35)) for n in range(120)],
        35,
        block_segments=2,
    )


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        substrings, "gram_hashes", lambda *args: gram_hashes(*args) % np.int64(61)
    )
    assert_matches_reference(spark, make_small_vocab_rows(0), 8, block_segments=20)


def test_finds_window_spanning_factor_boundary(spark):
    rows = [(1, "a b c d\ne f  g"), (2, "x a b c d y"), (3, "c d e f")]
    # Disable partition coalescing, or Spark would put all blocks of this small corpus in one task.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    deduped_df = remove_repeats(frame(session, rows), window=4)
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(1, "g"), (2, "x y"), (3, "")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_words(spark, rows):
    assert_matches_reference(spark, rows, 35)
