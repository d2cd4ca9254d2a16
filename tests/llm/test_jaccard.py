import random
from collections import Counter
from itertools import combinations

import pytest

from pipewatch.llm import jaccard
from pipewatch.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    Rows,
    ascii_lower,
    collect_multiset,
    apply_random_edits,
    frame,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def make_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(ascii_lower(text))
    starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def links(
    shingle_sets: list[frozenset], threshold_pct: int
) -> dict[tuple[int, int], float]:
    similarities = {}
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            similarities[i, j] = overlap / (len(a) + len(b) - overlap)
    return similarities


def brute_force_groups(rows: Rows, config: SimilarityConfig) -> Counter:
    shingle_sets = [make_shingles(text, config.words) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in links(shingle_sets, config.percent):
        merged = groups[i] | groups[j]
        for member in merged:
            groups[member] = merged
    ids = [
        [rows[index][0] for index in group if rows[index][0] is not None]
        for group in groups
    ]
    return Counter(
        (doc_id, len(shingles), min(group_ids, default=None), len(group))
        for (doc_id, _), shingles, group_ids, group in zip(
            rows, shingle_sets, ids, groups
        )
    )


def families() -> Rows:
    """Build edited copies above and below the threshold, an edit chain, and prefixes of one text."""
    texts = [
        apply_random_edits(generate_text(n % 4, 60 + 40 * (n % 4)), n, n % 7)
        for n in range(80)
    ]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], step, 2))
    texts += [
        " ".join(split_words(generate_text(9, 104))[:size])
        for size in (66, 67, 83, 84, 104)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def assert_matches_reference(spark, rows: Rows, config: SimilarityConfig) -> None:
    result_df = similar_groups(frame(spark, rows), config)
    columns = "doc_id", "n_shingles", "component_id", "component_size"
    assert collect_multiset(result_df, *columns) == brute_force_groups(rows, config)


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    assert_matches_reference(
        spark, families() + make_edge_case_rows(), SimilarityConfig(block_bytes=50_000)
    )


@pytest.mark.parametrize("words, percent", [(1, 75), (2, 40)])
def test_groups_match_brute_force_when_all_shingles_are_frequent(spark, words, percent):
    rng = random.Random(percent)
    letters = "abcdefghijklmn"[: 14 // words]
    texts = (rng.choices(letters, k=rng.randint(1, 12)) for _ in range(150))
    assert_matches_reference(
        spark,
        list(enumerate(map(" ".join, texts))),
        SimilarityConfig(words, percent, 2_000),
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_prefix(seed: int, n_shingles: int) -> str:
        return " ".join(split_words(generate_text(seed, 104))[: n_shingles + 4])

    rows = [
        (1, make_prefix(1, 100)),
        (2, make_prefix(1, 80)),
        (3, make_prefix(2, 100)),
        (4, make_prefix(2, 79)),
    ]
    actual = collect_multiset(
        similar_groups(frame(spark, rows)), "doc_id", "component_id", "kept"
    )
    assert actual == Counter([(1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True)])


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = families()
    shingle_sets = [make_shingles(text, 5) for _, text in rows]
    representatives = [shingle_sets.index(shingles) for shingles in shingle_sets]
    pairs_df, members_df = find_similar_pairs(frame(spark, rows))
    expected = [
        (*pair, score)
        for pair, score in links(shingle_sets, 80).items()
        if set(pair) <= set(representatives)
    ]
    assert len(expected) > 50
    assert collect_multiset(pairs_df, "a", "b", "jaccard") == Counter(expected)
    assert collect_multiset(members_df, "doc_id", "representative") == Counter(
        enumerate(representatives)
    )


@pytest.mark.parametrize(
    "rows", [[], families() + make_edge_case_rows()[:-1]], ids=["empty", "families"]
)
def test_link_counts_match_brute_force(spark, rows):
    shingle_sets = [make_shingles(text, 5) for _, text in rows]
    n_links = Counter(index for pair in links(shingle_sets, 80) for index in pair)
    result_rows = jaccard.count_similar_documents(frame(spark, rows)).collect()
    expected = Counter(
        (doc_id, n_links[index]) for index, (doc_id, _) in enumerate(rows)
    )
    assert Counter((row.doc_id, row.n_links) for row in result_rows) == expected
    assert Counter(row[:4] for row in result_rows) == brute_force_groups(
        rows, SimilarityConfig()
    )


def test_large_group_verifies_few_candidate_pairs_per_member(spark, monkeypatch):
    candidate_pairs = []
    original_verified = jaccard._PrefixJoin.verified

    def verified_spy(join, pairs):
        candidate_pairs.extend(collect_multiset(pairs, "a", "b").elements())
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard._PrefixJoin, "verified", verified_spy)
    base_text = generate_text(1, 300)
    rows = [(n, apply_random_edits(base_text, n, 2)) for n in range(600)]
    rows += [(600, f"{base_text} {generate_text(2, 300)}")]
    assert collect_multiset(similar_groups(frame(spark, rows)), "component_id") == {
        (0,): 600,
        (600,): 1,
    }
    assert len(set(candidate_pairs)) == len(candidate_pairs) < 20 * len(rows)


def test_keeps_one_complete_row_per_duplicate_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 90)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 1, 1)),
        (None, text),
        (5, other_text),
        (5, other_text),
        (6, None),
    ]
    docs = frame(spark, [*rows, (7, "")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id", "kept") == Counter(
        (doc_id, "kept") for doc_id in (2, 5, 6, 7)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_words(spark, rows):
    assert_matches_reference(spark, rows, SimilarityConfig())
