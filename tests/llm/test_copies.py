import re
from collections import Counter, defaultdict

import pytest

from pipewatch.llm.copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    Rows,
    collect_multiset,
    frame,
    make_edge_case_rows,
    generate_text,
    sha256,
)


def brute_force_dedup(rows: Rows) -> Counter:
    groups, result = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        result.update(
            (member_id, keep_id, len(ids), member_id == keep_id, sha256(text))
            for member_id in ids
        )
    return result


@pytest.mark.parametrize("hash_bytes", [16, 1])
def test_matches_brute_force_even_when_hashes_collide(spark, hash_bytes):
    whitespace_variants = ["a b", "a  b", "a\tb", "a\n b", "a \r\nb", " a b", "a b "]
    whitespace_variants += ["A b", "a\xa0b", "ab", " "]
    texts = (
        whitespace_variants
        + [generate_text(n % 400, 12) for n in range(600)]
        + ["hot"] * 250
    )
    rows = list(enumerate(texts))[::-1] + make_edge_case_rows()
    result_df = find_exact_duplicates(frame(spark, rows), hash_bytes=hash_bytes)
    assert collect_multiset(result_df.drop("doc"), "*") == brute_force_dedup(rows)


def test_keeps_one_complete_row_per_duplicate_group(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (0, "b"),
        (2, "c"),
        (2, "c"),
        (None, "d"),
        (3, "d"),
        (None, "e"),
    ]
    docs = frame(spark, [*rows, (5, ""), (4, None), (6, "f g"), (6, "f\tg")])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(1, "a"), (0, "b"), (2, "c"), (3, "d"), (None, "e"), (4, None)]
    tied_rows = [(6, "f g"), (6, "f\tg")]
    assert collect_multiset(deduped_df, "doc_id", "text") in [
        Counter([*expected, row]) for row in tied_rows
    ]


def test_empty_table(spark):
    assert drop_exact_duplicates(frame(spark, [])).collect() == []
