import base64
import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
import tiktoken

from pipewatch.llm import bpe
from pipewatch.llm.queries import RANK_FILE, bpe_round_trip, load_vocabulary
from tests.llm.corpus import (
    collect_multiset,
    frame,
    make_edge_case_rows,
    read_sample_rows,
    sha256,
)

TEXT_FRAGMENTS = [
    *"ab Z9 \n\t\r\v\f.'é漢😀\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301"
]
TEXT_FRAGMENTS += ["'ll", "'S", " the"]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="module")
def yardstick() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_random_texts(count: int) -> list[tuple[int, str]]:
    rng = random.Random(0)
    return [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 40))))
        for n in range(count)
    ]


def test_token_ids_match_tiktoken_and_round_trip(
    spark, vocabulary, yardstick, monkeypatch
):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 1_000)
    rows = make_random_texts(3_000) + make_edge_case_rows()
    rows += [(-1, "<|endoftext|>"), (-2, "a" * 20_001), (-3, " " * 999)]
    decoded_rows = bpe.decode(
        bpe.encode(frame(spark, rows), vocabulary), vocabulary
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(row.token_ids), row.decoded_text, row.kept)
        for row in decoded_rows
    )
    assert actual == Counter(
        (doc_id, tuple(yardstick.encode_ordinary(text or "")), text or "", "kept")
        for doc_id, text in rows
    )


def test_token_offsets_cover_all_overlapping_characters(spark, vocabulary, yardstick):
    rows = make_random_texts(300)
    for row in bpe.encode(frame(spark, rows), vocabulary).collect():
        byte_to_char = [
            char_index
            for char_index, c in enumerate(rows[row.doc_id][1])
            for _ in c.encode()
        ]
        byte_offsets = [
            0,
            *accumulate(map(len, yardstick.decode_tokens_bytes(row.token_ids))),
        ]
        assert row.token_starts == [
            byte_to_char[offset] for offset in byte_offsets[:-1]
        ]
        assert row.token_ends == [
            byte_to_char[offset - 1] + 1 for offset in byte_offsets[1:]
        ]


def test_decode_handles_partial_characters_and_unknown_ids(
    spark, vocabulary, yardstick
):
    ids = yardstick.encode_ordinary("a😀")
    rows = [(1, ids), (2, ids[:-1]), (3, None), (4, [ids[0], None, -5, 10**6])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "n int, token_ids array<int>"), vocabulary
    )
    rows_by_id = {row.n: row for row in decoded_df.collect()}
    texts = [rows_by_id[n].decoded_text for n in (1, 2, 3, 4)]
    assert texts == ["a😀", "a\ufffd", "", "a" + "\ufffd" * 3]
    assert rows_by_id[2].decoded_bytes == yardstick.decode_bytes(ids[:-1])


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(frame(spark, []), vocabulary), vocabulary).collect() == []
    )


def test_report_matches_tiktoken_on_sample_corpus(spark, corpus, yardstick):
    expected = Counter()
    for doc_id, text in read_sample_rows(corpus):
        ids = yardstick.encode_ordinary(text := text or "")
        expected[
            doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text), len(text)
        ] += 1
    assert collect_multiset(bpe_round_trip(spark, corpus), "*") == expected
