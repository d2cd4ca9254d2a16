import random
import re
from collections import Counter

import pytest

from pipewatch.llm import licenses
from pipewatch.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from pipewatch.llm.licenses import find_licenses
from pipewatch.llm.queries import license_scan
from pipewatch.llm.words import gram_hashes
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    frame,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

MIT_WORDS = next(notice.text.split() for notice in NOTICES if notice.label == "mit")


def brute_force_license_scan(text: str | None) -> tuple[int, tuple]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(phrase.text.split(), phrase.label) for phrase in BASE_PHRASES]
    starts = range(len(words))
    matches = (
        (i, label)
        for i in starts
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    )
    return len(words), tuple(matches)


def assert_matches_reference(spark, extra_rows: list) -> None:
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "all rights",
        "Reserved",
        "general public",
        "license",
        "é",
        "_",
    ]
    rng = random.Random(0)
    separators = (rng.choice(" \n-\xa0") for _ in range(400))
    rows = [
        (n, sep.join(rng.choices(fragments, k=n % 15)))
        for n, sep in enumerate(separators)
    ]
    rows += [rows[14], (None, "cc by " * 2_000), *extra_rows]
    actual = Counter(
        (doc_id, n_words, tuple((match.start, match.label) for match in matches))
        for doc_id, n_words, matches in find_licenses(
            frame(spark, rows), BASE_PHRASES
        ).collect()
    )
    assert actual == Counter(
        (doc_id, *brute_force_license_scan(text)) for doc_id, text in rows
    )


def test_finds_all_phrase_occurrences(spark):
    assert_matches_reference(spark, make_edge_case_rows())


def test_verification_rejects_colliding_hashes(spark, monkeypatch):
    monkeypatch.setattr(licenses, "gram_hashes", lambda *args: gram_hashes(*args) % 3)
    assert_matches_reference(spark, [])


def test_edited_notice_yields_one_match_across_alignment_diagonals(spark):
    edited_words = [
        *MIT_WORDS[:12],
        "or",
        "any",
        "legal",
        "entity",
        *MIT_WORDS[12:25],
        *MIT_WORDS[27:38],
        "x",
        *MIT_WORDS[38:],
    ]
    passages = [
        MIT_WORDS,
        edited_words,
        MIT_WORDS + MIT_WORDS,
        MIT_WORDS[:15],
        sorted(MIT_WORDS),
    ]
    rows = [
        (n, " ".join([generate_text(1, 30), *passage, generate_text(2, 30)]))
        for n, passage in enumerate(passages)
    ]
    matches_by_doc = {
        row.doc_id: row.matches for row in find_licenses(frame(spark, rows)).collect()
    }
    n_words = brute_force_license_scan(" ".join(MIT_WORDS))[0]
    assert [
        [(m.label, m.start, m.end) for m in matches_by_doc[n]] for n in range(5)
    ] == [
        [("mit", 30, 30 + n_words)],
        [("mit", 30, 33 + n_words)],
        [("mit", 30, 30 + n_words), ("mit", 30 + n_words, 30 + 2 * n_words)],
        [],
        [],
    ]
    assert (matches_by_doc[0][0].score, matches_by_doc[1][0].score) == (
        1,
        2 * (n_words - 2) / (2 * n_words + 3),
    )


def test_empty_table_and_empty_template(spark):
    assert find_licenses(frame(spark, [])).collect() == []
    with pytest.raises(ValueError, match="needs a word"):
        find_licenses(frame(spark, []), [LicenseTemplate("none", "...")])


def test_report_matches_brute_force_on_sample_corpus(spark, corpus):
    expected = Counter()
    for doc_id, text in read_sample_rows(corpus):
        n_words, matches = brute_force_license_scan(text)
        starts = [start for start, _ in matches] or [None]
        labels = {label for _, label in matches}
        expected[
            doc_id,
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(sorted(labels)),
        ] += 1
    report_df = license_scan(spark, corpus)
    assert collect_multiset(report_df.drop("labels", "score"), "*") == expected
    assert {("apache-2.0",), ("cc-by,cc-by-nc",), ("gpl,gpl-3.0",)} <= collect_multiset(
        report_df, "labels"
    ).keys()
