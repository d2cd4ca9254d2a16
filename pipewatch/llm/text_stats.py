"""Per-document text statistics that measure how closely a text resembles prose."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pipewatch.llm.frames import KEY_TYPE, select_keyed_texts, map_texts
from pipewatch.llm.words import (
    TokenizedBatch,
    covered,
    gram_hashes,
    is_any_of,
    run_start_mask,
)

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?\"'”»…。！？।؟")

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from
    le la les de des du et un une est en que qui dans pour pas sur au
    der die das und den von zu mit ist im dem nicht ein eine sich auf für als
    el los las y del se por con no una su para es al lo
""".split()

_REPEAT_NGRAM_SIZE = 3

# The count columns returned by ``compute_text_stats``, with their descriptions.
STAT_DESCRIPTIONS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_punctuation": "ASCII punctuation characters, symbols included",
    "n_digits": "ASCII digits",
    "n_letter_words": "words with a letter",
    "n_latin_words": "words with a Latin letter",
    "n_plain_words": "words of nothing but letters",
    "n_upper_words": "words with capitals and without small letters",
    "n_stop_words": "words of STOP_WORDS, in either case",
    "n_repeat_words": "words in three-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_ended_lines": "lines that end like a sentence",
}


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return the ``doc`` key and the counts in ``STAT_DESCRIPTIONS`` for each row.

    All counts are 0 for null or empty text.
    """
    schema = ", ".join(
        [f"doc {KEY_TYPE}", *(f"{name} bigint" for name in STAT_DESCRIPTIONS)]
    )
    return map_texts(select_keyed_texts(docs), _compute_batch_stats, schema)


def _compute_batch_stats(batch: pa.RecordBatch) -> dict:
    words = TokenizedBatch(batch["text"])
    vocabulary = words.vocabulary

    def sum_per_doc(vocab_values: pa.Array) -> np.ndarray:
        return words.total(vocab_values.to_numpy(zero_copy_only=False)[words.ids])

    def count_matching_bytes(byte_set: bytes) -> np.ndarray:
        positions = np.flatnonzero(is_any_of(words.data, byte_set))
        return np.diff(np.searchsorted(positions, words.byte_bounds))

    line_counts = [
        _count_lines(text) for text in batch["text"].cast(pa.binary()).to_pylist()
    ]
    n_lines, n_dup_lines, n_ended_lines = np.array(line_counts, np.int64).T
    return {
        "doc": batch["doc"],
        "n_words": words.counts,
        "word_chars": sum_per_doc(pc.utf8_length(vocabulary)),
        "n_symbols": count_matching_bytes(SYMBOLS),
        "n_punctuation": count_matching_bytes(string.punctuation.encode()),
        "n_digits": count_matching_bytes(string.digits.encode()),
        "n_letter_words": sum_per_doc(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_latin_words": sum_per_doc(
            pc.match_substring_regex(vocabulary, r"\p{Latin}")
        ),
        "n_plain_words": sum_per_doc(
            pc.match_substring_regex(vocabulary, r"^[\pL\pM]+$")
        ),
        "n_upper_words": sum_per_doc(pc.utf8_is_upper(vocabulary)),
        "n_stop_words": sum_per_doc(
            pc.is_in(pc.utf8_lower(vocabulary), pa.array(STOP_WORDS))
        ),
        "n_repeat_words": words.total(_repeated_ngram_mask(words)),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_ended_lines": n_ended_lines,
    }


def _count_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_ended_lines = sum(line.rstrip().endswith(SENTENCE_ENDS) for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_ended_lines


def _repeated_ngram_mask(words: TokenizedBatch) -> np.ndarray:
    starts = np.flatnonzero(words.left_in_text() >= _REPEAT_NGRAM_SIZE)
    ngram_keys = (gram_hashes(words.hashes(), _REPEAT_NGRAM_SIZE) + words.owners)[
        starts
    ]
    order = np.argsort(ngram_keys)
    is_first = run_start_mask(ngram_keys[order])
    repeat_starts = starts[order[~(is_first & np.roll(is_first, -1))]]
    return covered(len(words), repeat_starts, repeat_starts + _REPEAT_NGRAM_SIZE)
