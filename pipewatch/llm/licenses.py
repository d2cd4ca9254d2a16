"""Detect license text using n-gram matching and diagonal voting.

Each document's word n-grams are joined to an index of template n-grams. Every match votes for a
*diagonal* (document position minus template position), so an exact copy of a template puts all its
votes on one diagonal. Insertions and deletions shift later votes to nearby diagonals, which are
merged into bands. Passages with enough votes are then aligned with the template word by word.
"""

import string
from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    lag,
    posexplode,
    struct,
)

from pipewatch.llm.frames import (
    KEY_TYPE,
    left_join_by_doc,
    select_keyed_texts,
    map_texts,
    stored,
)
from pipewatch.llm.license_templates import TEMPLATES, LicenseTemplate
from pipewatch.llm.words import (
    TokenizedBatch,
    sizes_to_offsets,
    build_list_array,
    gram_hashes,
)

# Limits the size of the template index, which is broadcast and has about one row per word.
MAX_TEMPLATE_WORDS = 1_000_000

_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_lowercase + string.digits).encode())
)

# Words per n-gram. A shorter template is indexed as a single n-gram of its own length.
_NGRAM_SIZE = 3

# Maximum diagonal shift, in words, allowed for a single insertion or deletion.
_MAX_DRIFT = 8

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int64(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
_SCAN_SCHEMA = """doc_id bigint, n_words bigint, matches array<struct<
    start: bigint, end: bigint, template: bigint, label: string, score: double>>"""


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` (sorted by start) for each row.

    Text is split on ASCII control characters, spaces and punctuation, and A-Z is lowercased. Each
    match has ``start`` and ``end`` word offsets (end exclusive), the ``template`` index, the
    ``label`` and a ``score`` from 0 to 1. Every occurrence of an exact-match template is reported.

    Null or empty texts have no words and no matches. Every input row, including duplicates, gets an
    output row, and empty input produces empty output. Only texts with a candidate passage need to
    be shuffled.
    """
    texts = select_keyed_texts(docs)
    template_index = _TemplateIndex(templates)
    index_df = docs.sparkSession.createDataFrame(template_index.index())
    ngrams = map_texts(
        texts, template_index.grams, f"doc {KEY_TYPE}, grams array<bigint>"
    )
    votes = ngrams.select("doc", posexplode("grams").alias("place", "gram"))
    votes = votes.join(broadcast(index_df), "gram")
    passages_agg = collect_list(struct("template", "start", "end")).alias("passages")
    candidates = stored(
        _find_candidate_passages(votes).groupBy("doc").agg(passages_agg),
        "license-passages",
    )
    return map_texts(
        left_join_by_doc(texts, candidates), template_index.verify, _SCAN_SCHEMA
    )


def _find_candidate_passages(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and keep those that meet the template's vote threshold."""
    keys = ["doc", "template", "length", "drift", "quorum"]
    diagonals = votes.groupBy(*keys, expr("place - offset AS diagonal")).agg(
        collect_set("offset").alias("offsets")
    )
    diagonal_window = Window.partitionBy("doc", "template").orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "drift"
    )
    return (
        diagonals.withColumn("is_apart", starts_new_band)
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy(*keys, "band")
        .agg(
            expr("greatest(min(diagonal), 0) AS start"),
            expr("max(diagonal) + length AS end"),
            expr("size(array_distinct(flatten(collect_list(offsets)))) AS votes"),
        )
        .filter("votes >= quorum")
    )


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    return TokenizedBatch(pc.ascii_lower(texts), _SEPARATORS)


def _get_word_bytes(
    words: TokenizedBatch, row: int, start: int = 0, end: int | None = None
) -> list[bytes]:
    word_ids = words.ids[words.bounds[row] : words.bounds[row + 1]][start:end]
    return words.vocabulary.take(word_ids).cast(pa.binary()).to_pylist()


class _TemplateIndex:
    """N-gram index of license templates, tokenized the same way as documents."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self.templates = list(templates)
        words = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        if not 0 < len(words) <= MAX_TEMPLATE_WORDS or not words.counts.all():
            raise ValueError(
                f"each template needs a word, and all at most {MAX_TEMPLATE_WORDS}"
            )
        self.spelled = [_get_word_bytes(words, row) for row in range(len(templates))]
        self.hashes = np.split(words.hashes(), words.bounds[1:-1])
        self.gram_sizes = sorted(set(np.minimum(words.counts, _NGRAM_SIZE)))

    def index(self) -> pa.Table:
        """Build a table of all template n-grams with their drift limits and vote thresholds."""
        rows = []
        for template_id, (template, hashes) in enumerate(
            zip(self.templates, self.hashes)
        ):
            size = min(len(hashes), _NGRAM_SIZE)
            ngrams = gram_hashes(hashes, size)[: len(hashes) - size + 1].tolist()
            # Each mismatched word can invalidate up to ``size`` n-grams.
            max_mismatches = int((1 - template.min_score) * len(hashes))
            thresholds = {
                "drift": min(max_mismatches, _MAX_DRIFT),
                "quorum": max(1, len(ngrams) - size * max_mismatches),
            }
            rows += [
                {
                    "gram": ngram,
                    "offset": offset,
                    "template": template_id,
                    "length": len(hashes),
                    **thresholds,
                }
                for offset, ngram in enumerate(ngrams)
            ]
        return pa.Table.from_pylist(rows)

    def grams(self, batch: pa.RecordBatch) -> dict:
        """Compute the ordered n-gram hashes for each text and n-gram size."""
        words, ngram_arrays = _tokenize(batch["text"]), []
        hashes = words.hashes()
        words_remaining = words.left_in_text()
        for size in self.gram_sizes:
            offsets = sizes_to_offsets(np.maximum(words.counts - size + 1, 0))
            ngram_arrays.append(
                build_list_array(
                    gram_hashes(hashes, size)[words_remaining >= size], offsets
                )
            )
        doc_keys = [batch["doc"]] * len(ngram_arrays)
        return {
            "doc": pa.concat_arrays(doc_keys),
            "grams": pa.concat_arrays(ngram_arrays),
        }

    def verify(self, batch: pa.RecordBatch) -> dict:
        words, matches = _tokenize(batch["text"]), []
        for row, passages in enumerate(batch["passages"].to_pylist()):
            alignments = (
                self._align(words, row, **passage) for passage in passages or ()
            )
            matches.append(sorted(set(filter(None, alignments))))
        return {
            "doc_id": batch["doc"].field("doc_id"),
            "n_words": words.counts,
            "matches": pa.array(matches, pa.list_(_MATCH_TYPE)),
        }

    def _align(
        self, words: TokenizedBatch, row: int, template: int, start: int, end: int
    ) -> tuple | None:
        template_words = self.spelled[template]
        passage_words = _get_word_bytes(words, row, start, end)
        *blocks, _ = SequenceMatcher(
            None, passage_words, template_words, autojunk=False
        ).get_matching_blocks()
        if not blocks:
            return None
        match_start = start + blocks[0].a
        match_end = start + blocks[-1].a + blocks[-1].size
        score = (
            2
            * sum(block.size for block in blocks)
            / (match_end - match_start + len(template_words))
        )
        if score < self.templates[template].min_score:
            return None
        return match_start, match_end, template, self.templates[template].label, score
