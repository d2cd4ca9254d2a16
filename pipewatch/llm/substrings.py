"""Substring deduplication by relative Lempel-Ziv parsing.

The corpus is its own dictionary, partitioned into blocks by content. Every window of words has an
*anchor* (a minimizer): the smallest hash of its short n-grams, usually shared with its neighbours.
A run of windows with the same anchor is a *segment*, and an anchor's segments form one *reference
block*. Equal windows have equal anchors, so a document is factored against every block that could
match it, and the total size of the blocks grows only linearly with the corpus.

Text is shuffled only for anchors that occur at least twice. A skewed anchor with too many segments
is salted across several blocks. Each emits its distinct windows, which are counted across blocks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    expr,
    pmod,
    struct,
    xxhash64,
)

from pipewatch.llm.frames import (
    KEY_TYPE,
    left_join_by_doc,
    select_keyed_texts,
    map_texts,
    split_batches,
    stored,
)
from pipewatch.llm.repeated_rows import collapse_duplicates
from pipewatch.llm.words import (
    TokenizedBatch,
    sizes_to_offsets,
    covered,
    from_byte_buffer,
    build_list_array,
    gram_hashes,
    run_start_mask,
)
from pipewatch.operators.joins import lookup, bitmap_prefilter

_ANCHORS_SCHEMA = f"doc {KEY_TYPE}, anchor bigint, start int, end int, periodic boolean"
_SEGMENTS_SCHEMA = (
    f"doc {KEY_TYPE}, anchor bigint, start int, n_blocks bigint, text string"
)
_PHRASES_SCHEMA = f"doc {KEY_TYPE}, start int, end int, fingerprint binary"
_CLEANED_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint,
    spans array<struct<start: bigint, end: bigint>>, text string"""


def remove_repeats(
    docs: DataFrame, *, window: int = 35, block_segments: int = 256
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Duplicates are detected on the input and all occurrences are removed, even within one document.
    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets (end
    exclusive) and the remaining ``text``, whitespace preserved, for each row. ``block_segments`` is
    the approximate limit on segments per anchor in a block and does not affect the result.

    Null and empty texts have no words, and texts shorter than the window are unchanged. Duplicate
    rows match each other. Empty input returns no rows.
    """
    if window < 1 or block_segments < 1:
        raise ValueError("window and block_segments must be positive")
    texts = select_keyed_texts(docs)
    parser = _Parser(window)

    anchors = stored(map_texts(texts, parser.anchor, _ANCHORS_SCHEMA), "anchors")
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(count("*").alias("n"), bool_or("periodic").alias("periodic"))
        .filter("n > 1 OR periodic")
        .select("anchor", ceil(col("n") / block_segments).alias("n_blocks"))
    )
    candidate_spans = _collect_spans_by_doc(
        lookup(anchors.drop("periodic"), repeated_anchors, ["anchor"])
    )

    distinct_docs = collapse_duplicates(
        bitmap_prefilter(texts, candidate_spans, ["doc"]), anchors.filter("start = 0")
    )
    # Two copies of a duplicate row are enough to produce a match, whatever its count.
    copy_index = expr("explode(sequence(1, least(n_rows, 2)))")
    candidate_docs = lookup(distinct_docs, candidate_spans, ["doc"]).withColumn(
        "copy", copy_index
    )
    blocks = (
        map_texts(candidate_docs, _extract_segments, _SEGMENTS_SCHEMA)
        .repartition("anchor", pmod(xxhash64("doc", "start"), "n_blocks"))
        .sortWithinPartitions("anchor")
    )
    phrases = stored(blocks.mapInArrow(parser.parse, _PHRASES_SCHEMA), "phrases")

    literals = phrases.filter("fingerprint IS NOT NULL")
    duplicate_fingerprints = literals.groupBy("fingerprint").count().filter("count > 1")
    spans = phrases.filter("fingerprint IS NULL").unionByName(
        lookup(literals, duplicate_fingerprints, ["fingerprint"], "left_semi")
    )
    return map_texts(
        left_join_by_doc(texts, _collect_spans_by_doc(spans.drop("fingerprint"))),
        _remove_spans,
        _CLEANED_SCHEMA,
    )


def _collect_spans_by_doc(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct spans into an array, bounded by the document's length."""
    distinct_spans = collect_set(struct(*spans.drop("doc").columns)).alias("spans")
    return stored(spans.groupBy("doc").agg(distinct_spans), "spans")


def _flatten_spans(batch: pa.RecordBatch, words: TokenizedBatch) -> tuple:
    """Flatten spans into row indices, span structs and batch-level start and end word offsets."""
    spans = batch["spans"].flatten()
    sizes = pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    starts, ends = (
        words.bounds[rows] + spans.field(name).to_numpy() for name in ("start", "end")
    )
    return rows, spans, starts, ends


def _extract_segments(batch: pa.RecordBatch) -> dict:
    words = TokenizedBatch(batch["text"])
    rows, spans, starts, ends = _flatten_spans(batch, words)
    data = words.data.tobytes()
    byte_offsets = (words.starts[starts], words.ends[ends - 1])
    segments = [
        data[start:end]
        for start, end in zip(*(offsets.tolist() for offsets in byte_offsets))
    ]
    return {
        "doc": batch["doc"].take(rows),
        **{name: spans.field(name) for name in ("anchor", "start", "n_blocks")},
        "text": pa.array(segments, pa.binary()).view(pa.string()),
    }


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = TokenizedBatch(batch["text"])
    is_removed = covered(len(words), *_flatten_spans(batch, words)[2:])
    run_offsets = np.append(
        np.flatnonzero(run_start_mask(is_removed, words.owners)), len(words)
    )
    starts, ends = (
        offsets[is_removed[run_offsets[:-1]]]
        for offsets in (run_offsets[:-1], run_offsets[1:])
    )
    rows = words.owners[starts]
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], ends - words.bounds[rows]], ["start", "end"]
    )
    # Remove each span together with its trailing whitespace.
    start_bytes = words.starts[starts]
    next_word_bytes = np.append(words.starts, len(words.data))[ends]
    end_bytes = np.minimum(next_word_bytes, words.byte_bounds[rows + 1])
    split_points = np.concatenate(
        [[0], np.ravel([start_bytes, end_bytes], "F"), [len(words.data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
    )
    span_offsets = np.searchsorted(starts, words.bounds)
    text_offsets = (
        words.byte_bounds - sizes_to_offsets(end_bytes - start_bytes)[span_offsets]
    )
    return {
        "doc_id": batch["doc"].field("doc_id"),
        "n_words": words.counts,
        "n_removed": words.total(is_removed),
        "spans": build_list_array(spans, span_offsets),
        "text": from_byte_buffer(words.data[keep_mask], text_offsets),
    }


@dataclass(frozen=True)
class _Parser:
    window: int

    @property
    def seed(self) -> int:
        """Anchor n-gram size in words. Smaller gives longer segments but more false candidates."""
        return max(1, self.window // 3)

    @property
    def seeds_per_window(self) -> int:
        """N-grams per window. Also caps windows per segment, which periodic text could exceed."""
        return self.window - self.seed + 1

    def anchor(self, batch: pa.RecordBatch) -> dict:
        """Split texts into segments. A ``periodic`` one repeats its anchor and may match itself."""
        words = TokenizedBatch(batch["text"])
        seed_hashes = gram_hashes(words.hashes(), self.seed)
        min_hashes, width = seed_hashes.copy(), 1
        while step := min(width, self.seeds_per_window - width):
            min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        windows = np.flatnonzero(words.left_in_text() >= self.window)
        is_run_start = run_start_mask(min_hashes[windows], words.owners[windows])
        offset_in_run = windows - np.maximum.accumulate(
            np.where(is_run_start, windows, 0)
        )
        start_indices = np.flatnonzero(offset_in_run % self.seeds_per_window == 0)
        starts = windows[start_indices]
        n_windows = np.diff(start_indices, append=len(windows))
        anchor_repeats = (seed_hashes[:-1] == min_hashes[1:]) & (
            seed_hashes[:-1] == min_hashes[:-1]
        )
        cumulative_repeats = sizes_to_offsets(anchor_repeats)
        rows = words.owners[starts]
        starts_in_doc = starts - words.bounds[rows]
        return {
            "doc": batch["doc"].take(rows),
            "anchor": min_hashes[starts],
            "start": starts_in_doc.astype(np.int32),
            "end": (starts_in_doc + n_windows + self.window - 1).astype(np.int32),
            "periodic": cumulative_repeats[starts + n_windows - 1]
            > cumulative_repeats[starts],
        }

    def parse(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Factor segments sorted by anchor, processing the blocks of many anchors at a time."""
        pending = []
        for batch in split_batches(batches, "text"):
            segments = pa.concat_batches([*pending, batch])
            anchors = segments["anchor"].to_numpy()
            is_split = segments["n_blocks"][-1].as_py() > 1
            n_ready = (
                len(anchors) if is_split else np.searchsorted(anchors, anchors[-1])
            )
            pending = [segments.slice(n_ready)]
            yield self._phrases(segments.slice(0, n_ready))
        yield from map(self._phrases, pending)

    def _phrases(self, segments: pa.RecordBatch) -> pa.RecordBatch:
        """Return long factors; for split anchors, fingerprint each window's first occurrence."""
        words = TokenizedBatch(segments["text"])
        hashes = words.hashes()
        n_remaining = words.left_in_text()
        starts, ends, sources = self._factors(
            words, self._index(hashes, n_remaining), n_remaining
        )

        is_split_window = (segments["n_blocks"].to_numpy() > 1)[words.owners] & (
            n_remaining >= self.window
        )
        is_backref = sources < starts
        seen_before = covered(
            len(words), starts[is_backref], ends[is_backref] - self.window + 1
        )
        literals = np.flatnonzero(is_split_window & ~seen_before)
        digests = [
            xxhash.xxh3_128_digest(hashes[pos : pos + self.window])
            for pos in literals.tolist()
        ]
        fingerprints = pa.array([None] * len(starts) + digests, pa.binary())
        starts = np.append(starts, literals)
        ends = np.append(ends, literals + self.window)
        rows = words.owners[starts]
        shift = segments["start"].to_numpy()[rows] - words.bounds[rows]
        columns = {
            "doc": segments["doc"].take(rows),
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
            "fingerprint": fingerprints,
        }
        return pa.record_batch(columns)

    def _index(self, hashes: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        """Build circular hash chains linking each window to the previous one with the same hash."""
        windows = np.flatnonzero(n_remaining >= self.window)
        window_hashes = gram_hashes(hashes, self.window)
        sorted_windows = windows[np.argsort(window_hashes[windows], kind="stable")]
        is_first = run_start_mask(window_hashes[sorted_windows])
        predecessors = np.roll(sorted_windows, 1)
        predecessors[is_first] = sorted_windows[np.roll(is_first, -1)]
        hash_chain = np.arange(len(hashes) + 1)
        hash_chain[sorted_windows] = predecessors
        return hash_chain

    def _factors(
        self, words: TokenizedBatch, hash_chain: np.ndarray, n_remaining: np.ndarray
    ) -> np.ndarray:
        """Parse all segments in lockstep, left to right; return factor starts, ends and sources.

        The hash chain supplies a candidate source, and the factor is extended while the actual
        words match. A window crossing the factor's end may match elsewhere, so parsing resumes at
        the first window not fully contained in the factor.
        """
        candidates = np.append(
            np.flatnonzero(hash_chain != np.arange(len(hash_chain))), len(words)
        )
        offsets = np.arange(self.window + self.seeds_per_window)
        factors = [np.empty((3, 0), np.int64)]
        cursor = candidates[np.searchsorted(candidates, words.bounds[:-1])]
        limit = words.bounds[1:]
        source = hash_chain[cursor]
        while (active := cursor < limit).any():
            cursor = cursor[active]
            source = source[active]
            limit = limit[active]
            cursor_ids, source_ids = words.ids.take(
                np.add.outer([cursor, source], offsets), mode="clip"
            )
            max_length = np.minimum(n_remaining[cursor], n_remaining[source])
            length = (
                (cursor_ids == source_ids) & (offsets < max_length[:, None])
            ).argmin(axis=1)
            is_match = length >= self.window
            factors.append(np.array([cursor, cursor + length, source])[:, is_match])

            # On a hash collision, try the next source until the chain is exhausted.
            should_advance = is_match | (hash_chain[source] == cursor)
            next_pos = cursor + np.where(is_match, length - self.window + 1, 1)
            cursor = np.where(
                should_advance,
                candidates[np.searchsorted(candidates, next_pos)],
                cursor,
            )
            source = hash_chain[np.where(should_advance, cursor, source)]
        return np.concatenate(factors, axis=1)
