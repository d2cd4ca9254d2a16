"""Per-document word shingle sets, ordered by ascending document frequency.

Counting with one row per shingle would shuffle many times the size of the corpus. Instead,
documents are partitioned into blocks, and shingles into the same number of buckets. Each block
sends its partial counts to each bucket as one pair of arrays, and receives global counts only for
shingles in multiple documents. A bucket receives even a very common shingle at most once per block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from pipewatch.llm.frames import KEY_TYPE, select_keyed_texts, split_batches, stored
from pipewatch.llm.repeated_rows import collapse_duplicates
from pipewatch.llm.words import (
    TokenizedBatch,
    sizes_to_offsets,
    build_list_array,
    gram_hashes,
    run_start_mask,
)
from pipewatch.operators.groups import get_shuffle_partitions

BLOCK_BYTES = 4 * 2**20

# Minimum block size when splitting a small corpus across all tasks.
_MIN_BLOCK_BYTES = 2**19

# Number of leading hash bits that select a shingle's bin in the ``spread`` histogram.
_SPREAD_BITS = 7

# Estimated per-row overhead in a block, excluding the text.
_ROW_BYTES = 100

_COUNTS_SCHEMA = "block int, bucket int, keys array<int>, counts array<int>"
_SETS_SCHEMA = f"""doc {KEY_TYPE}, n_rows bigint, n_shingles bigint, digest binary,
    suffix array<bigint>, spread array<int>"""


def build_ordered_shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold_percent: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build one shingle set per distinct ``doc``, with its input row count in ``n_rows``.

    A shingle is a 64-bit hash of ``shingle_size`` ASCII-lowercased words; a shorter text is one
    shingle. ``digest`` identifies the full set. Shingles unique to one document sort first and
    cannot match, so only the remaining ``suffix`` is returned, with ``spread``, its histogram over
    fixed hash ranges. Both are null if the suffix is less than ``threshold_percent`` of the set.
    """
    texts = select_keyed_texts(docs)
    sizes = stored(texts.select("doc", octet_length("text").alias("n_bytes")), "sizes")
    total_bytes = sizes.agg(F.sum(col("n_bytes") + _ROW_BYTES)).first()[0] or 1
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    # Grow blocks on a very large corpus so a bucket has no more rows than a block has shingles.
    n_blocks = math.ceil(total_bytes / max(block_bytes, math.isqrt(8 * total_bytes)))
    n_blocks = max(n_blocks, min(n_partitions, total_bytes // _MIN_BLOCK_BYTES))
    counter = _ShingleCounter(shingle_size, threshold_percent, n_blocks)

    def repartition_by_id(df: DataFrame, id_col: str) -> DataFrame:
        """Partition directly by id, since hash partitioning so few values would cause skew."""
        return df.repartitionById(min(n_partitions, n_blocks), id_col)

    block_id = pmod(xxhash64("doc"), lit(n_blocks)).cast("int")
    distinct_docs = repartition_by_id(
        collapse_duplicates(texts, sizes).withColumn("block", block_id), "block"
    )
    partial_counts = distinct_docs.groupBy("block").applyInArrow(
        lambda block: counter.count(block), _COUNTS_SCHEMA
    )
    global_counts = (
        repartition_by_id(partial_counts, "bucket")
        .groupBy("bucket")
        .applyInArrow(_aggregate_global_counts, _COUNTS_SCHEMA)
    )
    cogrouped = distinct_docs.groupBy("block").cogroup(
        repartition_by_id(global_counts, "block").groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda block, counts: counter.order(block, counts), _SETS_SCHEMA
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles by slot: their bucket combined with the low 32 bits of their hash.

    Shingles that collide in a slot share the sum of their counts. This can only overestimate a
    frequency, and does so consistently across documents, which is all prefix filtering requires.
    """

    length: int
    percent: int
    n_buckets: int

    def count(self, block: pa.Table) -> pa.Table:
        shingles, _ = self._sets(block)
        slots, counts = np.unique(self._slots(shingles), return_counts=True)
        bucket_starts = np.flatnonzero(run_start_mask(slots >> 32))
        offsets = np.append(bucket_starts, len(slots))
        columns = {
            "block": np.full(len(bucket_starts), block["block"][0].as_py(), np.int32),
            "bucket": (slots[bucket_starts] >> 32).astype(np.int32),
            "keys": build_list_array(slots.astype(np.int32), offsets),
            "counts": build_list_array(counts.astype(np.int32), offsets),
        }
        return pa.table(columns)

    def order(self, block: pa.Table, global_counts: pa.Table) -> pa.Table:
        shingles, offsets = self._sets(block)
        frequencies = _lookup_frequencies(self._slots(shingles), global_counts)
        digests, suffixes, histograms = zip(
            *(
                self._describe(shingles[start:end], frequencies[start:end])
                for start, end in zip(offsets[:-1], offsets[1:])
            )
        )
        columns = {
            "doc": block["doc"],
            "n_rows": block["n_rows"],
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "suffix": pa.array(suffixes, pa.list_(pa.int64())),
            "spread": pa.array(histograms, pa.list_(pa.int32())),
        }
        return pa.table(columns)

    def _describe(self, shingles: np.ndarray, frequencies: np.ndarray) -> tuple:
        digest = xxhash.xxh3_128_digest(shingles)
        is_shared = frequencies > 1
        shared = shingles[is_shared]
        if not len(shared) or 100 * len(shared) < self.percent * len(shingles):
            return digest, None, None
        bins = (shared >> (64 - _SPREAD_BITS)) % 2**_SPREAD_BITS
        histogram = np.bincount(bins, minlength=2**_SPREAD_BITS).astype(np.int32)
        return (
            digest,
            shared[np.argsort(frequencies[is_shared], kind="stable")],
            histogram,
        )

    def _sets(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's sorted distinct shingles as a flat array with offsets."""
        batches = split_batches(block.select(["text"]).to_batches(), "text")
        shingles, sizes = zip(*(self._shingled(batch["text"]) for batch in batches))
        pa.default_memory_pool().release_unused()
        return np.concatenate(shingles), sizes_to_offsets(np.concatenate(sizes))

    def _shingled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedBatch(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = gram_hashes(hashes, self.length)
        keep_mask = words.left_in_text() >= self.length
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - start >= self.length:
                shingles[start : end - self.length + 1].sort()
            elif end > start:
                shingles[start] = gram_hashes(hashes[start:end], self.length)[0]
                keep_mask[start] = True
        keep_mask &= run_start_mask(shingles, words.owners)
        return shingles[keep_mask], words.total(keep_mask)

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        return ((shingles >> 32) % self.n_buckets) << 32 | shingles & 0xFFFFFFFF


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("keys", "counts")
    )
    return (
        keys,
        counts,
        sizes_to_offsets(pc.list_value_length(table["keys"]).to_numpy()),
    )


def _lookup_frequencies(slots: np.ndarray, global_counts: pa.Table) -> np.ndarray:
    """Look up each slot's count (default 1). Binary search uses less memory than a hash table."""
    keys, counts, offsets = _unpack_counts(global_counts)
    if not len(keys):
        return np.ones(len(slots), np.int32)
    buckets = np.repeat(
        global_counts["bucket"].to_numpy().astype(np.int64), np.diff(offsets)
    )
    shared_slots, source_indices = np.unique(
        buckets << 32 | keys.view(np.uint32), return_index=True
    )
    positions = np.searchsorted(shared_slots[:-1], slots)
    return np.where(
        shared_slots[positions] == slots, counts[source_indices][positions], 1
    )


def _aggregate_global_counts(bucket: pa.Table) -> pa.Table:
    """Return the corpus-wide counts of each block's keys, keeping only counts greater than one."""
    keys, counts, offsets = _unpack_counts(bucket)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = (
        np.bincount(key_indices, counts)
        .clip(max=np.iinfo(np.int32).max)
        .astype(np.int32)[key_indices]
    )
    is_shared = totals > 1
    offsets = sizes_to_offsets(is_shared)[offsets]
    columns = {
        "block": bucket["block"],
        "bucket": bucket["bucket"],
        "keys": build_list_array(keys[is_shared], offsets),
        "counts": build_list_array(totals[is_shared], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)
