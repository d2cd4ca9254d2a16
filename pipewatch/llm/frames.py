"""Key, batching and join helpers for document DataFrames, whose text is expensive to shuffle."""

import threading
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pipewatch.folders import materialize
from pipewatch.operators.joins import lookup, bitmap_prefilter

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Spark SQL type of ``document_key``.
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint not null>"

# Target text size per batch. The NumPy code uses tens of bytes of memory per byte of text.
BATCH_BYTES = 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(_raw_text())


def _raw_text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a non-null join key from the document ID and a hash of the text."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(_raw_text())
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def min_document_key(key_col: str = "doc") -> Column:
    """Aggregate to the key with the smallest ID (nulls last), breaking ties by text hash."""
    return F.min(struct(isnull(f"{key_col}.doc_id"), key_col))[key_col]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key ``doc`` and the sanitized ``text``."""
    return docs.select(document_key().alias("doc"), sanitized_text().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the key ``doc`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about ``BATCH_BYTES`` bytes or list items of a column."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_func(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        _, offsets, row_counts = np.unique(
            cumulative_sizes // BATCH_BYTES, return_index=True, return_counts=True
        )
        for offset, row_count in zip(offsets, row_counts):
            yield batch.slice(offset, row_count)


def map_batches(
    df: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows while limiting executor off-heap memory use.

    Arrow batches can be large and are held by both the JVM and the Python worker, so this sets a
    low batch size limit on the session unless one is already configured. Workers are reused across
    tasks, so it also releases unused memory from the Arrow pool.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 4 * BATCH_BYTES)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to small batches split by ``text`` size."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield pa.record_batch(func(batch))

    return map_batches(df, process_partition, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    with _CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        if previous_value != "true":
            with _CONF_LOCK:
                conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def left_join_by_doc(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``df`` to a materialized lookup table with one row per ``doc``.

    Rows ruled out by a fixed-size bitmap prefilter bypass the shuffle.
    """
    joined = lookup(
        bitmap_prefilter(df, lookup_df, ["doc"]), lookup_df, ["doc"], "left"
    )
    return joined.unionByName(
        bitmap_prefilter(df, lookup_df, ["doc"], keep=False), allowMissingColumns=True
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Remove rows whose document key appears in ``excluded_keys.doc``, preserving all columns."""
    drop_flags = stored(
        excluded_keys.select("doc", lit(True).alias("dropped")).distinct(), "dropped"
    )
    return (
        left_join_by_doc(select_keyed_rows(docs), drop_flags)
        .filter(col("dropped").isNull())
        .select("row.*")
    )
