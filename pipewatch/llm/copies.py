"""Exact deduplication using a 128-bit content hash, verified by byte comparison.

Uses only DataFrame functions. Groups are partially aggregated before the shuffle and looked up with
joins that Spark can split, so heavy skew toward a single text is not a problem.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    min_by,
    regexp_replace,
    sha2,
    substring,
    to_json,
    unhex,
)

from pipewatch.llm.frames import (
    left_join_by_doc,
    min_document_key,
    select_keyed_rows,
    select_keyed_texts,
    stored,
)
from pipewatch.operators.joins import lookup, bitmap_prefilter

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(docs: DataFrame, *, hash_bytes: int = 16) -> DataFrame:
    """Assign each row to a group of rows with identical text after ``normalize_whitespace``.

    Returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept``,
    ``text_sha256`` (of the normalized text) and the row key ``doc``. Rows are grouped by the first
    ``hash_bytes`` bytes of that digest. Only texts that share a hash are shuffled for byte-by-byte
    comparison, so a shorter hash is slower but never changes the result.

    Null and empty texts form one group. Null ids rank last, and ties on id are broken by a hash of
    the raw text. Rows with the same id and text are counted separately and get the same ``kept``
    value. Empty input returns no rows.
    """
    texts_df = select_keyed_texts(docs)
    fingerprints_df = stored(
        _add_text_hashes(texts_df, hash_bytes).drop("text"), "fingerprints"
    )
    duplicate_hashes_df = fingerprints_df.groupBy("hash").count().filter("count > 1")
    candidates_df = bitmap_prefilter(
        texts_df,
        lookup(fingerprints_df, duplicate_hashes_df, ["hash"], "left_semi"),
        ["doc"],
    )
    candidates_df = _add_text_hashes(candidates_df, hash_bytes)
    hash_groups_df = (
        _group_identical_texts(candidates_df)
        .groupBy("hash")
        .agg(
            min_document_key("head").alias("head"),
            F.sum("group_size").alias("group_size"),
            (count("*") > 1).alias("collides"),
        )
    )
    hash_groups_df = stored(hash_groups_df, "copies")

    members_df = lookup(fingerprints_df, hash_groups_df, ["hash"], "left").filter(
        "collides IS NOT TRUE"
    )
    collisions_df = hash_groups_df.filter("collides")
    if not collisions_df.isEmpty():
        colliding_texts_df = lookup(candidates_df, collisions_df, ["hash"], "left_semi")
        resolved_df = lookup(
            colliding_texts_df,
            _group_identical_texts(colliding_texts_df),
            ["hash", "text"],
        )
        members_df = members_df.drop("collides").unionByName(resolved_df.drop("text"))

    representative = coalesce("head", "doc")
    return members_df.select(
        "doc.doc_id",
        representative["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (representative == col("doc")).alias("kept"),
        "text_sha256",
        "doc",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, preserving all columns."""
    return keep_representatives(
        docs, find_exact_duplicates(docs).filter("group_size > 1")
    )


def keep_representatives(docs: DataFrame, members_df: DataFrame) -> DataFrame:
    """Filter ``docs`` by the ``kept`` flags in ``members_df``, which has a ``doc`` per grouped row.

    Rows that belong to no group are retained. If kept rows have the same id and text, only the one
    whose other columns sort first as JSON is retained.
    """
    keep_flags_df = members_df.groupBy("doc").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    keep_flags_df = stored(
        keep_flags_df.filter("NOT kept OR n > 1").drop("n"), "verdicts"
    )
    flagged_df = left_join_by_doc(select_keyed_rows(docs), keep_flags_df)
    deduplicated_df = flagged_df.filter("kept IS NULL").select("row")
    if not keep_flags_df.filter("kept").isEmpty():
        first_row = min_by("row", to_json("row")).alias("row")
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter("kept").groupBy("doc").agg(first_row).select("row")
        )
    return deduplicated_df.select("row.*")


def _add_text_hashes(texts_df: DataFrame, hash_bytes: int) -> DataFrame:
    return (
        texts_df.withColumn("text", normalize_whitespace(col("text")))
        .withColumn("text_sha256", sha2("text", 256))
        .withColumn("hash", unhex(substring("text_sha256", 1, 2 * hash_bytes)))
    )


def _group_identical_texts(hashed_df: DataFrame) -> DataFrame:
    return hashed_df.groupBy("hash", "text").agg(
        min_document_key().alias("head"), count("*").alias("group_size")
    )
