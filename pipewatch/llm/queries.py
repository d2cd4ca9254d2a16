"""Reports that run each operator with production settings on a folder of ``<table>.parquet``.

Text, token and span outputs are summarised as counts and digests so that two runs can be
compared.
"""

import os
import warnings
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    trim,
    try_element_at,
)

from pipewatch.llm import (
    bpe,
    copies,
    credentials,
    jaccard,
    licenses,
    mixing,
    quality,
    substrings,
    surrogates,
    urls,
)
from pipewatch.llm.license_templates import BASE_PHRASES
from pipewatch.operators.joins import lookup

RANK_FILE = "byte_bpe_50k.tiktoken"

# Static URL rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)

# Session config for the surrogate secret. Spark redacts it in logs as its name contains "secret".
SURROGATE_SECRET_CONF = "spark.pipewatch.surrogateSecret"
_TRIAL_KEY = "for trial runs only"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(report: str) -> str:
    """Return the DuckDB SQL for a report's full result, written for clarity rather than scale."""
    return (files(__package__) / "sql" / f"{report}.sql").read_text(encoding="utf-8")


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``RANK_FILE`` in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_rank_file(Path(folder, RANK_FILE))


def bpe_round_trip(
    spark: SparkSession, folder: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; report its token count and digests of ids and bytes."""
    docs = read_table(spark, folder).select("doc_id", "text")
    token_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    last_token_end = try_element_at("token_ends", lit(-1))
    return bpe.encode_and_decode(docs, load_vocabulary(tokenizer_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids, 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        coalesce(last_token_end, lit(0)).cast("long").alias("chars_covered"),
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact-duplicate group and whether the document is retained."""
    return copies.find_exact_duplicates(read_table(spark, folder)).drop("doc")


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's main text statistics and quality filter result."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.score_quality(read_table(spark, folder)).select(
        "doc_id",
        *stat_cols,
        "base_failed",
        "kept",
        F.round("quality", 6).alias("quality"),
        array_join("objections", ",").alias("objections"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count in repeated passages and a digest of the remaining text."""
    remaining_text = trim(copies.normalize_whitespace(col("text")))
    return substrings.remove_repeats(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_text, 256).alias("kept_sha256"),
        size("spans").cast("long").alias("n_spans"),
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group and whether the document is retained."""
    return jaccard.similar_groups(read_table(spark, folder)).drop("doc")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document sample in the source mixture with its position in the schedule."""
    return mixing.build_sampling_schedule(read_table(spark, folder)).drop("doc")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret counts by kind and all spans, including linked weak matches."""
    spans = col("spans")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return credentials.find_secrets(read_table(spark, folder)).select(
        "doc_id",
        *(
            count_spans(pattern.kind)
            for pattern in credentials.CREDENTIAL_PATTERNS
            if not pattern.weak
        ),
        sha2(credentials.format_spans(F.filter(spans, lambda s: ~s.weak)), 256).alias(
            "base_sha256"
        ),
        credentials.format_spans(spans).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to host reputation.

    The trailing number in a page's path is its document id. A page counts as a bad outcome for its
    host if any label marks that document as toxic or low quality.
    """
    pages = read_table(spark, folder, "pages")
    _, path = urls.parse_host_and_path(col("url"))
    doc_id = regexp_extract(path, r"/([0-9]+)(?:/|\.html?)?\z", 1).try_cast("long")
    labels = read_table(spark, folder, "labels").groupBy("doc_id")
    labels = labels.agg(expr("bool_or(greatest(quality = 0, toxic = 1)) AS bad"))
    outcomes = lookup(pages.select("url", doc_id.alias("doc_id")), labels, ["doc_id"])
    rules = (struct(*map(lit, rule)) for rule in URL_RULES)
    rules = spark.range(0, 1, 1, 1).select(inline(array(*rules)))
    return urls.classify_urls(pages, outcomes, rules.toDF("host", "path", "verdict"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's base phrase positions, matched license labels and highest score."""

    def format_labels(labels_col: str) -> Column:
        return array_join(array_sort(array_distinct(labels_col)), ",")

    base_matches = F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    return (
        licenses.find_licenses(read_table(spark, folder))
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.start").alias("first_word"),
            array_max("base.start").alias("last_word"),
            format_labels("base.label").alias("base_labels"),
            format_labels("matches.label").alias("labels"),
            coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
        )
    )


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document using the secret key in ``SURROGATE_SECRET_CONF``."""
    key = spark.conf.get(SURROGATE_SECRET_CONF, _TRIAL_KEY)
    if key == _TRIAL_KEY:
        warnings.warn(
            f"{SURROGATE_SECRET_CONF} is not set: surrogates use a public key",
            stacklevel=2,
        )
    return surrogates.pseudonymize_pii(read_table(spark, folder), key.encode()).select(
        "doc_id",
        "text",
        size("spans").cast("long").alias("n_replaced"),
        credentials.format_spans(col("spans")).alias("spans"),
    )


REPORTS = (
    quality_votes,
    exact_dedup,
    jaccard_groups,
    substring_dedup,
    secret_scan,
    license_scan,
    pii_surrogates,
    url_verdicts,
    source_mixture,
    bpe_round_trip,
)
