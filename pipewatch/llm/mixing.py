"""Mix sources with temperature sampling, using only built-in DataFrame functions.

A source's weight is its token share raised to an exponent: 1 preserves the corpus distribution and
0 weights all sources equally. Each source's documents are then sampled in blocks, reshuffled every
epoch, until its share of the token budget is exhausted.

A null source is treated as a separate source. Documents without tokens, including null and empty
texts, are never sampled. Duplicate rows are sampled independently. Empty input produces empty
output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from pipewatch.llm.frames import document_key, select_keyed_rows, stored, sanitized_text
from pipewatch.llm.repeated_rows import collapse_duplicates, expand_duplicates
from pipewatch.operators.joins import lookup

# Each pass evaluates all possible midpoints for this many bisection steps in a single aggregation.
_BISECTIONS_PER_PASS = 7
_PASSES = 3

# Number of leading rank bits used to bucket an epoch's blocks into slices for the cumulative sum.
_SLICE_BITS = 12


@dataclass(frozen=True)
class MixtureConfig:
    """Source weighting and token budget settings for temperature sampling.

    The exponent is lowered from 1 until the weights' entropy reaches ``target_entropy`` (a fraction
    of the uniform distribution's entropy), or until a source would exceed ``max_epochs`` epochs.
    ``budget`` is the number of tokens to sample, as a multiple of the corpus token count.
    """

    target_entropy: float = 0.9999
    max_epochs: float = 1.4
    budget: float = 1.0
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be positive and at most max_epochs")
        if not 0 <= self.target_entropy <= 1 or self.block_tokens < 1:
            raise ValueError(
                "target_entropy must be from 0 to 1, and block_tokens positive"
            )


def compute_source_weights(
    source_totals: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight``, ``token_budget`` and ``epochs`` columns to per-source totals.

    The input needs one row per source with positive ``source_tokens``, and is scanned repeatedly.
    """
    exponent = _bisect_exponent(source_totals, config)
    raw_weight = F.pow("source_tokens", lit(exponent))
    total_tokens, weight_sum = source_totals.agg(
        F.sum("source_tokens"), F.sum(raw_weight)
    ).first()
    weight = raw_weight / (weight_sum or 1)
    token_budget = F.round(weight * (config.budget * (total_tokens or 0)), 3)
    return source_totals.withColumns(
        {
            "exponent": lit(exponent),
            "weight": F.round(weight, 12),
            "token_budget": token_budget,
            "epochs": token_budget / col("source_tokens"),
        }
    )


def build_sampling_schedule(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Build a schedule with one row for each time a document is sampled from its ``source``.

    Returns ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (zero-based), ``token_offset`` (within
    the source's samples), ``position``, the source's ``weight``, ``exponent`` and the key ``doc``.
    Sorting by ``position`` (0 to 1) interleaves the sources in proportion to their weights.

    The document that crosses a source's budget is included with the probability that meets the
    budget in expectation, which avoids systematic bias across many small sources. ``token_count``
    defaults to the word count.
    """
    return _sample_documents(_count_tokens(docs, token_count), config)


def mix(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Resample and order ``docs`` according to ``build_sampling_schedule``, preserving all columns.

    Rows with the same ID, text and source are treated as interchangeable.
    """
    doc_sizes = _count_tokens(docs, token_count)
    keys = ["doc", "origin"]
    samples = _sample_documents(doc_sizes, config).select(
        "doc", struct("source"), "position"
    )
    samples = stored(samples.toDF(*keys, "position"), "draws")
    unique_rows = collapse_duplicates(
        select_keyed_rows(docs).withColumn("origin", struct("row.source")),
        doc_sizes,
        keys,
    )
    return lookup(samples, unique_rows, keys).orderBy("position", "doc").select("row.*")


def _count_tokens(docs: DataFrame, token_count: Column | None) -> DataFrame:
    """Return ``origin`` and ``n_tokens`` for rows with tokens, numbering duplicates in ``copy``."""
    word_count = regexp_count(sanitized_text(), lit(r"[^\x20\x09-\x0D]+"))
    n_tokens = (word_count if token_count is None else token_count).cast("long")
    doc_sizes = docs.groupBy(document_key(), struct("source"), n_tokens).count()
    doc_sizes = stored(doc_sizes.toDF("doc", "origin", "n_tokens", "n_rows"), "sizes")
    return expand_duplicates(doc_sizes.filter("n_tokens > 0"))


def _sample_documents(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    source_totals = stored(
        doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("source_tokens")),
        "totals",
    )
    source_weights = compute_source_weights(source_totals, config)

    seed = lit(config.seed)
    n_blocks = ceil(col("source_tokens") / config.block_tokens)
    doc_blocks = lookup(doc_sizes, source_totals, ["origin"]).select(
        *doc_sizes.columns, pmod(xxhash64(seed, "doc", "copy"), n_blocks).alias("block")
    )
    samples = lookup(
        doc_blocks,
        _compute_block_offsets(doc_blocks, source_weights, seed),
        ["origin", "block"],
    )
    random_order = xxhash64(seed, "epoch", "doc", "copy"), "doc", "n_tokens"
    offset = col("block_offset") + _token_offset(
        ["origin", "epoch", "block"], *random_order
    )
    phase = pmod(xxhash64(seed, "origin"), lit(2**32)) / 2**32
    return (
        samples.withColumns({"token_offset": offset, "phase": phase})
        .selectExpr(
            "doc.doc_id",
            "origin.source",
            "n_tokens",
            "epoch",
            "token_offset",
            "(token_offset + n_tokens * phase) / token_budget AS position",
            "weight",
            "exponent",
            "doc",
        )
        .filter("position < 1")
    )


def _bisect_exponent(source_totals: DataFrame, config: MixtureConfig) -> float:
    """Find the smallest exponent that exceeds neither ``target_entropy`` nor ``max_epochs``.

    Entropy and the maximum epoch count both decrease as the exponent increases.
    """
    tokens = col("source_tokens")
    exponent = col("exponent")
    raw_weight = F.pow(tokens, exponent)
    entropy = log(F.sum(raw_weight)) - exponent * F.sum(
        raw_weight * log(tokens)
    ) / F.sum(raw_weight)
    epochs = (
        config.budget * F.sum(tokens) * F.max(raw_weight / tokens) / F.sum(raw_weight)
    )
    exceeds_entropy = F.round(entropy - config.target_entropy * log(count("*")), 12) > 0
    exceeds_limits = exceeds_entropy | (F.round(epochs, 12) > config.max_epochs)

    low, step = 0.0, 1.0
    for _ in range(_PASSES):
        step /= 2**_BISECTIONS_PER_PASS
        candidates = transform(
            sequence(lit(0), lit(2**_BISECTIONS_PER_PASS - 1)), lambda n: low + step * n
        )
        by_exponent = source_totals.withColumn("exponent", explode(candidates)).groupBy(
            "exponent"
        )
        low = (
            by_exponent.agg(when(exceeds_limits, exponent).alias("low"))
            .agg(F.max("low"))
            .first()[0]
        )
        if low is None:
            return 0.0
    return low + step


def _token_offset(keys: list[str], *order_by: Column | str) -> Column:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_tokens").over(cumulative_window) - col("n_tokens")


def _compute_block_offsets(
    doc_blocks: DataFrame, source_weights: DataFrame, seed: Column
) -> DataFrame:
    """Compute ``block_offset`` per block and epoch, for blocks starting within the source's budget.

    The cumulative sum runs within slices and then across them, so no window partition holds an
    entire source.
    """
    block_tokens = F.sum("n_tokens").alias("n_tokens")
    blocks = (
        lookup(
            doc_blocks.groupBy("origin", "block").agg(block_tokens),
            source_weights,
            ["origin"],
        )
        .filter("token_budget > 0")
        .withColumn("epoch", explode(sequence(lit(0), ceil("epochs") - 1)))
        .withColumn("rank", xxhash64(seed, "origin", "epoch", "block"))
        .withColumn("slice", shiftright("rank", 64 - _SLICE_BITS))
    )
    keys = ["origin", "epoch", "slice"]
    slices = blocks.groupBy(*keys).agg(block_tokens)
    slices = slices.select(
        *keys, _token_offset(keys[:2], "slice").alias("slice_offset")
    )
    offset = expr("epoch * source_tokens + slice_offset") + _token_offset(
        keys, "rank", "block"
    )
    return (
        blocks.join(slices, keys)
        .select(*source_weights.columns, "epoch", "block", offset.alias("block_offset"))
        .filter("block_offset < token_budget")
    )
