"""Secret detection and credential linking using only DataFrame functions.

Strong patterns are always reported. Weak patterns, such as a username, URL or short password, are
inconclusive on their own and are reported only as part of a credential: a secret close to an
identifier or endpoint in the same paragraph or config section.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    floor,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
)

from pipewatch.llm.frames import select_keyed_texts, stored
from pipewatch.operators.joins import lookup

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A Java regex for one component of a credential. It must not match the empty string.

    Matches are leftmost and non-overlapping. ``value_group`` captures the value, which must be at
    the end of the match. Matches with a value shorter than ``min_length`` are dropped afterwards.
    """

    kind: str
    role: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    weak: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_KEY_START = "(?i)(?<![a-z0-9])"
_VALUE = r"""([^\s"';,<>]+)"""
_BASE64 = "[A-Za-z0-9+/]"

_SECRET_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_PASSCODE = rf"{_KEY_START}(?:pass(?:word|wd|phrase)?|pwd|pin|secret|token|key){_ASSIGNMENT_OPERATOR}{_VALUE}"
_MIXED_CHARS_LOOKAHEAD = "(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])"
_OPAQUE_TOKEN = (
    rf"(?<!{_BASE64})(?={_BASE64}{{32}}){_MIXED_CHARS_LOOKAHEAD}{_BASE64}+=*"
)
_ACCOUNT = rf"{_KEY_START}(?:user(?:_?name)?|login|(?:u|user|client|account|app|key)_?id){_ASSIGNMENT_OPERATOR}{_VALUE}"
_ENDPOINT = rf"{_KEY_START}(?:[a-z][a-z0-9+]{{1,15}}://|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}){_VALUE}"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign", SECRET, _SECRET_ASSIGNMENT, value_group=2, min_length=6
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]+", min_length=20),
    CredentialPattern("hex", SECRET, "[0-9a-f]{24,}"),
    CredentialPattern(
        "passcode", SECRET, _PASSCODE, value_group=1, min_length=3, weak=True
    ),
    CredentialPattern("opaque", SECRET, _OPAQUE_TOKEN, weak=True),
    CredentialPattern(
        "userinfo", SECRET, r"://[^\s/:@]+:([^\s/@]+)(?=@)", value_group=1, weak=True
    ),
    CredentialPattern("account", IDENTIFIER, _ACCOUNT, value_group=1, weak=True),
    CredentialPattern("endpoint", ENDPOINT, _ENDPOINT, value_group=1, weak=True),
)

# A blank line or a config section header starts a new scope.
_SCOPE_BREAK = CredentialPattern(
    "break", "break", r"\n[\x20\t\r]*\n|\n\[[^\]\n]{1,80}\]"
)


def find_secrets(
    docs: DataFrame,
    *,
    rules: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = 300,
) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``, sorted by start and then rule order.

    Each span has ``start`` and ``end`` in code points (end exclusive), ``kind``, ``value_start``,
    ``weak`` and ``linked``. A span is linked if a complementary match in the same scope starts
    within ``reach`` characters of its start. Weak spans are included only if linked.

    Null or empty text yields no spans. Every input row, including duplicates, produces one output
    row, and empty input returns no rows. Only match positions are shuffled, never the text.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    texts_df = select_keyed_texts(docs)
    candidates_df = stored(
        _add_offsets_and_scopes(_extract_matches(texts_df, rules)), "credential-parts"
    )
    fields = ["start", "order", "end", "kind", "value_start", "weak", "linked"]
    spans = sort_array(collect_list(struct(*fields)))
    findings_df = (
        _link_nearby_matches(candidates_df, reach)
        .filter("linked OR NOT weak")
        .groupBy("doc")
        .agg(transform(spans, lambda span: span.dropFields("order")).alias("spans"))
    )
    return lookup(texts_df.select("doc"), findings_df, ["doc"], "left").select(
        "doc.doc_id", coalesce("spans", array()).alias("spans")
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def _extract_matches(
    texts_df: DataFrame, rules: Sequence[CredentialPattern]
) -> DataFrame:
    """Return one row per match, with its length and the ``gap`` since the rule's previous match."""

    def get_lengths(substrings: Column) -> Column:
        return transform(substrings, lambda substring: length(substring))

    def get_match_lengths(rule: CredentialPattern, group: int) -> Column:
        return get_lengths(regexp_extract_all("text", lit(rule.pattern), group))

    def build_match_struct(order: int, rule: CredentialPattern) -> Column:
        match_lengths = arrays_zip(
            get_match_lengths(rule, 0).alias("length"),
            get_match_lengths(rule, rule.value_group).alias("value_length"),
            get_lengths(split("text", rule.pattern)).alias("gap"),
        )
        metadata = {"order": order, **vars(rule)}
        fields = "order", "kind", "role", "min_length", "weak"
        return struct(
            *(lit(metadata[field]).alias(field) for field in fields),
            match_lengths.alias("pieces"),
        )

    # Prefilter: most texts contain no strong match or candidate secret and can be skipped.
    prefilters = [
        col("text").rlike(rule.pattern)
        for rule in rules
        if rule.role == SECRET or not rule.weak
    ]
    matches_by_rule = array(
        *(
            build_match_struct(*indexed_rule)
            for indexed_rule in enumerate([*rules, _SCOPE_BREAK])
        )
    )
    return (
        texts_df.filter(array_contains(array(*prefilters), True))
        .select("doc", inline(matches_by_rule))
        .select("*", posexplode("pieces").alias("place", "piece"))
        .select(
            "doc", "order", "kind", "role", "min_length", "weak", "place", "piece.*"
        )
        .filter("length IS NOT NULL")
        .distinct()
    )


def _add_offsets_and_scopes(matches_df: DataFrame) -> DataFrame:
    """Convert lengths to offsets and assign scope ids. No window spans more than one document."""
    doc_window = Window.partitionBy("doc")
    rule_window = Window.partitionBy("doc", "order").orderBy("place")
    is_break = col("role") == _SCOPE_BREAK.role
    return (
        matches_df.repartition("doc")
        .withColumn("end", F.sum(col("gap") + col("length")).over(rule_window))
        .filter("value_length >= min_length")
        .selectExpr("*", "end - length AS start", "end - value_length AS value_start")
        .withColumn("scope", count_if(is_break).over(doc_window.orderBy("start")))
        .withColumn(
            "found_to",
            expr("max(if(weak, 0, end))").over(doc_window.orderBy("value_start")),
        )
        .filter(~is_break & expr("NOT weak OR found_to < end"))
        .select(
            "doc",
            "scope",
            "order",
            "kind",
            "role",
            "weak",
            "start",
            "value_start",
            "end",
        )
    )


def _link_nearby_matches(candidates_df: DataFrame, reach: int) -> DataFrame:
    """Flag linked matches using a range join with bin size ``reach``, avoiding a pairwise join.

    Any match within ``reach`` is in the same or an adjacent bin, and the nearest match in an
    adjacent bin is its first or last. Each candidate therefore joins to at most three rows.
    """
    binned_df = candidates_df.withColumns(
        {"bin": floor(col("start") / reach), "is_secret": col("role") == SECRET}
    )
    join_keys = ["doc", "scope", "bin", "is_secret"]
    bin_ranges_df = binned_df.groupBy(*join_keys).agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    bin_ranges_df = bin_ranges_df.withColumn("is_secret", ~col("is_secret"))
    bin_ranges_df = bin_ranges_df.withColumn(
        "bin", expr("explode(sequence(bin - 1, bin + 1))")
    )
    is_near = col("start").between(col("first") - reach, col("last") + reach)
    return (
        binned_df.join(bin_ranges_df, join_keys, "left")
        .groupBy(*candidates_df.columns)
        .agg((count_if(is_near) > 0).alias("linked"))
    )
