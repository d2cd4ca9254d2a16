"""Filter pages by URL, using explicit rules first and then empirical Bayes host reputation.

Few hosts have enough labelled pages for a reliable estimate, so each host's bad-page rate is shrunk
towards its registered domain's rate, the domain's towards its suffix's, and the suffix's towards
the global rate. The shrinkage strength is estimated from the data at each level.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from pipewatch.llm.frames import stored
from pipewatch.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For all other hosts, the last label is the suffix.
COMPOUND_SUFFIXES = tuple(
    "ac.uk co.uk gov.uk org.uk com.au com.br com.cn com.mx co.in co.jp co.nz co.za".split()
)

# Maps each level of the hierarchy to its parent.
_PARENT_LEVELS = {"suffix": "web", "domain": "suffix", "site": "domain"}

# Minimum and maximum prior strength, as a pseudo-count of pages.
_PRIOR_STRENGTH_RANGE = 2.0, 200.0


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for reputation-based blocking.

    A host is blocked if its bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``.
    """

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path that follow the first ``://``.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    lowercase_host = translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return lowercase_host.alias("host"), path.alias("path")


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each row of ``pages`` (``page_id``, ``url``).

    ``outcomes`` (``url``, ``bad``) holds the labelled pages. A rule in ``rules`` (``host``,
    ``path``, ``verdict``) matches URLs on its host or any subdomain by path prefix. The longest
    matching rule applies, and block takes precedence in a tie. If no rule matches, the host's
    reputation is used. Also returns ``host``, ``path``, ``rule``, and the host's ``n_labelled``
    page count, posterior ``bad_rate`` and ``bad_rate_bound``.

    Null and malformed URLs are grouped under the empty host. Null outcomes and incomplete rules are
    ignored. Rows are not deduplicated: each is counted and each gets a verdict. Without outcomes no
    host is blocked by reputation, and an empty ``pages`` table returns no rows.
    """
    parsed_pages = pages.select("page_id", *parse_host_and_path(col("url")))
    labelled = outcomes.select(parse_host_and_path(col("url"))[0], "bad")
    hosts = labelled.unionByName(
        parsed_pages.select("host"), allowMissingColumns=True
    ).groupBy("host")
    hosts = stored(
        hosts.agg(count("bad").alias("n"), count_if("bad").alias("k")), "hosts"
    )
    reputation = compute_host_reputation(hosts, config)
    hosts_with_rules = lookup(
        reputation, _match_rules_to_hosts(hosts, rules), ["host"], "left"
    )

    matching_rules = F.filter(
        "rules", lambda rule: col("path").startswith(rule["prefix"])
    )
    reputation_verdict = when(col("bad_rate_bound") > config.max_bad_rate, BLOCK)
    return (
        lookup(parsed_pages, hosts_with_rules, ["host"], "left")
        .withColumn("best", array_max(matching_rules))
        .select(
            *parsed_pages.columns,
            "best.rule",
            coalesce("best.verdict", reputation_verdict, lit(ALLOW)).alias("verdict"),
            "n_labelled",
            "bad_rate",
            "bad_rate_bound",
        )
    )


def compute_host_reputation(
    hosts: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Compute the posterior bad-page rate for each host.

    ``hosts`` has one row per ``host``, with ``k`` bad pages out of ``n`` labelled. Each group's
    prior mean is its parent's posterior mean excluding the group's own pages, to avoid double
    counting. ``bad_rate_bound`` is the Wilson lower bound at the posterior's mean and strength,
    which approximates the beta distribution's quantile.
    """
    hierarchy = _with_hierarchy(hosts, config.compound_suffixes)
    counts_by_level = {
        level: hierarchy.groupBy(level, parent).agg(
            F.sum("n").alias("n"), F.sum("k").alias("k")
        )
        for level, parent in _PARENT_LEVELS.items()
    }
    total_n, total_k = (
        total or 0 for total in hosts.agg(F.sum("n"), F.sum("k")).first()
    )
    # Use a uniform prior for the global rate.
    alpha = lit(1.0 + total_k)
    strength = lit(2.0 + total_n)
    for level, parent in _PARENT_LEVELS.items():
        counts = (
            counts_by_level[level].drop(parent).toDF(level, f"n_{level}", f"k_{level}")
        )
        hierarchy, n, k = (
            lookup(hierarchy, counts, [level]),
            col(f"n_{level}"),
            col(f"k_{level}"),
        )
        prior_strength = _estimate_prior_strength(counts_by_level[level], parent)
        alpha = prior_strength * (alpha - k) / (strength - n) + k
        strength = prior_strength + n

    rate = alpha / strength
    z = NormalDist().inv_cdf(config.confidence)
    lower_bound = (alpha + z**2 / 2 - z * sqrt(alpha * (1 - rate) + z**2 / 4)) / (
        strength + z**2
    )
    return hierarchy.select(
        "host",
        col("n_site").alias("n_labelled"),
        F.round(rate, 6).alias("bad_rate"),
        F.round(lower_bound, 6).alias("bad_rate_bound"),
    )


def _with_hierarchy(hosts: DataFrame, compound_suffixes: Sequence[str]) -> DataFrame:
    """Add the ``site``, ``domain``, ``suffix`` and ``web`` hierarchy columns.

    ``site`` is the host without user info, port or trailing dot. An IP address is its own domain.
    """
    site = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    tld, last_two, last_three = (
        substring_index("site", ".", -n_labels) for n_labels in (1, 2, 3)
    )
    is_ip = col("site").rlike(r"^[0-9.]+\z|^\[")
    is_compound = last_two.isin(*compound_suffixes)
    return hosts.withColumn("site", site).withColumns(
        {
            "domain": when(is_ip, col("site"))
            .when(is_compound, last_three)
            .otherwise(last_two),
            "suffix": when(is_ip, "[ip]").when(is_compound, last_two).otherwise(tld),
            "web": lit("all"),
        }
    )


def _estimate_prior_strength(counts: DataFrame, parent: str) -> float:
    """Estimate the beta-binomial prior strength by the method of moments.

    Higher variance between groups with the same parent gives a weaker prior.
    """
    parent_stats = (
        counts.filter("n > 0")
        .groupBy(parent)
        .agg(
            expr("count(*) - 1 AS df_between"),
            expr("sum(n - 1) AS df_within"),
            expr("sum(k / n * k) - sum(k) / sum(n) * sum(k) AS ss_between"),
            expr("sum(k - k / n * k) AS ss_within"),
            expr("sum(n) - sum(pow(n, 2)) / sum(n) AS spread"),
        )
    )
    sums = parent_stats.agg(*map(F.sum, parent_stats.columns[1:])).first()
    df_between, df_within, ss_between, ss_within, effective_size = sums
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    if not df_between or not df_within:
        return min_strength
    var_within = ss_within / df_within
    var_between = (ss_between - df_between * var_within) / effective_size
    return (
        min(max(var_within / var_between, min_strength), max_strength)
        if var_between > 0
        else max_strength
    )


def _match_rules_to_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains.

    Uses a join so that it scales to millions of rules.
    """
    name = concat("host", "path")
    rule = struct(
        length(name), "verdict", name.alias("rule"), col("path").alias("prefix")
    )
    valid_rules = rules.dropna(subset=["host", "path", "verdict"])
    max_labels = valid_rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    parents = array(*(substring_index("host", ".", -n - 1) for n in range(max_labels)))
    host_parents = hosts.select(
        "host", explode(array_distinct(parents)).alias("parent")
    )
    return (
        lookup(
            host_parents,
            valid_rules.select("host", rule).toDF("parent", "rule"),
            ["parent"],
        )
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )
