"""An exact self-join on the Jaccard similarity of word shingles.

Two sets can be similar only if their prefixes, the rarest few shingles of each, have one in common.
So only prefixes are joined. Length, positional and suffix filters thin out the pairs, and each
remaining pair is verified once (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008). Documents with the same set enter the join as one.

A text without words, or a null one, has the empty set and links with nothing. Rows that repeat id
and text each get a row and link with each other. A null id loses against any other. An empty table
gives no rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    size,
    struct,
    xxhash64,
)

from pipewatch.llm.copies import keep_representatives
from pipewatch.llm.frames import min_document_key, stored
from pipewatch.llm.repeated_rows import expand_duplicates
from pipewatch.llm.shingles import BLOCK_BYTES, build_ordered_shingle_sets
from pipewatch.operators.components import connected_components
from pipewatch.operators.joins import lookup

_MEMBERSHIP_COLUMNS = (
    "doc_id",
    "n_shingles",
    "component_id",
    "component_size",
    "kept",
    "doc",
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents link if their shingles of ``words`` words overlap in ``percent`` of their union.

    ``block_bytes`` is how much text a task works on at once, and does not affect results.
    """

    words: int = 5
    percent: int = 80
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )


def similar_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """For every row, the group of all documents that links lead to.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id),
    ``component_size``, ``kept`` (true for one document of each group) and the key ``doc``.

    A group of a million near copies has too many links to list, and needs only a million of them.
    So each set first tries the leaders of its prefix shingles. The full join that follows leaves
    out only pairs that are connected by then, which cannot change any group.
    """
    join = _PrefixJoin(docs, similarity)
    tried = stored(join.leader_pairs(), "tried-pairs")
    first = stored(connected_components(join.verified(tried)), "first-groups")
    untried = lookup(join.pairs_across(first), tried, ["a", "b"], "left_anti")
    bridges = join.verified(untried).selectExpr("group_x AS a", "group_y AS b")

    groups = join.single_groups()
    for labels in (first, connected_components(bridges)):
        groups = _relabel_groups(groups, labels)
    return _build_group_membership(join.documents, groups).select(*_MEMBERSHIP_COLUMNS)


def count_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """``similar_groups`` with ``n_links``, the number of other rows that each row links with.

    Counting takes every link between different sets, like ``similar_pairs``. Documents with the
    same set are counted without being paired.
    """
    join = _PrefixJoin(docs, similarity)
    links = stored(join.all_links(), "links")
    groups = join.single_groups()
    ends = links.selectExpr("stack(2, a, b, b, a) AS (own, group)")
    partners = lookup(ends, groups, ["group"]).groupBy("own").agg(F.sum("n_rows"))
    groups = lookup(groups, partners.toDF("group", "n_partners"), ["group"], "left")
    members = _build_group_membership(
        join.documents, _relabel_groups(groups, connected_components(links))
    )
    copies = "coalesce(set_rows, component_size) - 1"
    return members.selectExpr(
        *_MEMBERSHIP_COLUMNS, f"{copies} + coalesce(n_partners, 0) AS n_links"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Every link between different sets, and the documents that have each set.

    The links are (``a``, ``b``, ``jaccard``), where ``a < b`` are each the smallest id among the
    documents with one set. The members are (``doc_id``, ``representative``). A group of near copies
    has quadratically many links; where only groups are needed, use ``similar_groups``.
    """
    join = _PrefixJoin(docs, similarity)
    documents = join.documents.filter("n_shingles > 0").select("doc.doc_id", "digest")
    smallest = documents.groupBy("digest").agg(F.min("doc_id").alias("representative"))
    names = join.sets.select("set_id", "head.doc_id")
    links = join.all_links()
    for end in "ab":
        links = lookup(links, names.toDF(end, f"id_{end}"), [end])
    return (
        links.selectExpr(
            "least(id_a, id_b) AS a", "greatest(id_a, id_b) AS b", "jaccard"
        ),
        lookup(documents, smallest, ["digest"]).select("doc_id", "representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """One row, with all its columns, of each group of ``similar_groups``."""
    return keep_representatives(
        docs, similar_groups(docs, similarity).filter("component_size > 1")
    )


class _PrefixJoin:
    """The distinct sets that could have a link, and the steps of joining them."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self.percent = similarity.percent
        documents = build_ordered_shingle_sets(
            docs, similarity.words, self.percent, similarity.block_bytes
        )
        self.documents = stored(documents, "shingle-sets")
        least_overlap = f"({self.percent} * n_shingles + 99) div 100"
        sets = (
            self.documents.filter("suffix IS NOT NULL")
            .groupBy("digest")
            .agg(
                min_document_key().alias("head"),
                F.sum("n_rows").alias("n_rows"),
                *(
                    F.first(name).alias(name)
                    for name in ("n_shingles", "suffix", "spread")
                ),
            )
        )
        sets = sets.selectExpr(
            "monotonically_increasing_id() AS set_id",
            "digest",
            "head",
            "n_rows",
            "n_shingles AS size",
            "size(suffix) AS n_shared",
            f"slice(suffix, 1, int(size(suffix) - {least_overlap} + 1)) AS prefix",
            "suffix",
            "spread",
        )
        self.sets = stored(sets, "distinct-sets")

    def single_groups(self) -> DataFrame:
        """Each set as a ``group`` of its own."""
        return self.sets.select(
            "digest", "head", "n_rows", col("set_id").alias("group")
        )

    def all_links(self) -> DataFrame:
        """Every pair of sets that links, with its ``jaccard``."""
        no_groups = self.sets.selectExpr("set_id AS node", "set_id AS component").limit(
            0
        )
        return self.verified(self.pairs_across(no_groups).select("a", "b"))

    def leader_pairs(self) -> DataFrame:
        """Pair each set with two leaders of each of its prefix shingles.

        One is the set in which the shingle comes earliest, as it does in the original of edited
        copies. The other is drawn at random, and so most likely belongs to the largest group.
        """
        postings = self._postings(self.sets.withColumn("group", col("set_id")))
        earliest = F.min(struct("position", "entry"))["entry"]
        drawn = F.min(struct(xxhash64("group"), "entry"))["entry"]
        leaders = (
            postings.filter("indexed")
            .groupBy("shingle")
            .agg(array_distinct(array(earliest, drawn)).alias("leaders"))
        )
        met = lookup(postings, leaders, ["shingle"]).withColumn(
            "leader", explode("leaders")
        )
        ids = col("entry.set_id"), col("leader.set_id")
        return (
            met.filter((ids[0] != ids[1]) & self._may_link(col("entry"), col("leader")))
            .select(least(*ids).alias("a"), greatest(*ids).alias("b"))
            .distinct()
        )

    def pairs_across(self, labels: DataFrame) -> DataFrame:
        """All candidate pairs ``a < b`` that lie in different groups, ``group_x`` and ``group_y``.

        Groups meet first, one row per shingle and group, with the loosest bounds of their members.
        Members are then fetched only for the meetings that those bounds do not rule out.
        """
        grouped = _relabel_groups(self.sets.withColumn("group", col("set_id")), labels)
        postings = stored(self._postings(grouped).drop("position"), "postings")
        small = postings.filter("indexed").selectExpr(
            "shingle", "group AS group_x", "entry AS x"
        )
        large = postings.selectExpr("shingle", "group AS group_y", "entry AS y")

        def loosest(side: DataFrame, entry: str) -> DataFrame:
            bounds = (
                f"named_struct('size', min({entry}.size), 'reach', max({entry}.reach))"
            )
            return side.groupBy("shingle", f"group_{entry}").agg(
                expr(f"{bounds} AS any_{entry}")
            )

        x, y, any_x, any_y = map(col, ("x", "y", "any_x", "any_y"))
        met = lookup(loosest(small, "x"), loosest(large, "y"), ["shingle"])
        met = met.filter(
            (col("group_x") != col("group_y")) & _passes_size_filter(any_x, any_y)
        )
        met = lookup(met, small, ["shingle", "group_x"]).filter(
            _passes_size_filter(x, any_y)
        )
        met = lookup(met, large, ["shingle", "group_y"]).filter(
            (x < y) & self._may_link(x, y)
        )
        return met.selectExpr(
            "least(x.set_id, y.set_id) a",
            "greatest(x.set_id, y.set_id) b",
            "group_x",
            "group_y",
        ).distinct()

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs that link, with their ``jaccard``.

        The suffix filter comes first, and spares fetching the shingles: both suffixes are split at
        the same pivots, and in each range they cannot share more than the fewer of the two has.
        """
        fewer = "zip_with(spread_a, spread_b, (a, b) -> least(a, b))"
        at_most = f"aggregate({fewer}, 0L, (total, count) -> total + count)"
        likely = self._with_both(pairs, "size", "spread").filter(
            self._suffices(expr(at_most))
        )
        counted = self._with_both(likely.drop("spread_a", "spread_b"), "suffix").select(
            *pairs.columns,
            "size_a",
            "size_b",
            # As a generator, the count is computed once and not again for the filter.
            explode(array(size(array_intersect("suffix_a", "suffix_b")))).alias(
                "overlap"
            ),
        )
        return counted.filter(self._suffices(col("overlap").cast("long"))).selectExpr(
            *pairs.columns, "overlap / (size_a + size_b - overlap) AS jaccard"
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """One row per prefix shingle, whose ``entry`` has the set's size, id and reach.

        If this is the first shingle that the set shares with another, at most the shingles from
        here on are common to both. ``reach`` is the largest partner for which that is enough. The
        smaller set of a link reaches its own size, so only such postings are ``indexed``.
        """
        reach = (
            f"bigint(n_shared - place) * {100 + self.percent} div {self.percent} - size"
        )
        return sets.select(
            "*", posexplode("prefix").alias("place", "shingle")
        ).selectExpr(
            "shingle",
            "group",
            "size - n_shared + place AS position",
            f"struct(size, set_id, {reach} AS reach) AS entry",
            f"{reach} >= size AS indexed",
        )

    def _may_link(self, x: Column, y: Column) -> Column:
        """The length filter and the positional filter."""
        sizes = x["size"], y["size"]
        return (
            100 * least(*sizes) >= self.percent * greatest(*sizes)
        ) & _passes_size_filter(x, y)

    def _suffices(self, overlap: Column) -> Column:
        return 100 * overlap >= self.percent * (col("size_a") + col("size_b") - overlap)

    def _with_both(self, pairs: DataFrame, *columns: str) -> DataFrame:
        for end in "ab":
            names = (f"{column}_{end}" for column in columns)
            pairs = lookup(
                pairs, self.sets.select("set_id", *columns).toDF(end, *names), [end]
            )
        return pairs


def _passes_size_filter(x: Column, y: Column) -> Column:
    return (x["size"] <= y["reach"]) & (y["size"] <= x["reach"])


def _relabel_groups(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = lookup(rows, labels.withColumnRenamed("node", "group"), ["group"], "left")
    return joined.withColumn("group", coalesce("component", "group")).drop("component")


def _build_group_membership(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Groups are summed up over distinct sets, so the documents go through a single join."""
    groups = stored(groups, "groups")
    totals = groups.groupBy("group").agg(
        min_document_key("head").alias("head"), F.sum("n_rows").alias("group_rows")
    )
    sets = groups.drop("head").withColumnRenamed("n_rows", "set_rows")
    by_digest = lookup(sets, totals, ["group"])
    return (
        lookup(
            expand_duplicates(documents.drop("suffix", "spread")),
            by_digest,
            ["digest"],
            "left",
        )
        .withColumn("head", coalesce("head", "doc"))
        .selectExpr(
            "*",
            "doc.doc_id",
            "head.doc_id AS component_id",
            "coalesce(group_rows, if(n_shingles > 0, n_rows, 1)) AS component_size",
            "doc = head AS kept",
        )
    )
