"""An exact Jaccard self-join on word shingles, using vertical partitioning.

The global shingle order is split into fragments (``build_shingle_sets``). A pair's overlap is
counted per fragment and then summed, so no task needs two whole documents; see Rong et al.,
"Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (ICDE 2017).
Only candidate pairs that pass the lossless prefix and position filters are verified.

A document's set holds its distinct n-grams of ``shingle_words`` words, split on ASCII whitespace,
with A-Z lowercased. A shorter text is a single shingle. Null or blank text has an empty set and
matches nothing. The similarity ``threshold`` is inclusive. Shingles are compared by hash.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    shiftright,
    struct,
)

from lapsewatch.llm.busy_keys import SkewedKeys
from lapsewatch.llm.columns import row_key
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.shingle_sets import FRAGMENT_SHIFT, build_shingle_sets
from lapsewatch.operators.layout import union_all, with_group_aggregates
from lapsewatch.sources.workspace import materialize_to_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8


class JaccardJoin:
    """A materialized similarity index of ``docs``. Identical sets share one representative."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold lies in (0, 1]."
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._sets = materialize_to_parquet(
            build_shingle_sets(docs, shingle_words, self._threshold), "shingle-sets"
        )
        overlapping = self._sets.filter(col("n_shared") > 0).select("node", "digest")
        with_original = with_group_aggregates(
            overlapping, ["digest"], ["node"], original=F.min("node")
        )
        self._copies = materialize_to_parquet(
            with_original.filter(col("node") != col("original")).drop("digest"),
            "equal-sets",
        )
        self._postings = materialize_to_parquet(self._prefix_postings(), "postings")
        self._busy_ranks = SkewedKeys.of(self._postings, "rank")

    def _prefix_postings(self) -> DataFrame:
        """Build one posting per representative and prefix rank, with that rank's ``leader``.

        ``reach`` is the size of the largest set that the shingles from this rank on could still
        match. The leader is the most typical set with the rank: the one whose ``reach`` exceeds
        its own size by the most.
        """
        representatives = self._sets.filter(col("n_shared") > 0).join(
            self._copies, "node", "left_anti"
        )
        exploded = representatives.select(
            "node",
            "n_shingles",
            "n_shared",
            posexplode("prefix").alias("place", "rank"),
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        size = col("n_shingles")
        max_match_size = (
            expr(f"(n_shared - place) * {numerator + denominator} DIV {numerator}")
            - size
        )
        posting = struct(
            (max_match_size - size).alias("spare"),
            "node",
            size.alias("size"),
            max_match_size.alias("reach"),
        )
        postings = with_group_aggregates(
            exploded.select("rank", posting.alias("holder")),
            ["rank"],
            ["holder.node"],
            holders=count("*"),
            smallest=F.min("holder.size"),
            leader=F.max("holder"),
        )
        can_match = (col("holders") > 1) & (col("holder.reach") >= col("smallest"))
        return postings.filter(can_match).select("rank", "holder", "leader")

    def _similar(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct candidate pairs (``holder``, ``partner``) that meet the threshold."""
        left, right = col("holder"), col("partner")
        can_match = (left["size"] <= right["reach"]) & (right["size"] <= left["reach"])
        pairs = candidates.filter(can_match & (left["node"] != right["node"])).select(
            least(left["node"], right["node"]).alias("a"),
            greatest(left["node"], right["node"]).alias("b"),
            (left["size"] + right["size"]).alias("sizes"),
        )
        pairs = materialize_to_parquet(pairs.distinct(), "candidates")
        # The join keys are skewed: the leader of a large group is paired with every member.
        with_a_segments = SkewedKeys.of(pairs, "a").join(
            pairs, self._segments("a"), spread_by="b"
        )
        segment_pairs = SkewedKeys.of(pairs, "b").join(
            with_a_segments, self._segments("b"), spread_by="a", also_on=["fragment"]
        )
        partial_overlap = F.size(array_intersect("a_ranks", "b_ranks"))
        overlaps = segment_pairs.groupBy("a", "b", "sizes").agg(
            F.sum(partial_overlap).alias("common")
        )
        intersection = col("common")
        union = col("sizes") - col("common")
        numerator, denominator = self._threshold.as_integer_ratio()
        similar = overlaps.filter(intersection * denominator >= union * numerator)
        return similar.select("a", "b", (intersection / union).alias("similarity"))

    def _segments(self, side: str) -> DataFrame:
        ranks_col = f"{side}_ranks"
        rows = self._sets.select(
            col("node").alias(side), explode("segments").alias(ranks_col)
        )
        return rows.withColumn(
            "fragment", shiftright(col(ranks_col)[0], FRAGMENT_SHIFT)
        )

    def _classes(self, roots: DataFrame, output_col: str) -> DataFrame:
        """Label each input row with the smallest ``doc_id`` sharing its root, and flag that row."""
        rows = self._sets.select("node", "doc_id", "n_shingles", "text_hash")
        rows = rows.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        sort_key = struct(col("doc_id").isNull(), "doc_id", "text_hash", "node")
        labelled = with_group_aggregates(
            rows, ["root"], ["node"], first=F.min(sort_key)
        )
        return labelled.withColumns(
            {
                output_col: col("first.doc_id"),
                "is_first": col("first.node") == col("node"),
            }
        )

    def components(self) -> DataFrame:
        """Assign each input row to a connected component of the similarity graph.

        Returns ``doc_id``, ``n_shingles``, ``component_id``, ``is_first`` and ``text_hash``.
        ``component_id`` is the smallest ``doc_id`` in the component, with nulls sorted last.
        ``is_first`` marks exactly one row per component, even among duplicate rows.

        A large cluster of near-duplicates has too many pairs to verify, and few are needed to
        connect it. Each set is therefore first compared with the leaders of its prefix ranks. After
        that, only cross-component pairs can change the result, and all of those are verified.
        """
        leader_pairs = self._postings.withColumnRenamed("leader", "partner")
        initial_roots = connected_components(
            materialize_to_parquet(self._similar(leader_pairs), "leader-links")
        )

        postings = self._postings.withColumn("node", col("holder.node"))
        with_root = postings.join(initial_roots, "node", "left").select(
            "rank", "holder", coalesce("root", "node").alias("core"), "leader.node"
        )
        skewed_leaders = SkewedKeys.of(self._postings.select("leader.node"), "node")
        with_leader_root = skewed_leaders.join(
            with_root, initial_roots, spread_by="holder.node", how="left"
        )
        # If two sets are in different components, at least one is outside the leader's component.
        unmatched = with_leader_root.filter("core != coalesce(root, node)").select(
            "rank", "holder", "core"
        )
        partners = with_root.select(
            "rank", col("holder").alias("partner"), col("core").alias("partner_core")
        )
        candidates = self._busy_ranks.join(
            partners, unmatched, spread_by="partner.node"
        )
        cross_component = candidates.filter("core != partner_core")
        cross_edges = materialize_to_parquet(
            self._similar(cross_component), "bridges"
        ).select("a", "b")

        edges = union_all(
            [initial_roots.toDF("a", "b"), cross_edges, self._copies.toDF("a", "b")]
        )
        labelled = self._classes(connected_components(edges), "component_id")
        return labelled.select(
            "doc_id", "n_shingles", "component_id", "is_first", "text_hash"
        )

    def _equal_sets(self) -> DataFrame:
        return self._classes(self._copies.toDF("node", "root"), "set_id")

    def members(self) -> DataFrame:
        """Map each row's ``doc_id`` to ``set_id``, the smallest id with the same non-empty set."""
        return self._equal_sets().select("doc_id", "set_id")

    def _links(self) -> DataFrame:
        partners = self._postings.select("rank", col("holder").alias("partner"))
        candidates = self._busy_ranks.join(
            self._postings, partners, spread_by="holder.node"
        )
        return materialize_to_parquet(
            self._similar(candidates.filter("holder.node < partner.node")), "links"
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets: ``set_a`` <= ``set_b`` and ``similarity``.

        Unlike the output of ``components``, this grows with the number of matching pairs.
        """
        edges = self._links()
        set_ids = materialize_to_parquet(
            self._equal_sets().select("node", "set_id"), "set-names"
        )
        labelled = SkewedKeys.of(edges, "a").join(
            edges, set_ids.toDF("a", "x"), spread_by="b"
        )
        labelled = SkewedKeys.of(edges, "b").join(
            labelled, set_ids.toDF("b", "y"), spread_by="a"
        )
        return labelled.select(
            least("x", "y").alias("set_a"),
            greatest("x", "y").alias("set_b"),
            "similarity",
        )

    def link_counts(self) -> DataFrame:
        """Return each input row's ``doc_id`` and ``n_links``, the number of other rows it matches.

        Rows with identical sets, including duplicate rows, are counted without expanding them into
        pairs. Text without words has no matches. Like ``pairs``, this compares all distinct,
        similar sets.
        """
        rows = materialize_to_parquet(
            self._equal_sets().select("node", "root", "doc_id"), "set-members"
        )
        group_sizes = rows.groupBy("root").count()
        directed_edges = self._links().selectExpr("stack(2, a, b, b, a) AS (own, root)")
        neighbour_sizes = SkewedKeys.of(directed_edges, "root").join(
            directed_edges, group_sizes, spread_by="own"
        )
        matched_sizes = group_sizes.union(neighbour_sizes.select("own", "count"))
        counts = matched_sizes.groupBy("root").agg(
            (F.sum("count") - 1).alias("n_links")
        )
        with_counts = SkewedKeys.of(rows, "root").join(rows, counts, spread_by="node")
        return with_counts.select("doc_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns.

    Texts without words are never near-duplicates. Rows with the same id and text are deduplicated.
    """
    components = JaccardJoin(docs, shingle_words, threshold).components()
    canonical_keys = components.filter("is_first").select(
        struct("doc_id", "text_hash").alias("key")
    )
    rows = docs.select(row_key(), struct("*").alias("row"))
    return (
        rows.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
