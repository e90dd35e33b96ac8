"""Blocking on shared name terms, without enumerating candidate pairs.

If a third of both tables share a surname, a join on tokens yields a ninth of the cross product.
Blocking avoids this. A *block* is keyed by a set of terms and contains the records whose name has
all of them: ``Ada Okafor`` is in ``f:ada``, ``l:okafor`` and ``f:ada l:okafor``. The invariant is:

    Any two records that share a term are both in the block keyed by exactly their shared terms.

Candidate queries therefore become per-block aggregations, which scale with the number of records
rather than pairs. A name with n terms has 2^n - 1 blocks, so identical names are pre-aggregated
wherever a count or the minimum id is sufficient. The rare names with too many blocks are handled
in :mod:`rosterlink.operators.long_names`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.names import count_shared_terms, build_terms_key
from rosterlink.operators.long_names import LongNames
from rosterlink.operators.overlaps import OverlapPredicate, filter_by_overlap
from rosterlink.operators.sieve import bloom_prefilter
from rosterlink.operators.skew import has_hot_key, lookup
from rosterlink.sources.scratch import materialize

HEAD_TERMS = 8

# A second pass is worthwhile once this many long names share a term. It does not affect results.
LARGE_CROWD = 512

# Scores a left row from its shared last-name and first-name term counts. Non-decreasing in both.
ScoreFn = Callable[[Column, Column], Column]


class NameBlocks:
    """Blocking index over two tables that each have a sorted array of distinct ``terms``.

    The first column of the right table is its id.
    """

    def __init__(self, left: DataFrame, right: DataFrame, head_terms: int = HEAD_TERMS):
        self._left = left
        self._right = right
        self._head_terms = head_terms
        self._long_names = LongNames(left, right, head_terms)
        right_names = right.groupBy("terms").agg(
            F.min(right.columns[0]).alias("lowest"), F.count("*").alias("_right")
        )
        self._right_subsets = self._head_subsets(right_names)
        self._right_summary = _summary(self._right_subsets)

    def summarize_once(self) -> None:
        """Materialize the right-side summary used by :meth:`offers` and :meth:`overlap_counts`."""
        self._right_summary = materialize(self._right_summary)

    @property
    def has_large_crowd(self) -> bool:
        """Whether enough long names share a term to make computing all their overlaps expensive."""
        return self._long_names.largest_crowd >= LARGE_CROWD

    @cached_property
    def has_hot_term(self) -> bool:
        """Whether a left-side term is a hot key, so that a block may be too large for one task."""
        return has_hot_key(
            self._left.select(F.explode("terms").alias("term")), ["term"]
        )

    @cached_property
    def left(self) -> DataFrame:
        """Left-side memberships, with one row per record and ``block``."""
        return self._members(is_left=True)

    @cached_property
    def right(self) -> DataFrame:
        """Right-side memberships, with one row per record and ``block``."""
        return self._members(is_left=False)

    def per_left_member(self, block_df: DataFrame) -> DataFrame:
        """Join left members to ``block_df``, which should have only a few rows per block."""
        return _join_blocks(self.left, block_df, self.has_hot_term)

    def per_right_member(self, block_df: DataFrame) -> DataFrame:
        """Join right members to ``block_df``, which should have only a few rows per block."""
        return _join_blocks(self.right, block_df, hot=True)

    def offers(
        self,
        records: DataFrame,
        score: ScoreFn,
        predicate: OverlapPredicate | None = None,
    ) -> DataFrame:
        """Return candidate groups for ``records``, which may be any subset of the left rows.

        Each output row pairs a record with the ``lowest`` id in a group of candidates that share at
        least ``last_shared`` and ``first_shared`` terms with it. Every candidate is covered by a
        group with its true ``score``, provided ``predicate`` accepts the overlaps with that score.

        A block is skipped if dropping a term leaves the score unchanged. The broader block contains
        all of its members, so its minimum id is at least as low.
        """
        return self._offers(
            records, self._head_subsets(records, score), self._right_summary, predicate
        )

    def whole_offers(self, queries: DataFrame) -> DataFrame:
        """Return the :meth:`offers` matching all of a row's ``terms``, a full or partial left name.

        Each row is in a single block, and in one bucket at a time. Most right blocks match no query
        and are dropped by a Bloom filter before the shuffle.
        """

        def is_full_match(last_shared: Column, first_shared: Column) -> Column:
            return last_shared + first_shared == F.size("terms")

        short_queries = queries.filter(F.size("terms") <= self._head_terms)
        query_blocks = short_queries.withColumn(
            "block", build_terms_key(F.col("terms"))
        )
        right_blocks = bloom_prefilter(
            self._right_subsets, query_blocks, ["block"], self._left.count()
        )
        return self._offers(
            queries, query_blocks, _summary(right_blocks), is_full_match
        )

    def overlap_counts(self, group_cols: Sequence[str]) -> DataFrame:
        """Count ``pairs`` exactly by ``last_shared``, ``first_shared`` and left ``group_cols``.

        A pair sharing i last-name and j first-name terms co-occurs in C(i, a) * C(j, b) blocks of
        a and b terms. Inverting that sum by inclusion-exclusion turns block sizes into distinct
        pair counts. A long-name co-occurrence represents many such blocks: its path combined with
        any subset of its extra terms.
        """
        left_names = self._left.groupBy("terms", *group_cols).agg(
            F.count("*").alias("_left")
        )
        left = self._head_subsets(left_names)
        right = self._right_summary.select("block", "_right")
        pair_counts = _join_blocks(left, right, self.has_hot_term).selectExpr(
            *group_cols, "block", "'' AS extra", "_left * _right AS pairs"
        )
        if self._long_names.exist:
            long_matches = self._long_names.meetings(left_names, self._right)
            num_pairs = F.col("_left") * F.col("partners")
            pair_counts = pair_counts.union(
                long_matches.select(
                    *group_cols, "path", build_terms_key(F.col("extra")), num_pairs
                )
            )
        extra_counts = F.struct(*count_shared_terms(F.col("extra"))).alias("extra")
        by_overlap = pair_counts.groupBy(
            *group_cols, *count_shared_terms(F.col("block")), extra_counts
        )
        return (
            _apply_inclusion_exclusion(
                by_overlap.agg(F.sum("pairs").alias("pairs")), group_cols
            )
            .filter("last_shared + first_shared > 0")
            .groupBy(*group_cols, "last_shared", "first_shared")
            .agg(F.sum("pairs").alias("pairs"))
            .filter("pairs > 0")
        )

    def _offers(
        self,
        records: DataFrame,
        head_blocks: DataFrame,
        summary: DataFrame,
        predicate: OverlapPredicate | None,
    ) -> DataFrame:
        min_ids = summary.select("block", "lowest")
        candidates = _join_blocks(
            filter_by_overlap(head_blocks, predicate, "block"),
            min_ids,
            self.has_hot_term,
        )
        if self._long_names.exist:
            long_matches = self._long_names.meetings(records, self._right, predicate)
            tail_blocks = long_matches.withColumn(
                "block", F.concat_ws(" ", "path", "extra")
            )
            candidates = candidates.union(
                filter_by_overlap(tail_blocks, predicate, "block").select(
                    *candidates.columns
                )
            )
        return candidates.select("*", *count_shared_terms(F.col("block"))).drop("block")

    def _members(self, is_left: bool) -> DataFrame:
        members = self._head_subsets(self._left if is_left else self._right)
        if self._long_names.exist:
            members = members.unionByName(self._long_names.tail_members(is_left))
        return members

    def _head_subsets(
        self, records: DataFrame, score: ScoreFn | None = None
    ) -> DataFrame:
        """Return one row per subset of head terms, or per minimal subset if ``score`` is given."""
        heads = records.withColumn("_head", self._long_names.head())
        subsets = (
            _explode_subsets(heads)
            if score is None
            else _explode_minimal_subsets(heads, score)
        )
        term_exprs = (
            f"if(_bits & {1 << i} > 0, _head[{i}], NULL)"
            for i in range(self._head_terms)
        )
        block_key = F.expr(f"concat_ws(' ', {', '.join(term_exprs)}) AS block")
        return subsets.select(*records.columns, block_key)


def _summary(right_subsets: DataFrame) -> DataFrame:
    """Aggregate the ``lowest`` id and the right-side member count per block."""
    return right_subsets.groupBy("block").agg(
        F.min("lowest").alias("lowest"), F.sum("_right").alias("_right")
    )


def _explode_subsets(heads: DataFrame) -> DataFrame:
    """Explode to one row per non-empty subset of ``_head``, encoded as the bitmask ``_bits``."""
    bitmask = F.expr("explode(sequence(0, shiftleft(1, size(_head)) - 1))")
    return heads.withColumn("_bits", bitmask).filter("_bits > 0")


def _explode_minimal_subsets(heads: DataFrame, score: ScoreFn) -> DataFrame:
    """Return the minimal subsets from :func:`_explode_subsets`.

    A subset is minimal if it has a single term, or if removing any term lowers its score.
    """
    # First-name terms sort before last-name terms, so they occupy the low bits.
    _, num_first_terms = count_shared_terms(build_terms_key(F.col("_head")))
    last_count = F.expr("bit_count(shiftright(_bits, _first_terms))")
    first_count = F.bit_count("_bits") - last_count
    subset_score = score(last_count, first_count)
    needs_last = (last_count == 0) | (score(last_count - 1, first_count) < subset_score)
    needs_first = (first_count == 0) | (
        score(last_count, first_count - 1) < subset_score
    )
    subsets = _explode_subsets(heads.withColumn("_first_terms", num_first_terms))
    return subsets.filter((F.bit_count("_bits") == 1) | (needs_last & needs_first))


def _join_blocks(members: DataFrame, block_df: DataFrame, hot: bool) -> DataFrame:
    """Join on ``block``, handling skew if ``hot`` or else reusing ``block_df``'s partitioning."""
    # Avoid a broadcast join: Spark's size estimates ignore the fan-out from names to blocks.
    join_fn = lookup if hot else DataFrame.join
    return join_fn(members, block_df.hint("merge"), ["block"], "inner")


def _apply_inclusion_exclusion(
    pair_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Expand pair counts for (a, b)-term blocks into signed counts for overlaps i <= a, j <= b."""

    def build_signed_binomial(n: str, k: str) -> str:
        binomial = f"factorial({n}) div (factorial({k}) * factorial({n} - {k}))"
        return f"if(({n} - {k}) % 2 = 0, 1, -1) * ({binomial})"

    weight = f"{build_signed_binomial('last_shared', '_i')} * {build_signed_binomial('first_shared', '_j')}"
    return (
        pair_counts.withColumn("_i", F.expr("explode(sequence(0, last_shared))"))
        .withColumn("_j", F.expr("explode(sequence(0, first_shared))"))
        .selectExpr(
            *group_cols,
            "_i + extra.last_shared AS last_shared",
            "_j + extra.first_shared AS first_shared",
            f"pairs * {weight} AS pairs",
        )
    )
