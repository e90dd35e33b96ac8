"""Exact blocking for names with too many terms to enumerate every subset.

All names sort their terms in one global order, most frequent first. The first few are a name's
*head*, whose subsets are its blocks. Any remaining terms are its *tail*; a short name has none.
The overlap of two names lies within both heads, unless its last term is in a tail. Names are
therefore also bucketed by each tail term, with the preceding terms as their ``rest``.

These buckets are usually small, because tail terms are rare and records with the same long surname
collapse into a single ``rest``. :mod:`rosterlink.operators.overlaps` splits oversized buckets.
"""

from __future__ import annotations

from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rosterlink.functions.literals import to_sql_in_list
from rosterlink.functions.names import build_terms_key
from rosterlink.operators import overlaps
from rosterlink.operators.sieve import bloom_prefilter
from rosterlink.operators.skew import lookup
from rosterlink.sources.scratch import materialize

# Number of most frequent long-name terms to rank. Does not affect results.
RANKED_TERMS = 2_000

# Broadcast the tail terms if the size of all long names, counted once per term, is at most this.
_BROADCAST_BYTES = 2 << 20

# Estimated term count of all long names, used to size a Bloom filter. Does not affect results.
_EXPECTED_TERMS = 1 << 20


class LongNames:
    """Blocking for names with more than ``head_terms`` terms. Both inputs must have ``terms``."""

    def __init__(self, left_df: DataFrame, right_df: DataFrame, head_terms: int):
        self._left = left_df
        self._right = right_df
        self._head_terms = head_terms
        self._everyone = left_df.select("terms").union(right_df.select("terms"))
        top_terms, self._long_terms, joined_bytes = _collect_term_stats(
            self._everyone, head_terms
        )
        self.exist = bool(top_terms)
        self._few = joined_bytes <= _BROADCAST_BYTES
        self._crowded = any(row.crowded for row in top_terms)
        self.largest_crowd = max((row.long_names for row in top_terms), default=0)
        # Group terms of similar frequency into classes, so each class needs only one set lookup.
        frequent_terms = (
            row for row in top_terms if row.names >= overlaps.CROWDED_FROM
        )
        classes = groupby(
            frequent_terms, lambda row: (row.crowded, row.names.bit_length() // 2)
        )
        self._classes = [
            to_sql_in_list(row.term for row in rows) for _, rows in classes
        ]

    def head(self) -> Column:
        """Return a row's sorted head terms, whose subsets are its blocking keys."""
        head_sql = f"sort_array(slice({self._in_order()}, 1, {self._head_terms}))"
        return F.expr(f"if(size(terms) > {self._head_terms}, {head_sql}, terms)")

    def meetings(
        self,
        names_df: DataFrame,
        other_df: DataFrame,
        predicate: overlaps.OverlapPredicate | None = None,
    ) -> DataFrame:
        """Join both sides on tail terms with :func:`~rosterlink.operators.overlaps.meet_in_buckets`.

        The first column of ``other_df`` must be its id.
        """
        # Match tail terms against all terms of the other names, and head terms against their tails.
        probe_df = self._by_tail_term(names_df).withColumnRenamed("in_tail", "lane")
        index_df = self._by_tail_term(
            other_df.select(other_df[0].alias("lowest"), "terms")
        )
        lane_sql = "explode(array_distinct(array(true, NOT in_tail))) AS lane"
        index_df = index_df.selectExpr(
            lane_sql, "path", "rest", "1L AS partners", "lowest"
        )
        return overlaps.meet_in_buckets(probe_df, index_df, self._crowded, predicate)

    def tail_members(self, is_left: bool) -> DataFrame:
        """Return one side's long names, with one row per ``block`` needed beyond the head."""
        blocks_df = self._tail_blocks.filter(F.col("is_left") == is_left).drop(
            "is_left"
        )
        names_df = self._left if is_left else self._right
        return lookup(self._only_long(names_df), blocks_df, ["terms"], "inner")

    @cached_property
    def _tail_blocks(self) -> DataFrame:
        def build_blocks(
            is_left: bool, names_df: DataFrame, other_df: DataFrame
        ) -> DataFrame:
            shared_terms = F.sort_array(F.concat(F.split("path", " "), "extra"))
            return (
                self.meetings(
                    self._only_long(names_df), other_df.select(F.lit(0), "terms")
                )
                .filter("lane")
                .select(
                    F.lit(is_left).alias("is_left"),
                    "terms",
                    build_terms_key(shared_terms).alias("block"),
                )
            )

        left_df = self._left.select("terms")
        right_df = self._right.select("terms")
        return materialize(
            build_blocks(True, left_df, right_df)
            .union(build_blocks(False, right_df, left_df))
            .distinct()
        )

    def _by_tail_term(self, names_df: DataFrame) -> DataFrame:
        """Explode to one row per term found in any name's tail, using it as the initial ``path``."""
        tail_sql = f"slice({self._in_order()}, {self._head_terms + 1}, size(terms))"
        tail_terms_df = self._only_long(self._everyone).selectExpr(
            f"explode_outer({tail_sql}) AS path"
        )
        exploded_df = names_df.withColumn("path", F.explode_outer("terms"))
        if self._few:
            exploded_df = exploded_df.join(F.broadcast(tail_terms_df), "path", "semi")
        else:
            exploded_df = bloom_prefilter(
                exploded_df, tail_terms_df, ["path"], self._long_terms
            )
            exploded_df = lookup(
                exploded_df, tail_terms_df.distinct().hint("merge"), ["path"], "semi"
            )
        return (
            exploded_df.withColumn("rest", F.expr(self._in_order()))
            .withColumn(
                "rest", F.expr("slice(rest, 1, int(array_position(rest, path)) - 1)")
            )
            .withColumn(
                "in_tail", F.expr(f"(size(rest) >= {self._head_terms}) IS TRUE")
            )
        )

    def _in_order(self) -> str:
        class_filters = (
            f"filter(terms, term -> term IN {in_list})" for in_list in self._classes
        )
        return f"array_distinct(concat({', '.join([*class_filters, 'terms'])}))"

    def _only_long(self, names_df: DataFrame) -> DataFrame:
        return names_df.filter(F.array_size("terms") > self._head_terms)


def _collect_term_stats(
    names: DataFrame, head_terms: int
) -> tuple[list[Row], int, int]:
    """Return the long names' top terms, total term count, and total bytes (counted once per term).
    ``crowded`` terms rank first, then by the number of ``names`` of any length containing them.
    """
    size_bytes = F.when(
        F.array_size("terms") > head_terms,
        F.octet_length(build_terms_key(F.col("terms"))),
    )
    exploded_df = names.select(
        size_bytes.alias("long_size"), F.explode("terms").alias("term")
    )
    stats_df = (
        bloom_prefilter(
            exploded_df,
            exploded_df.dropna(subset="long_size"),
            ["term"],
            _EXPECTED_TERMS,
        )
        .rollup("term")
        .agg(
            F.count("*").alias("names"),
            F.count("long_size").alias("long_names"),
            (F.count("long_size") >= overlaps.CROWDED_FROM).alias("crowded"),
            F.sum("long_size").alias("size"),
        )
        .dropna(subset="size")
    )
    # The rollup's grand total row, which has a null term, sorts first.
    ranked_df = stats_df.orderBy(F.desc("crowded"), F.desc("names"), "term")
    rows = ranked_df.limit(RANKED_TERMS + 1).collect()
    return (rows[1:], rows[0].long_names, rows[0].size) if rows else ([], 0, 0)
