"""Match person records across two tables by their ``last_name`` and ``first_name`` tokens."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlink.functions.names import (
    SHARED_COLUMNS,
    Tokenizer,
    exact_tokens,
    count_shared_terms,
    build_terms_key,
    build_name_terms,
)
from rosterlink.functions.scoring import (
    LOWEST_SCORE,
    PERFECT_SCORE,
    Scoring,
    containment,
)
from rosterlink.operators.blocking import HEAD_TERMS, NameBlocks
from rosterlink.operators.ranking import min_row_per_key, top_per_key
from rosterlink.operators.skew import lookup, skew_join
from rosterlink.sources.scratch import materialize, materialize_all

# Predicates on a name_terms() row. A name can only reach the perfect score if it has both fields
# and neither contains a duplicate token.
HAS_BOTH_NAMES = "last_tokens > 0 AND first_tokens > 0"
CAN_MATCH_PERFECTLY = f"{HAS_BOTH_NAMES} AND size(terms) = last_tokens + first_tokens"

_SHARES_ONE_TERM = "others & right_others = 0"


@dataclass(frozen=True)
class LinkSpec:
    """The two id columns, which must be unique and non-null, and the name comparison settings."""

    left_id: str = "student_id"
    right_id: str = "registry_id"
    tokenizer: Tokenizer = exact_tokens
    scoring: Scoring = Scoring()
    head_terms: int = HEAD_TERMS

    def score(self, last_shared: Column, first_shared: Column) -> Column:
        """Compute ``match_score`` for a :func:`name_terms` row from its shared token counts."""
        return self.scoring.score(*overlap_ratios(last_shared, first_shared)).alias(
            "match_score"
        )

    def score_against(self, other_terms: Column) -> Column:
        """Score a :func:`name_terms` row against another name; null if they share no terms."""
        score = self.score(*overlap_counts(other_terms))
        return F.when(F.arrays_overlap("terms", other_terms), score).alias(
            "match_score"
        )


def name_terms(
    df: DataFrame, *keep_cols: str, tokenizer: Tokenizer = exact_tokens
) -> DataFrame:
    """Tokenize names, returning ``keep_cols``, ``terms``, and the ``last_tokens`` and
    ``first_tokens`` counts, which include duplicates."""
    last, first = F.col("_last"), F.col("_first")
    return df.select(
        *keep_cols,
        tokenizer(F.col("last_name")).alias("_last"),
        tokenizer(F.col("first_name")).alias("_first"),
    ).select(
        *keep_cols,
        build_name_terms(last, first).alias("terms"),
        F.coalesce(F.array_size(last), F.lit(0)).alias("last_tokens"),
        F.coalesce(F.array_size(first), F.lit(0)).alias("first_tokens"),
    )


def overlap_counts(other_terms: Column) -> list[Column]:
    """Compute ``last_shared`` and ``first_shared`` between ``terms`` and ``other_terms``."""
    return count_shared_terms(build_terms_key(F.array_intersect("terms", other_terms)))


def overlap_ratios(last_shared: Column, first_shared: Column) -> list[Column]:
    """Compute ``last_ratio`` and ``first_ratio`` for a :func:`name_terms` row."""
    return [
        containment(last_shared, F.col("last_tokens")).alias("last_ratio"),
        containment(first_shared, F.col("first_tokens")).alias("first_ratio"),
    ]


def covering_blocks(names_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the candidates' blocks that have terms from both name fields.

    Both inputs come from :func:`name_terms`. A candidate covers a name (contains all its terms) if
    and only if it is in the block for that full name, so covering names can be found by an
    equi-join with :func:`full_name_blocks`.
    """
    last_shared, first_shared = count_shared_terms(F.col("block"))
    return NameBlocks(names_df, candidates_df).right.filter(
        (last_shared > 0) & (first_shared > 0)
    )


def full_name_blocks(names_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and a ``block`` key built from all of the name's terms."""
    return names_df.select(*keep_cols, build_terms_key(F.col("terms")).alias("block"))


def build_term_index(names_df: DataFrame) -> DataFrame:
    """Explode :func:`name_terms` output into an inverted index with a row per name and ``term``."""
    return names_df.withColumn("term", F.explode("terms"))


def filter_with_candidates(index_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the names from :func:`build_term_index` that share a term with ``other_df``.

    When ``other_df`` is small, this prunes most of the indexed names before matching.
    """
    search_terms_df = materialize(build_term_index(other_df).select("term").distinct())
    matched_df = lookup(index_df, search_terms_df, ["term"], "semi")
    return matched_df.select(*index_df.drop("term").columns).distinct()


def best_pair_per_key(
    pairs_df: DataFrame, key_col: str, tiebreak_col: str, score_col: str = "match_score"
) -> DataFrame:
    """Return the highest-scoring pair per key, breaking ties by the lowest ``tiebreak_col``."""
    return min_row_per_key(pairs_df, [key_col], [-F.col(score_col), tiebreak_col])


def resolve_one_to_one(
    pairs_df: DataFrame, left_id: str, right_id: str, score_col: str = "match_score"
) -> DataFrame:
    """Each left row picks its best pair, and each right row keeps the best of those who picked
    it. Losers get no second choice."""
    return best_pair_per_key(
        best_pair_per_key(pairs_df, left_id, right_id, score_col),
        right_id,
        left_id,
        score_col,
    )


class NameMatcher:
    """Finds, scores and ranks candidate matches between two tables of person records.

    Two records are candidates if they share a last-name token or a first-name token. Only
    :meth:`pair_features` and :meth:`scored_pairs` enumerate all candidate pairs. Everything else is
    computed exactly from :class:`NameBlocks` and does not slow down for very common names.
    """

    def __init__(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        spec: LinkSpec = LinkSpec(),
        carry: Sequence[str] = (),
    ):
        """Tokenize and materialize both sides. The right side keeps its ``carry`` columns.

        An input that comes from :func:`name_terms` is not tokenized again.
        """
        self.spec = spec
        self._ids = (spec.left_id, spec.right_id)

        def ensure_tokenized(df: DataFrame, *keep_cols: str) -> DataFrame:
            if "last_name" in df.columns:
                return name_terms(df, *keep_cols, tokenizer=spec.tokenizer)
            return df.select(*keep_cols, "terms", "last_tokens", "first_tokens")

        self.left, self.right = materialize_all(
            ensure_tokenized(left_df, spec.left_id),
            ensure_tokenized(right_df, spec.right_id, *carry).drop(
                "last_tokens", "first_tokens"
            ),
        )

    @cached_property
    def blocks(self) -> NameBlocks:
        return NameBlocks(self.left, self.right, self.spec.head_terms)

    @cached_property
    def _block_score(self) -> Column:
        """Lower bound on a left member's score against any right member of its block."""
        return self.spec.score(*count_shared_terms(F.col("block")))

    def left_members(self) -> DataFrame:
        """Return left id, ``block`` and ``match_score``. A pair scores the max over its blocks."""
        return self.blocks.left.select(self.spec.left_id, "block", self._block_score)

    def right_members(self) -> DataFrame:
        """Return right id and ``block``."""
        return self.blocks.right.select(self.spec.right_id, "block")

    def picks(self) -> DataFrame:
        """Return each left row's best candidate, as both ids and ``match_score``."""
        return self._picks_of(self.left)

    def links(self, min_score: int = LOWEST_SCORE) -> DataFrame:
        """Return the links from :func:`resolve_one_to_one` that score at least ``min_score``.

        Left rows with identical names have the same best candidate and the lowest id wins the tie,
        so only that row needs matching. A lower score never displaces a perfect one, so perfect
        links need just one block lookup per name.
        """
        left_id, right_id = self._ids
        if min_score >= PERFECT_SCORE:
            best_df = self._best_of(
                self.blocks.whole_offers(self.left.filter(CAN_MATCH_PERFECTLY))
            )
        else:
            by_name = self.left.groupBy("terms", "last_tokens", "first_tokens")
            best_df = self._picks_of(by_name.agg(F.min(left_id).alias(left_id)))
        links_df = best_pair_per_key(best_df, right_id, left_id)
        return (
            links_df.filter(F.col("match_score") >= min_score)
            if min_score > LOWEST_SCORE
            else links_df
        )

    def right_picks(self) -> DataFrame:
        """Return each right row's best candidate, even if that left row has a better match."""
        left_id, right_id = self._ids
        best_per_block_df = best_pair_per_key(self.left_members(), "block", left_id)
        candidates_df = self.blocks.per_right_member(best_per_block_df).select(
            *self._ids, "match_score"
        )
        return best_pair_per_key(candidates_df, right_id, left_id)

    def top_candidates(self, k: int) -> DataFrame:
        """Return the top ``k`` candidates for each left row, with their ``candidate_rank``.

        A member that shares only the block's terms is outranked by every member with a lower id,
        since those score at least as well. So only the lowest ``k`` ids of each block are needed.
        """
        left_id, right_id = self._ids
        lowest_ids_df = top_per_key(
            self.right_members(), ["block"], [right_id], k, "_rank"
        )
        candidates_df = (
            self.blocks.per_left_member(lowest_ids_df.drop("_rank"))
            .groupBy(*self._ids)
            .agg(F.max(self._block_score).alias("match_score"))
        )
        order_by = [F.desc("match_score"), right_id]
        return top_per_key(candidates_df, [left_id], order_by, k, "candidate_rank")

    def pair_counts(self, *group_cols: str) -> DataFrame:
        """Count candidate ``pairs`` for each observed combination of pair features, with its
        ``match_score``. Pass the left id in ``group_cols`` for counts per left row."""
        shared_counts = F.col("last_shared"), F.col("first_shared")
        counts_df = self.blocks.overlap_counts(
            [*group_cols, "last_tokens", "first_tokens"]
        )
        return counts_df.select(
            "*", *overlap_ratios(*shared_counts), self.spec.score(*shared_counts)
        )

    def pair_features(self) -> DataFrame:
        """Return one row per candidate pair, with its overlap counts and containment ratios."""
        # Pairs repeat once per shared term. Keep the smallest term to deduplicate without a shuffle.
        joined_df = skew_join(*self._by_term(), ["term"])
        is_first_term = F.col("term") == F.array_min(
            F.array_intersect("terms", "right_terms")
        )
        shared_counts = F.col("last_shared"), F.col("first_shared")
        return (
            joined_df.filter(F.expr(_SHARES_ONE_TERM) | is_first_term)
            .select("*", *_term_join_overlap_counts())
            .select(
                *self._ids,
                *shared_counts,
                *overlap_ratios(*shared_counts),
                (F.col("last_tokens") + F.col("first_tokens")).alias("total_tokens"),
            )
        )

    def scored_pairs(self) -> DataFrame:
        """Return every candidate pair with its ``match_score``."""
        score = self.spec.scoring.score(F.col("last_ratio"), F.col("first_ratio"))
        return self.pair_features().select(*self._ids, score.alias("match_score"))

    def rare_token_pairs(self, max_frequency: int) -> DataFrame:
        """Return scored pairs, once per shared term in at most ``max_frequency`` right rows."""
        left_df, right_df = self._by_term()
        frequent_df = (
            right_df.groupBy("term").count().filter(F.col("count") > max_frequency)
        )
        rare_df = lookup(right_df, frequent_df.hint("merge"), ["term"], "anti")
        return (
            lookup(left_df, rare_df.hint("merge"), ["term"], "inner")
            .select("*", *_term_join_overlap_counts())
            .select(
                *self._ids, self.spec.score(F.col("last_shared"), F.col("first_shared"))
            )
        )

    def _picks_of(self, names_df: DataFrame) -> DataFrame:
        if self.blocks.has_large_crowd:
            return self._picks_by_tier(names_df)
        return self._best_of(self.blocks.offers(names_df, self.spec.score))

    def _picks_by_tier(self, names_df: DataFrame) -> DataFrame:
        """Find the same best candidates in two passes, pruning overlaps that cannot rank first.

        A full-field match outranks every partial match, so rows with one skip the second pass. The
        remaining rows search only above the lowest tier, since single-term lookups cover that tier.
        """
        full_matches_df = materialize(
            self._best_of(self.blocks.whole_offers(_full_field_terms(names_df)))
        )
        unmatched_df = materialize(
            names_df.join(full_matches_df, self.spec.left_id, "anti")
        )
        partial_df = self.blocks.offers(
            unmatched_df, self.spec.score, self._may_beat_lowest_tier
        )
        return full_matches_df.unionByName(
            self._best_of(partial_df.unionByName(self._term_offers(unmatched_df)))
        )

    def _may_beat_lowest_tier(
        self, last_shared: Column, first_shared: Column
    ) -> Column:
        """Check whether a partial match within these counts can score above the lowest tier."""
        upper_bound = self.spec.score(
            F.least(last_shared, F.col("last_tokens") - 1),
            F.least(first_shared, F.col("first_tokens") - 1),
        )
        return upper_bound > LOWEST_SCORE

    def _term_offers(self, names_df: DataFrame) -> DataFrame:
        """Like :meth:`NameBlocks.offers`, but for single-term matches."""
        min_id = F.min(self.spec.right_id).alias("lowest")
        min_ids_df = build_term_index(self.right).groupBy("term").agg(min_id)
        candidates_df = lookup(
            build_term_index(names_df), min_ids_df.hint("merge"), ["term"], "inner"
        )
        return candidates_df.select("*", *count_shared_terms(F.col("term"))).drop(
            "term"
        )

    def _best_of(self, candidates_df: DataFrame) -> DataFrame:
        left_id, right_id = self._ids
        score = self.spec.score(F.col("last_shared"), F.col("first_shared"))
        scored_df = candidates_df.select(
            left_id, F.col("lowest").alias(right_id), score
        )
        return best_pair_per_key(scored_df, left_id, right_id)

    def _by_term(self) -> tuple[DataFrame, DataFrame]:
        """Explode both sides by ``term``, adding a 64-bit Bloom filter of the other terms."""
        bloom_filter = F.expr(
            "aggregate(array_remove(terms, term), 0L, (bits, t) -> bits | shiftleft(1L, hash(t)))"
        )
        left_df, right_df = (
            build_term_index(df).withColumn("others", bloom_filter)
            for df in (self.left, self.right)
        )
        right_exprs = "term", "terms AS right_terms", "others AS right_others"
        return left_df, right_df.selectExpr(self.spec.right_id, *right_exprs)


def _full_field_terms(names_df: DataFrame) -> DataFrame:
    """Explode names into the ``terms`` of each field and of both, keeping full-field matches."""
    field_filters = (
        f"filter(terms, t -> startswith(t, '{tag}'))" for tag in SHARED_COLUMNS.values()
    )
    term_sets = F.expr(
        f"explode(array_distinct(array(terms, {', '.join(field_filters)})))"
    )
    last_ratio, first_ratio = overlap_ratios(
        *count_shared_terms(build_terms_key(F.col("terms")))
    )
    return names_df.withColumn("terms", term_sets).filter(
        (last_ratio == 1) | (first_ratio == 1)
    )


def _term_join_overlap_counts() -> list[Column]:
    """Like :func:`overlap_counts`, with a fast path as most pairs share only the join ``term``."""
    return [
        F.when(F.expr(_SHARES_ONE_TERM), F.col("term").startswith(tag).cast("int"))
        .otherwise(shared_count)
        .alias(name)
        for (name, tag), shared_count in zip(
            SHARED_COLUMNS.items(), overlap_counts(F.col("right_terms"))
        )
    ]
