"""Approximate maximum-weight assignment using the auction algorithm.

See Bertsekas, "The auction algorithm", Annals of Operations Research 14, 1988. Right rows are
priced items; unassigned left rows bid where their gain (score minus price) is highest, displacing
the current owner. Bids target blocks rather than rows, so identical names are processed together.

For any prices, the sum of all prices plus each bidder's best gain is an upper bound on the total
score of any assignment. The auction stops once its total reaches the requested fraction of that
bound, which guarantees the approximation ratio on the actual input.

Prices never decrease, so an owner's best gain is bounded by its value at assignment time, and a
bidder with no positive gain can be dropped permanently. Each iteration therefore processes only
the unassigned bidders and their blocks.
"""

from __future__ import annotations

import logging
import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlink.operators.assignment import (
    PERSON,
    BlockGraph,
    pair_off,
    shuffled,
    stable_assignment,
    with_block_totals,
)
from rosterlink.operators.sieve import FEW_KEYS, bloom_prefilter
from rosterlink.sources.scratch import (
    IterationCheckpointer,
    ScratchScope,
    materialize,
    measure,
)

_log = logging.getLogger(__name__)

# Estimate used to size the Bloom filter. It does not affect results.
_BLOCKS_PER_BIDDER = 8


def near_best_assignment(
    graph: BlockGraph, quality: float, min_score: float
) -> DataFrame:
    """Return links whose total score is at least ``quality`` times the optimum.

    The total is also at least that of :meth:`BlockGraph.two_pass_links`, and no candidate pair is
    left with both sides unmatched. ``min_score`` is a positive lower bound on all scores.
    """
    if not 0 < quality < 1 or min_score <= 0:
        raise ValueError(
            "quality must lie between 0 and 1, and scores must be positive"
        )
    with ScratchScope(graph.members.sparkSession) as scope:
        # An owner overpays by at most epsilon (the bid increment), so safe_epsilon guarantees the
        # target quality. A larger increment almost always reaches it too, in fewer iterations.
        safe_epsilon = min_score * (1 - quality)
        for epsilon in (2 * safe_epsilon, safe_epsilon):
            links, total_score, upper_bound = _run_auction(graph, quality, epsilon)
            if total_score >= quality * upper_bound:
                break
        baseline_links = graph.two_pass_links()
        if (measure(baseline_links, total=F.sum("score"))["total"] or 0) > total_score:
            links = materialize(baseline_links)
        unmatched_graph = graph.without(
            links, IterationCheckpointer(graph.members.sparkSession)
        )
        return scope.keep(links.unionByName(stable_assignment(unmatched_graph)))


def _run_auction(
    graph: BlockGraph, quality: float, epsilon: float
) -> tuple[DataFrame, float, float]:
    """Run the auction and return the links, their total score and the tightest upper bound found.

    The state has one row per active bidder: the assigned ``right_id``, if any, its ``score`` and
    ``price``, and a bound on the bidder's ``gain``.
    """
    spark = graph.members.sparkSession
    checkpointer = IterationCheckpointer(spark)
    options = graph.left
    items = graph.right
    assignments = graph.no_links().withColumns(
        {"price": F.lit(0.0), "gain": F.lit(0.0)}
    )
    is_assigned = F.col("right_id").isNotNull()
    assigned_value = 0.0
    upper_bound = math.inf
    for iteration in count():
        market = _build_market(
            graph, options, _with_prices(items, assignments), iteration
        )
        state = checkpointer.advance(
            _resolve_bids(assignments, _compute_bids(graph, market, epsilon, iteration))
        )
        metrics = measure(
            state,
            total=F.zeroifnull(F.sum(F.when(is_assigned, F.col("score")))),
            worth=F.zeroifnull(
                F.sum(F.when(is_assigned, F.col("price") + F.col("gain")))
            ),
            wished=F.zeroifnull(F.sum("wished")),
            free=F.count_if(~is_assigned),
        )
        upper_bound = min(upper_bound, assigned_value + metrics["wished"])
        assignments = state.filter(is_assigned).drop("wished")
        assigned_value = metrics["worth"]
        if not metrics["free"]:
            upper_bound = min(upper_bound, assigned_value)
        _log.info(
            "auction pass %d: total %s of at most %s",
            iteration + 1,
            metrics["total"],
            upper_bound,
        )
        if metrics["total"] >= quality * upper_bound or not metrics["free"]:
            return (
                assignments.select("left_id", "right_id", "score"),
                metrics["total"],
                upper_bound,
            )
        options = _get_bidder_options(
            graph, state.filter(~is_assigned).select("left_id"), metrics["free"]
        )
        items = bloom_prefilter(
            graph.right, options, ["block"], _BLOCKS_PER_BIDDER * metrics["free"]
        )


def _get_bidder_options(
    graph: BlockGraph, bidders: DataFrame, num_bidders: int
) -> DataFrame:
    """Return the graph's left rows for ``bidders``, filtering early to avoid shuffling the rest."""
    if num_bidders <= FEW_KEYS:
        return graph.left.join(F.broadcast(bidders), "left_id", "semi")
    return bloom_prefilter(graph.left, bidders, ["left_id"], num_bidders).join(
        bidders, "left_id", "semi"
    )


def _with_prices(items: DataFrame, assignments: DataFrame) -> DataFrame:
    return items.join(
        assignments.select("right_id", "price"), "right_id", "left"
    ).selectExpr(
        "right_id AS id",
        "block",
        "coalesce(price, 0D) AS price",
        "price IS NOT NULL AS owned",
    )


def _build_market(
    graph: BlockGraph, options: DataFrame, items: DataFrame, iteration: int
) -> DataFrame:
    """Select each bidder's highest-gain block and union with the items in the bidders' blocks.

    On bidder rows, ``wished`` is the best gain in that block and ``limit`` is the price at which
    the next-best block becomes equally good.
    """
    bidders = options.selectExpr("true AS is_left", "left_id AS id", "block", "score")
    items = items.withColumn("is_left", F.lit(False))
    if iteration == 0:
        priced = bidders.withColumns({"cheapest": F.lit(0.0), "sold_out": F.lit(False)})
    else:
        members = bidders.unionByName(items.drop("id"), allowMissingColumns=True)
        priced = with_block_totals(
            members, graph.hot, cheapest=F.min("price"), sold_out=F.bool_and("owned")
        )
    order_by = F.desc("wished"), "sold_out", shuffled(iteration), "block"
    bidder_window = Window.partitionBy(*PERSON).orderBy(*order_by)
    second_best_gain = F.greatest(F.lead("wished").over(bidder_window), F.lit(0.0))
    return (
        priced.withColumn("wished", F.col("score") - F.col("cheapest"))
        .filter("wished > 0")
        .repartition("id")
        .withColumns(
            {
                "choice": F.row_number().over(bidder_window),
                "limit": F.col("score") - second_best_gain,
            }
        )
        .filter("choice = 1")
        .select(*bidders.columns, "wished", "limit")
        .unionByName(items, allowMissingColumns=True)
    )


def _compute_bids(
    graph: BlockGraph, market: DataFrame, epsilon: float, iteration: int
) -> DataFrame:
    """Match each block's highest-limit bidders to its cheapest items at a single clearing price.

    This is the highest price at which every matched bidder still prefers the block and no remaining
    item is cheaper. Displacing an owner costs an extra ``epsilon``. Unmatched bidders get a null
    ``right_id``.
    """
    order_by = [F.desc("limit"), "price", "owned", shuffled(iteration)]
    pairs = pair_off(
        market, order_by, ["score", "wished", "limit", "price", "owned"], graph
    )
    pairs = pairs.withColumn("deal", F.expr("left.limit >= right.price"))
    clearing_price = F.min(F.expr("if(deal, left.limit, right.price)"))
    bid_price = F.least(
        "left.score",
        F.col("level") + F.when(F.col("right.owned"), epsilon).otherwise(0),
    )
    return (
        with_block_totals(pairs, graph.hot, level=clearing_price)
        .filter("left IS NOT NULL")
        .withColumn("price", bid_price)
        .selectExpr(
            "left.id AS left_id",
            "if(deal AND (price > right.price OR NOT right.owned), right.id, NULL) AS right_id",
            "left.score",
            "price",
            "left.score - level AS gain",
            "left.wished",
        )
    )


def _resolve_bids(assignments: DataFrame, bids: DataFrame) -> DataFrame:
    """Union assignments and new bids, nulling ``right_id`` on all but each item's highest bid."""
    # Salt null right_id values with left_id to avoid skewing them into a single partition.
    item_window = Window.partitionBy(
        "right_id", F.when(F.col("right_id").isNull(), F.col("left_id"))
    )
    bid_rank = F.row_number().over(
        item_window.orderBy(*map(F.desc, ("price", "score", "left_id")))
    )
    return assignments.unionByName(bids, allowMissingColumns=True).withColumn(
        "right_id", F.when(bid_rank == 1, F.col("right_id"))
    )
