"""Exact Jaccard similarity self-join of documents on their word shingles.

Identical texts are first deduplicated into one equivalence *class*. Classes that share a
:mod:`rosterlink.llm.part_enum` signature are candidates, but candidate pairs are never
materialized. Instead, the lowest class id for each signature is its *leader*, and all classes with
the same leader are compared as one *candidate group*. A candidate pair always shares a leader, and
is counted only under the lowest one it shares.

A group too large for one task is delta-encoded against its leader. Differences unique to one member
are reduced to a count, and members with the same encoding are merged into one *profile*. A million
documents generated from one template thus reduce to a few profiles. Profiles are split into chunks
(``piece``), and each pair of chunks (``tile``) is a task. Every task returns one row per linked
member, never one per pair.

Near-duplicates that each differ in a different place still have one profile each. To handle them,
the shingles found in most members form a consensus set. By the triangle inequality, the distance
between two sets is at most the sum of their distances from the consensus. Members within half the
allowed distance form the *core*: they all link, so their links are counted without comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.llm.arrays import label_connected_components, lengths_to_offsets
from rosterlink.llm.part_enum import PartEnum
from rosterlink.llm.shingles import (
    ShingleSets,
    compute_symmetric_differences,
    count_overlaps,
)
from rosterlink.llm.tasks import column, build_arrow_table, with_text_columns
from rosterlink.operators.components import connected_components
from rosterlink.operators.skew import filter_by_integer_keys, has_hot_key, lookup
from rosterlink.session import shuffle_partitions
from rosterlink.sources.scratch import ScratchScope, materialize, materialize_counted

_MAX_THRESHOLD_DENOMINATOR = 1_000_000
_MIN_CHUNK_SIZE = 64

_SIGNATURES_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "signatures": pa.list_(pa.int64())}
)
_LINKS_SCHEMA = pa.schema(
    dict.fromkeys(["leader", "class", "root", "n_links"], pa.int64())
)

_ArrayOrColumn = np.ndarray | Column


def group_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    piece_shingles: int = 1 << 19,
    piece_texts: int = 1 << 10,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Each text is represented by its distinct shingles of ``shingle_words`` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Two rows are linked if their Jaccard similarity
    is at least ``threshold``, computed with exact arithmetic on the words rather than on hashes.
    ``n_links`` is the number of other rows a row links to, and ``component_id`` is the minimum id
    in its connected component.

    Null and blank texts have no shingles and never link, even to each other. Long texts are not
    truncated. Duplicate rows are all returned and link to each other. A row with a null id can
    link, but never supplies the component id. Other columns are ignored, and empty input gives an
    empty result. Each task compares two chunks, each limited to roughly ``piece_shingles`` shingles
    or ``piece_texts`` texts.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    scheme = PartEnum(Fraction(threshold).limit_denominator(_MAX_THRESHOLD_DENOMINATOR))
    docs = docs.select(
        column(id_column).alias("doc_id"),
        column(text_column).cast("string").alias("text"),
    ).withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "id_hash": F.xxhash64("doc_id")}
    )
    with ScratchScope(docs.sparkSession) as scope:
        with ScratchScope(docs.sparkSession) as signature_scope:
            doc_signatures = materialize(
                with_text_columns(
                    docs,
                    "text",
                    partial(_compute_signatures, scheme, shingle_words),
                    _SIGNATURES_SCHEMA,
                )
                .withColumn("class", F.monotonically_increasing_id())
                .drop("text")
            )
            doc_digests = scope.keep(
                doc_signatures.select("doc_id", "digest", "n_shingles")
            )
            classes = signature_scope.keep(_classes(doc_signatures))
            class_leaders = signature_scope.keep(
                _find_signature_leaders(doc_signatures, classes)
            )
        verifier = _CandidateVerifier(
            shingle_words, scheme.threshold, piece_shingles, piece_texts
        )
        weighted_classes = classes.withColumn(
            "weight", verifier.weight(F.col("n_shingles"))
        )
        candidates = materialize(_with_leaders(weighted_classes, class_leaders))
        links, edge_count = materialize_counted(
            verifier.links(_members(candidates, docs))
        )
        components = scope.keep(_assign_components(classes, links, edge_count))
    return lookup(doc_digests, components, ["digest"]).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _compute_signatures(
    scheme: PartEnum, shingle_words: int, texts: pa.Array
) -> pa.Table:
    sets = ShingleSets(texts, shingle_words)
    signatures, offsets = scheme.signatures(sets.hashes(), sets.offsets)
    signature_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), signatures.view(np.int64)
    )
    return build_arrow_table(_SIGNATURES_SCHEMA, np.diff(sets.offsets), signature_lists)


def _classes(doc_signatures: DataFrame) -> DataFrame:
    """Deduplicate texts that have shingles, keeping the class id and id hash of the first row."""
    return (
        doc_signatures.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("class").alias("class"),
            F.min_by("id_hash", "class").alias("id_hash"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )


def _find_signature_leaders(doc_signatures: DataFrame, classes: DataFrame) -> DataFrame:
    """Pair each ``class`` with the ``leader`` of every signature it shares, which may be itself."""
    canonical = classes.where("copies > 1").selectExpr("digest", "class AS first")
    duplicates = lookup(
        doc_signatures.select("digest", "class"), canonical, ["digest"], "inner"
    )
    deduplicated = filter_by_integer_keys(
        doc_signatures, duplicates.where("class > first").select("class"), "anti"
    )
    exploded = deduplicated.select("class", F.explode("signatures").alias("signature"))
    min_class = F.min("class")
    max_class = F.max("class")
    if has_hot_key(exploded, ["signature"]):
        # This costs a second shuffle, but avoids sending all rows of a hot signature to one task.
        bounds = exploded.groupBy("signature").agg(
            min_class.alias("leader"), max_class.alias("last")
        )
        shared = lookup(exploded, bounds.where("leader < last"), ["signature"], "inner")
    else:
        window = Window.partitionBy("signature")
        bounds = exploded.withColumns(
            {"leader": min_class.over(window), "last": max_class.over(window)}
        )
        shared = bounds.where("leader < last")
    return shared.select("class", "leader").distinct()


def _with_leaders(classes: DataFrame, class_leaders: DataFrame) -> DataFrame:
    """Return candidate classes with their sorted ``leaders``, flagging those with large groups.

    A group is pruned if all its members share the same lower leader, as they are compared there.
    """
    members = class_leaders.join(classes.select("class", "weight"), "class").withColumn(
        "lowest", F.min("leader").over(Window.partitionBy("class"))
    )
    required_groups = (
        members.groupBy("leader")
        .agg(
            (F.sum("weight") > 1).alias("is_large"),
            F.expr("min(lowest) < max(lowest) OR max(lowest) = leader AS is_needed"),
        )
        .where("is_needed")
    )
    return (
        lookup(class_leaders, materialize(required_groups), ["leader"], "inner")
        .groupBy("class")
        .agg(
            F.sort_array(F.collect_list(F.struct("leader", "is_large"))).alias(
                "leaders"
            )
        )
        .join(
            classes.select("class", "digest", "id_hash", "copies", "n_shingles"),
            "class",
        )
    )


def _members(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one row per class and ``leader``, with the class's text and ``lower_leaders``."""
    candidate_docs = filter_by_integer_keys(docs, classes.select("id_hash").distinct())
    texts = candidate_docs.select("digest", "text").dropDuplicates(["digest"])
    return (
        materialize(texts.join(classes, "digest"))
        .select("*", F.posexplode("leaders").alias("place", "own"))
        .withColumn("lower_leaders", F.slice("leaders.leader", 1, F.col("place")))
        .select("own.*", "class", "copies", "n_shingles", "lower_leaders", "text")
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Finds the links in each candidate group, skipping pairs covered by a lower leader."""

    shingle_words: int
    threshold: Fraction
    piece_shingles: int
    piece_texts: int

    def weight(self, n_shingles: Column) -> Column:
        """Return the fraction of a chunk's capacity used by a member with ``n_shingles``."""
        return F.greatest(n_shingles / self.piece_shingles, F.lit(1 / self.piece_texts))

    def links(self, members: DataFrame) -> DataFrame:
        """Return edges from ``class`` to a component ``root``, with partial ``n_links`` counts."""
        small = members.where("NOT is_large")
        large = members.where("is_large")
        small_links = small.groupBy("leader").applyInArrow(
            lambda group: self._among_texts(group), from_arrow_schema(_LINKS_SCHEMA)
        )
        return (
            small_links.union(self._by_profiles(self._described(large)))
            if large.count()
            else small_links
        )

    def _described(self, members: DataFrame) -> DataFrame:
        """Delta-encode members against their leader, adding the ids of shared differences
        (``common``), the count of unique differences (``n_own``) and the ``is_core`` flag.
        """

        @F.arrow_udf("array<binary>")
        def diff_shingles(texts: pa.Array, leader_texts: pa.Array) -> pa.Array:
            return compute_symmetric_differences(
                texts, leader_texts, self.shingle_words
            )

        leaders = members.where("class = leader").selectExpr("leader", "text AS model")
        members = materialize(
            lookup(members, leaders, ["leader"], "inner")
            .withColumn("differing", diff_shingles("text", "model"))
            .drop("text", "model")
        )
        diffs = members.select(
            "leader", "class", F.explode("differing").alias("shingle")
        )
        shared_diffs = diffs.groupBy("leader", "shingle").count().where("count > 1")
        group_sizes = members.groupBy("leader").agg(F.count("*").alias("members"))
        indexed_diffs = materialize(
            lookup(shared_diffs, group_sizes, ["leader"], "inner")
            .selectExpr("leader", "shingle", "2 * count > members AS is_usual")
            .withColumn("number", F.monotonically_increasing_id())
        )
        n_majority = F.count_if("is_usual")
        member_diffs = (
            lookup(diffs, indexed_diffs, ["leader", "shingle"], "inner")
            .groupBy("leader", "class")
            .agg(
                F.sort_array(F.collect_list("number")).alias("common"),
                n_majority.alias("usual_held"),
            )
        )
        consensus = indexed_diffs.groupBy("leader").agg(n_majority.alias("usual"))
        distance = F.expr("differing + zeroifnull(usual) - 2 * zeroifnull(usual_held)")
        size = F.col("n_shingles")
        return materialize(
            lookup(
                members.withColumn("differing", F.size("differing")),
                consensus,
                ["leader"],
            )
            .join(member_diffs, ["leader", "class"], "left")
            .withColumn("common", F.coalesce("common", F.array()))
            .withColumn("n_own", F.expr("differing - size(common)"))
            .withColumn("is_core", self._is_link(size - distance, 2 * size))
        )

    def _by_profiles(self, members: DataFrame) -> DataFrame:
        members = members.union(_collapse_cores(members))
        profile_keys = [
            "leader",
            "lower_leaders",
            "n_shingles",
            "n_own",
            "common",
            "is_core",
        ]
        aggregations = F.min("class").alias("class"), F.sum("copies").alias("copies")
        profiles = materialize(members.groupBy(*profile_keys).agg(*aggregations))
        profile_links = materialize(
            self._tiled(profiles)
            .groupBy("leader", "tile")
            .applyInArrow(
                lambda tile: self._among_profiles(tile),
                from_arrow_schema(_LINKS_SCHEMA),
            )
        )
        link_counts = profile_links.groupBy("leader", "class").agg(
            F.sum("n_links").alias("outside")
        )
        profile_stats = profiles.join(
            link_counts, ["leader", "class"], "left"
        ).selectExpr(
            *profile_keys,
            "class AS root",
            "copies AS peers",
            "coalesce(outside, 0) AS outside",
        )
        size = F.col("n_shingles")
        n_unique_diffs = F.col("n_own")
        should_count = F.expr("size(lower_leaders) = 0 AND NOT is_core")
        has_internal_links = (
            self._is_link(size - n_unique_diffs, 2 * size) & should_count
        )
        n_links = F.col("outside") + F.when(
            has_internal_links, F.expr("peers - copies")
        ).otherwise(0)
        member_links = lookup(members, profile_stats, profile_keys, "inner").withColumn(
            "n_links", n_links
        )
        profile_edges = profile_links.withColumn("n_links", F.lit(0))
        return (
            member_links.where("n_links > 0")
            .select(*_LINKS_SCHEMA.names)
            .union(profile_edges)
        )

    def _tiled(self, profiles: DataFrame) -> DataFrame:
        """Assign each profile a ``piece`` and replicate it per ``tile``, except core-core tiles."""
        num_partitions = shuffle_partitions(profiles.sparkSession)

        def count_chunks(condition: Column) -> Column:
            # Use smaller chunks than memory requires if there would be too few tiles for all tasks.
            for_parallelism = F.least(
                F.lit(math.sqrt(2 * num_partitions)),
                F.count_if(condition) / _MIN_CHUNK_SIZE,
            )
            for_memory = F.sum(F.when(condition, self.weight(F.size("common"))))
            return F.ceil(F.greatest(for_memory, for_parallelism))

        is_core = F.col("is_core")
        chunk_counts = profiles.groupBy("leader").agg(
            count_chunks(~is_core).alias("outer"), count_chunks(is_core).alias("inner")
        )
        n_noncore = F.col("outer")
        n_core = F.col("inner")
        class_hash = F.xxhash64("class")
        chunk_id = F.when(is_core, n_noncore + F.pmod(class_hash, n_core)).otherwise(
            F.pmod(class_hash, n_noncore)
        )
        n_tiles = F.when(is_core, n_noncore).otherwise(n_noncore + n_core)
        return (
            lookup(profiles, chunk_counts.where(n_noncore > 0), ["leader"], "inner")
            .withColumn("piece", chunk_id)
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
            .withColumn("tile", F.sort_array(F.array("piece", "other")))
            .repartition(num_partitions, "leader", "tile")
        )

    def _among_texts(self, group: pa.Table) -> pa.Table:
        sets = ShingleSets(group["text"].combine_chunks(), self.shingle_words)
        sides = [slice(0, len(group))] * 2
        return self._summary(
            group, count_overlaps(sets.numbers, sets.offsets, *sides), *sides
        )

    def _among_profiles(self, tile: pa.Table) -> pa.Table:
        all_rows = left = right = slice(0, len(tile))
        left_chunk, right_chunk = tile["tile"][0].as_py()
        if left_chunk < right_chunk:
            tile = tile.sort_by("piece")
            split_index = np.searchsorted(tile["piece"].to_numpy(), right_chunk)
            left = slice(0, split_index)
            right = slice(split_index, len(tile))
            if all_rows in (left, right):
                return _LINKS_SCHEMA.empty_table()
        # The symmetric difference of two sets equals that of their diffs against the leader.
        diff_ids, offsets = _flatten_lists(tile["common"])
        residuals = (
            tile["n_shingles"].to_numpy() - tile["n_own"].to_numpy() - np.diff(offsets)
        )
        overlaps = (residuals[left, None] + residuals[right]) // 2 + count_overlaps(
            diff_ids, offsets, left, right
        )
        return self._summary(tile, overlaps, left, right)

    def _summary(
        self, rows: pa.Table, overlaps: np.ndarray, left: slice, right: slice
    ) -> pa.Table:
        """Build a spanning forest and link counts from the pairwise intersection sizes."""
        classes, copies, sizes = (
            rows[name].to_numpy() for name in ("class", "copies", "n_shingles")
        )
        is_linked = self._is_link(overlaps, sizes[left, None] + sizes[right])
        leaders, offsets = _flatten_lists(rows["lower_leaders"])
        if len(leaders):
            is_linked &= count_overlaps(leaders, offsets, left, right) == 0
        src, dst = np.nonzero(np.triu(is_linked, 1) if left == right else is_linked)
        dst += right.start
        n_links = np.zeros(len(rows), np.int64)
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        roots = label_connected_components(len(rows), src, dst)
        linked_indices = np.flatnonzero(n_links)
        return build_arrow_table(
            _LINKS_SCHEMA, rows["leader"], classes, classes[roots], n_links
        ).take(linked_indices)

    def _is_link(
        self, intersection: _ArrayOrColumn, size_sum: _ArrayOrColumn
    ) -> _ArrayOrColumn:
        union = size_sum - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def _collapse_cores(members: DataFrame) -> DataFrame:
    """Return each core as a separate group of identical members, keyed by a negative leader id."""
    return members.where("is_core").withColumns(
        {
            "leader": -1 - F.col("leader"),
            "n_shingles": F.lit(1),
            "n_own": F.lit(0),
            "common": F.array(),
            "is_core": F.lit(False),
        }
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _assign_components(
    classes: DataFrame, links: DataFrame, edge_count: int
) -> DataFrame:
    """Return ``digest``, ``component_id`` and ``n_links`` for classes with links or duplicates."""
    components = connected_components(links.select("class", "root"), edge_count)
    link_counts = links.groupBy("class").agg(F.sum("n_links").alias("n_links"))
    linked_classes = (
        classes.join(link_counts, "class", "left")
        .where("n_links > 0 OR copies > 1")
        .join(components.toDF("class", "root"), "class", "left")
        .withColumn("root", F.coalesce("root", "class"))
    )
    component_ids = linked_classes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(linked_classes, component_ids, ["root"]).selectExpr(
        "digest", "component_id", "copies - 1 + coalesce(n_links, 0) AS n_links"
    )
