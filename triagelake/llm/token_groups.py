"""Connected components of similar sets using a token-group matrix (based on Li, Yu and Koudas, "LES3", 2021).

1. Tokens are sorted by ascending frequency. Sets with the same rare blocking token form a *family*, which is
   partitioned into *groups* of bounded size. Each group is stored with the union of its members' tokens.
2. Prefix filtering on the matrix of rare tokens by family finds the family pairs that may contain similar sets.
3. A set's overlap with a group's token union is an upper bound on its overlap with any member. Only sets that pass
   this bound are compared with the group's members.

Two passes avoid an all-pairs comparison within large clusters of near duplicates. The first group of each family is
compared with every candidate group. The remaining groups are then compared only if the first pass has not already
put both in the same component.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from triagelake.llm.frames import (
    materialize_merge_side,
    materialize_join_side,
    materialize,
)
from triagelake.operators.components import connected_components

GROUP_TOKENS = 32768
GROUP_MEMBERS = 128

# Groups with the same label are not compared, unless it is _UNSETTLED. Non-negative labels are component ids.
_UNSETTLED = -1
_WAITING = -2

_SIDE = ["family", "label"]
_TILE_GROUPS = 16


def similar_set_components(sets: DataFrame, percent: int) -> DataFrame:
    """Map each ``set_no`` to its ``component``, the smallest ``set_no`` connected to it.

    The input holds distinct sets as a non-negative ``set_no`` and ``tokens``. Two sets are linked if their Jaccard
    similarity is at least ``percent`` percent. The set with the smallest ``set_no`` in each component is omitted.
    """
    members = materialize(_build_candidate_sets(sets, percent))
    family_pairs = materialize(_find_candidate_family_pairs(members))

    partitioned = _partition_families(
        members.withColumn("label", lit(_UNSETTLED).cast("bigint"))
    )
    first_pass = partitioned.withColumn(
        "label", when(col("part") > 0, _WAITING).otherwise(col("label"))
    )
    components = connected_components(
        _find_similarity_edges(first_pass, family_pairs, percent)
    ).toDF("set_no", "component")

    deferred = partitioned.filter(col("part") > 0).drop("label", "part")
    if deferred.isEmpty():
        return components
    second_pass_edges = materialize(
        _find_similarity_edges(
            _partition_families(_label_dominant_components(deferred, components)),
            family_pairs,
            percent,
        )
    )
    if second_pass_edges.isEmpty():
        return components
    return connected_components(components.union(second_pass_edges)).toDF(
        "set_no", "component"
    )


def similar_set_weights(sets: DataFrame, percent: int) -> DataFrame:
    """Return each ``set_no`` with ``linked_weight``, the total ``weight`` of the other sets similar to it.

    Sets with no matches are omitted. Pairs are never emitted, but every edge must be visited, so two-pass pruning
    does not apply and the cost is quadratic in the size of a near-duplicate cluster.
    """
    members = materialize(
        _build_candidate_sets(sets, percent).join(
            sets.select("set_no", "weight"), "set_no"
        )
    )
    partitioned = _partition_families(
        members.withColumn("label", lit(_UNSETTLED).cast("bigint"))
    )
    group_pairs = _meetings(
        partitioned, materialize(_find_candidate_family_pairs(members)), "weight"
    )
    weights = group_pairs.mapInArrow(
        partial(_compare_group_batches, partial(_sum_linked_weights, percent)),
        "set_no bigint, weight bigint",
    )
    return weights.groupBy("set_no").agg(F.sum("weight").alias("linked_weight"))


def _build_candidate_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets that share enough tokens to match, with those ``tokens`` (rarest first) and their ``family``.

    If two sets are similar, the first ``indexed`` tokens of the smaller intersect the first ``probed`` tokens of the
    larger (Xiao et al., 2008). Tokens unique to one set would sort first, so they only shorten both prefixes.
    """
    postings = sets.select("set_no", size("tokens").alias("size"), "tokens").select(
        "set_no", "size", explode("tokens").alias("token")
    )
    shared_tokens = (
        postings.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    ranked = (
        postings.join(materialize_merge_side(shared_tokens), "token")
        .groupBy("set_no", "size")
        .agg(sort_array(collect_list(struct("holders", "token"))).alias("ranked"))
    )

    def prefix_length(numerator: int, denominator: int) -> Column:
        min_overlap = ceil(col("size").cast("bigint") * numerator / denominator)
        return greatest(size("ranked") - min_overlap + 1, lit(0)).cast("int")

    # Near duplicates differ in their rarest tokens, so derive the family key from a more frequent prefix token.
    max_frequency = get("ranked", col("probed") - 1).holders
    frequent = F.filter(
        F.slice("ranked", 1, col("probed")),
        lambda entry: 2 * entry.holders >= max_frequency,
    )
    return (
        ranked.withColumn("probed", prefix_length(percent, 100))
        .withColumn("indexed", prefix_length(2 * percent, 100 + percent))
        .filter(col("probed") > 0)
        .withColumn("family", xxhash64(array_min(frequent.token), col("indexed") > 0))
        .withColumn(
            "typicality", aggregate("ranked.holders", lit(0.0), add) / col("size")
        )
        .select(
            "set_no",
            "size",
            col("ranked.token").alias("tokens"),
            "probed",
            "indexed",
            "family",
            "typicality",
        )
    )


def _find_candidate_family_pairs(members: DataFrame) -> DataFrame:
    """Return the (``family``, ``other_family``) pairs whose members share a prefix token, smaller key first."""

    def build_prefix_index(prefix_col: str) -> DataFrame:
        tokens = explode(F.slice("tokens", 1, col(prefix_col)))
        return members.select(
            tokens.alias("token"), col("family").alias(f"{prefix_col}_family")
        ).distinct()

    pair_cols = ("probed_family", "indexed_family")
    matches = build_prefix_index("probed").join(build_prefix_index("indexed"), "token")
    return matches.select(
        least(*pair_cols).alias("family"), greatest(*pair_cols).alias("other_family")
    ).distinct()


def _partition_families(members: DataFrame) -> DataFrame:
    """Add ``part``, which splits each (family, label) into groups. Part 0 gets the member of highest ``typicality``."""
    load = greatest(size("tokens") / GROUP_TOKENS, lit(1 / GROUP_MEMBERS))
    representative = max_by("set_no", "typicality")
    oversized = (
        members.groupBy(*_SIDE)
        .agg(
            ceil(F.sum(least(load, lit(0.5)))).alias("parts"),
            representative.alias("centre"),
        )
        .filter(col("parts") > 1)
    )
    part = when(
        col("set_no") != col("centre"), pmod(xxhash64("set_no"), "parts")
    ).otherwise(0)
    return (
        members.join(materialize_join_side(oversized), _SIDE, "left")
        .withColumn("part", part)
        .drop("parts", "centre")
    )


def _label_dominant_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Label members with their component if it has at least ``GROUP_MEMBERS / 4`` members in their family."""
    assigned = members.join(materialize_join_side(components), "set_no", "left")
    assigned = assigned.withColumn("component", coalesce("component", "set_no"))
    dominant = (
        assigned.groupBy("family", "component")
        .count()
        .filter(col("count") >= GROUP_MEMBERS / 4)
    )
    label = when(isnotnull("count"), col("component")).otherwise(_UNSETTLED)
    return assigned.join(
        materialize_join_side(dominant), ["family", "component"], "left"
    ).withColumn("label", label)


def _find_similarity_edges(
    members: DataFrame, neighbours: DataFrame, percent: int
) -> DataFrame:
    """Return edges that connect all similar sets in each candidate group pair."""
    build_forests = partial(
        _compare_group_batches, partial(_build_spanning_forest, percent)
    )
    return _meetings(members, neighbours).mapInArrow(
        build_forests, "set_no bigint, other_set_no bigint"
    )


def _meetings(members: DataFrame, neighbours: DataFrame, *carried: str) -> DataFrame:
    """Return a row per candidate group pair: ``queries`` from one, ``members`` and ``token_union`` from the other.

    The side with more groups is the query side. Each of its groups is replicated once per tile of the other side, so
    a join key matches at most one tile, and a first-pass group stays a single row however many groups it is joined to.
    """
    side, other = col("side"), col("other")
    groups = materialize_merge_side(
        members.groupBy(struct(*_SIDE).alias("side"), "part")
        .agg(
            collect_list(struct("set_no", "size", "tokens", *carried)).alias("members")
        )
        .withColumn(
            "token_union", sort_array(array_distinct(flatten("members.tokens")))
        )
    )
    extents = groups.groupBy(side).agg(F.max("part").alias("last_part"))
    extents = materialize_join_side(
        extents.select("side.family", struct("last_part", side).alias("extent"))
    )
    larger = greatest("extent", "other_extent")
    smaller = least("extent", "other_extent")
    side_pairs = (
        neighbours.join(extents, "family")
        .join(extents.toDF("other_family", "other_extent"), "other_family")
        .select(
            larger.side.alias("side"),
            smaller.side.alias("other"),
            smaller.last_part.alias("last_part"),
        )
        .filter((side.label != other.label) | (side.label == _UNSETTLED))
        .distinct()
    )
    target_groups = groups.toDF("other", "other_part", "members", "token_union")
    return (
        groups.select(side, "part", col("members").alias("queries"))
        .join(side_pairs, "side")
        .withColumn(
            "tile", explode(sequence(lit(0), floor(col("last_part") / _TILE_GROUPS)))
        )
        .join(
            target_groups.withColumn("tile", floor(col("other_part") / _TILE_GROUPS)),
            ["other", "tile"],
        )
        .filter((side != other) | (col("part") <= col("other_part")))
        .select("queries", "members", "token_union")
    )


class _Projection(NamedTuple):
    """Sets projected onto a token union, as a sparse matrix of set (``rows``) and token (``columns``) indices."""

    sizes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    def bitmaps(self, width: int) -> np.ndarray:
        bits = np.zeros((len(self.sizes), width // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bits,
            (self.rows, self.columns // 64),
            np.uint64(1) << (self.columns % 64).astype(np.uint64),
        )
        return bits


def _project(sets: pa.StructArray, union: np.ndarray) -> _Projection:
    token_lists = sets.field("tokens")
    tokens = token_lists.flatten().to_numpy()
    columns = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
    in_union = union[columns] == tokens
    rows = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
    )
    return _Projection(
        sets.field("size").to_numpy().astype(np.int64),
        rows[in_union],
        columns[in_union],
    )


def _compare_group_batches(
    meet: Callable[..., Iterable[tuple]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply the comparison function ``meet`` to each group pair and yield the resulting integer pairs in batches."""
    for batch in batches:
        results = [
            pair
            for queries, members, union in zip(*batch.columns)
            for pair in meet(queries.values, members.values, union.values.to_numpy())
        ]
        yield pa.RecordBatch.from_arrays(
            list(np.array(results, np.int64).reshape(-1, 2).T), ["first", "second"]
        )


def _find_similar_members(
    percent: int, queries: pa.StructArray, members: pa.StructArray, union: np.ndarray
) -> Iterator[tuple]:
    """Yield the index of each query that passes the group's overlap bound, with a mask of its similar members."""
    query_sets = _project(queries, union)
    overlap_bounds = np.bincount(query_sets.rows, minlength=len(queries))
    candidates = np.flatnonzero(100 * overlap_bounds >= percent * query_sets.sizes)
    if not len(candidates):
        return
    member_sets = _project(members, union)
    query_bits = query_sets.bitmaps(len(union))
    member_bits = member_sets.bitmaps(len(union))
    for query_idx in candidates:
        overlap = np.bitwise_count(member_bits & query_bits[query_idx]).sum(
            axis=1, dtype=np.int64
        )
        yield query_idx, 100 * overlap >= percent * (
            query_sets.sizes[query_idx] + member_sets.sizes - overlap
        )


def _build_spanning_forest(
    percent: int, queries: pa.StructArray, members: pa.StructArray, union: np.ndarray
) -> Iterator[tuple]:
    """Yield the edges of a spanning forest of the similarity graph between the queries and one group."""
    query_ids, member_ids = (
        sets.field("set_no").to_numpy() for sets in (queries, members)
    )
    roots = np.arange(len(members))
    for query_idx, is_similar in _find_similar_members(
        percent, queries, members, union
    ):
        matched_roots = np.bincount(roots[is_similar], minlength=len(members)) > 0
        roots[matched_roots[roots]] = matched_roots.argmax()
        yield from (
            (query_ids[query_idx], member_id) for member_id in member_ids[matched_roots]
        )


def _sum_linked_weights(
    percent: int, queries: pa.StructArray, members: pa.StructArray, union: np.ndarray
) -> Iterator[tuple]:
    """Yield each set in a group pair with the total weight of its matches on the other side, if positive."""
    adjacency = np.zeros((len(queries), len(members)), bool)
    for query_idx, is_similar in _find_similar_members(
        percent, queries, members, union
    ):
        adjacency[query_idx] = is_similar
    directions = [(queries, adjacency, members), (members, adjacency.T, queries)]
    if queries.field("set_no").equals(members.field("set_no")):
        np.fill_diagonal(adjacency, False)
        directions.pop()
    for sources, edges, targets in directions:
        weights = edges @ targets.field("weight").to_numpy()
        yield from zip(
            sources.field("set_no").to_numpy()[weights > 0], weights[weights > 0]
        )
