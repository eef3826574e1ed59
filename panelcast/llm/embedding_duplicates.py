"""Find near-duplicate embeddings using spherical-cap filters for candidates and cosine similarity for verification.

Identical vectors are deduplicated into one weighted vector. Filters are keyed by the smallest id that passes them,
so the many filters that contain the same few vectors collapse into one group. Vectors within half the threshold
angle of a group's center (its first vector) form a *ball*: by the triangle inequality all its members are linked,
so its links are counted without being enumerated. Only members of different balls are compared, in bounded tiles.

Vectors dominate the data size, so they are shuffled in their stored precision and only to the steps that compute
cosine similarity. All other steps work on ids and 128-bit digests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import buffer_results
from panelcast.functions.sql import double, quoted
from panelcast.llm.batches import (
    list_array,
    counts_to_offsets,
    struct_array,
    with_batch_udf,
    with_iterator_udf,
)
from panelcast.llm.cap_filters import CapFilters
from panelcast.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from panelcast.llm.lineage import checkpoint_and_release_shuffle
from panelcast.llm.tables import EMBEDDING, VEC_ID
from panelcast.llm.tiles import (
    Tile,
    compare_in_tiles,
    intersection_sizes,
    mark_probe_members,
)
from panelcast.operators.joins import join_staged
from panelcast.operators.staging import stage

_COMPONENTS_PER_BATCH = 2**15
_ROUNDING_MARGIN = 1e-12
_DIGEST_SQL = "struct(size(vector) AS length, xxhash64(0, vector) AS high, xxhash64(1, vector) AS low)"
_IS_VALID_SQL = "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"


def cluster_embeddings(
    embeddings: DataFrame,
    cosine: float = 0.95,
    miss_rate: float = 1e-4,
    seed: int = 0,
    block_vectors: int = 512,
    id_column: str = VEC_ID,
    vector_column: str = EMBEDDING,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per integer id with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``cosine``. Pairs below the
    threshold are never linked, and a pair exactly at it is missed with probability about ``miss_rate``.
    ``n_links`` counts direct links, ``component_id`` is the smallest id in the connected component, and
    ``kept`` is true for the vector with that id.

    A vector that is null, empty or all zeros, has a null or non-finite element, or has a null id is never
    linked, and neither are vectors of different dimensions. Rows that share an id are deduplicated to the
    valid vector with the greatest digest. Other columns are ignored, and empty input gives an empty result.
    """
    input_df = embeddings.selectExpr(
        f"bigint({quoted(id_column)}) AS id", f"{quoted(vector_column)} AS vector"
    )
    digests = checkpoint_and_release_shuffle(
        input_df.groupBy("id").agg(
            F.expr(f"max(IF({_IS_VALID_SQL}, {_DIGEST_SQL}, NULL)) AS digest")
        )
    )
    valid_df = digests.filter("digest IS NOT NULL")
    distinct_df = checkpoint_and_release_shuffle(
        valid_df.groupBy("digest").agg(
            F.min("id").alias("id"), F.count("*").alias("weight")
        )
    )

    # A vector with a unique length cannot be linked, so it must not increase the filter dimension.
    length_counts = distinct_df.groupBy(F.col("digest.length").alias("length")).count()
    dimension, num_vectors = length_counts.selectExpr(
        "max(IF(count > 1, length, 1))", "sum(count)"
    ).first()
    assign_filters = partial(
        _assign_filters,
        CapFilters.design(dimension or 1, num_vectors or 0, cosine, miss_rate, seed),
    )
    vectors = input_df.groupBy(F.expr(f"{_DIGEST_SQL} AS digest")).agg(
        F.first("vector").alias("vector")
    )
    vectors = vectors.join(distinct_df, "digest").drop("digest")
    with_filters = with_iterator_udf(
        vectors,
        assign_filters,
        "filters array<long>",
        F.col("vector"),
        size=_COMPONENTS_PER_BATCH,
    )
    candidates = _find_filter_collisions(checkpoint_and_release_shuffle(with_filters))
    nodes = _assign_groups_and_balls(candidates, cosine)

    cross_ball_edges = _find_edges_between_balls(
        nodes, candidates.select("id", "vector"), cosine, block_vectors
    )
    components = connected_components(
        cross_ball_edges.drop("found").union(nodes.select("id", "label"))
    )
    ball_sizes = stage(
        nodes.groupBy("label")
        .agg(F.sum("weight").alias("in_ball"))
        .filter("in_ball > 1")
    )
    linked_df = stage(
        distinct_df.join(
            join_staged(nodes.select("id", "label"), ball_sizes, ["label"], "inner"),
            "id",
            "left",
        )
        .join(
            cross_ball_edges.groupBy("id").agg(F.sum("found").alias("found")),
            "id",
            "left",
        )
        .join(components, "id", "left")
        .selectExpr(
            "digest",
            "coalesce(in_ball, weight) - 1 + coalesce(found, 0) AS links",
            "coalesce(component, id) AS component",
        )
        .filter("links > 0")
    )
    return join_staged(digests, linked_df, ["digest"]).selectExpr(
        f"id AS {quoted(id_column)}",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )


def _normalize_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize the vectors in double precision and return their flattened values and dimensions."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = counts_to_offsets(lengths)[:-1]
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    return values, lengths


def _assign_filters(
    filters: CapFilters, parts: Iterator[list[pa.Array]]
) -> Iterator[pa.StructArray]:
    """Compute the ids of the filters that each vector passes. The low bits of an id encode the vector's dimension."""

    def process_batch(vectors: pa.ListArray) -> pa.StructArray:
        (values, lengths), dimension = _normalize_vectors(vectors), len(
            filters.rotation
        )
        padded = np.zeros((len(vectors), dimension))
        fits_dimension = lengths <= dimension
        padded[np.arange(dimension) < (lengths * fits_dimension)[:, None]] = values[
            np.repeat(fits_dimension, lengths)
        ]
        rows, filter_ids = filters.passed(padded)
        filter_ids = filter_ids << dimension.bit_length() | lengths[rows]
        return struct_array(
            filters=list_array(
                filter_ids, counts_to_offsets(np.bincount(rows, minlength=len(vectors)))
            )
        )

    return buffer_results(process_batch(vectors) for (vectors,) in parts)


def _find_filter_collisions(with_filters: DataFrame) -> DataFrame:
    """Return the vectors that share a filter, with all their groups (``met``) and those from large buckets (``crowded``).

    A filter's bucket is large if it has more than two vectors. Any other is fully described by its min and max id.
    """
    postings = with_filters.selectExpr("id", "explode(filters) AS filter")
    buckets = postings.groupBy("filter").agg(
        *map(F.expr, ("min(id) AS group", "max(id) AS last", "count(1) AS count"))
    )
    shared_buckets = checkpoint_and_release_shuffle(buckets.filter("count > 1"))
    large_buckets = stage(shared_buckets.filter("count > 2").select("filter", "group"))
    large_bucket_members = postings.join(large_buckets.for_join(), "filter").selectExpr(
        "id", "group", "group AS crowd"
    )
    pair_members = shared_buckets.filter("count = 2").selectExpr(
        "explode(array(group, last)) AS id", "group", "NULL AS crowd"
    )
    collisions = large_bucket_members.union(pair_members).groupBy("id")
    collisions = stage(
        collisions.agg(
            F.collect_set("group").alias("met"), F.collect_set("crowd").alias("crowded")
        )
    )
    return checkpoint_and_release_shuffle(
        with_filters.drop("filters").join(collisions.for_join(), "id")
    )


def _assign_groups_and_balls(candidates: DataFrame, cosine: float) -> DataFrame:
    """Return each vector's id, weight, the ``groups`` in which it may have links, and its ball as ``label``.

    Each vector is first compared with the centers of its groups. If it is below the threshold for a center and
    collided with it only in two-vector buckets, the collision is a false positive and is pruned before tiling.
    Comparisons for a large group are distributed across several tasks.
    """
    centers = stage(
        candidates.filter("array_contains(met, id)").selectExpr(
            "id AS group", "vector AS centre"
        )
    )
    members = candidates.selectExpr(
        "id", "vector", "explode(array_remove(met, id)) AS group"
    )
    pairs = join_staged(members, centers, ["group"], "inner")
    pairs = with_batch_udf(
        pairs,
        _cosine_similarities,
        "cosine double",
        F.col("vector"),
        F.col("centre"),
        size=_COMPONENTS_PER_BATCH,
    )

    link_threshold = double(cosine - _ROUNDING_MARGIN)
    ball_threshold = double(math.sqrt((1 + cosine) / 2) + _ROUNDING_MARGIN)
    label = F.expr(f"min(IF(cosine >= {ball_threshold}, group, NULL)) AS label")
    assignments = (
        pairs.filter(f"cosine >= {link_threshold}")
        .groupBy("id")
        .agg(F.collect_list("group").alias("close"), label)
    )
    nodes = candidates.drop("vector").join(assignments, "id", "left")
    groups_sql = "filter(met, one -> one = id OR array_contains(crowded, one) OR array_contains(close, one)) AS groups"
    return checkpoint_and_release_shuffle(
        nodes.selectExpr("id", "weight", groups_sql, "coalesce(label, id) AS label")
    )


def _cosine_similarities(vectors: pa.ListArray, others: pa.ListArray) -> pa.StructArray:
    (values, lengths), (other_values, _) = _normalize_vectors(
        vectors
    ), _normalize_vectors(others)
    return struct_array(
        cosine=np.add.reduceat(values * other_values, counts_to_offsets(lengths)[:-1])
    )


def _find_edges_between_balls(
    nodes: DataFrame, vectors: DataFrame, cosine: float, block_vectors: int
) -> DataFrame:
    """Run ``_find_tile_edges`` on the groups that contain multiple balls. Vectors are joined only to their members."""
    members = nodes.selectExpr(
        "*", "explode(groups) AS group", f"1 / {block_vectors} AS load"
    )
    members_to_compare = stage(mark_probe_members(members))
    with_vectors = checkpoint_and_release_shuffle(
        vectors.join(members_to_compare.for_join(), "id")
    )
    return checkpoint_and_release_shuffle(
        compare_in_tiles(
            with_vectors,
            partial(_find_tile_edges, cosine),
            f"{EDGE_SCHEMA}, found long",
        )
    )


def _find_tile_edges(cosine: float, tile: Tile) -> pa.Table:
    """Return spanning edges for a tile's similar pairs, along with each vector's link count.

    A pair is counted only in the first group that its vectors share.
    """
    members = tile.members.combine_chunks()
    ids = members["id"].to_numpy()
    weights = members["weight"].to_numpy()
    group = members["group"][0].as_py()
    unit_vectors = _normalize_vectors(members["vector"].chunk(0))[0].reshape(
        len(ids), -1
    )
    rows, columns = np.nonzero(
        tile.wanted & (unit_vectors[tile.left] @ unit_vectors[tile.right].T >= cosine)
    )
    pairs = np.stack([tile.left[rows], tile.right[columns]])

    earlier_groups = [groups[groups < group] for groups in members["groups"].to_numpy()]
    pairs = pairs[:, intersection_sizes(earlier_groups, pairs) == 0]
    link_counts = np.bincount(
        pairs.ravel(), weights[pairs[::-1]].ravel(), len(ids)
    ).astype(np.int64)[np.argsort(ids)]
    return spanning_edges(*ids[pairs]).append_column(
        "found", pa.array(link_counts[link_counts > 0])
    )
