"""Connected components of an edge list, using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.arrays import Batches
from panelcast.operators.joins import join_staged
from panelcast.operators.staging import checkpoint, stage

EDGE_SCHEMA = "id long, other long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``id`` with its ``component``, the smallest reachable id. Edges use ``EDGE_SCHEMA``.

    Each iteration merges every node into one of its neighbours, which shrinks both chains and stars by a
    constant factor. Once the remaining edges are measured to fit in a single task, that task finishes the job.
    """
    labelled = _label_components(edges, step=0)
    min_ids = stage(labelled.groupBy("label").agg(F.min("id").alias("component")))
    return join_staged(labelled, min_ids, ["label"], "inner").select("id", "component")


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return an edge from each node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return pa.table({"id": nodes, "other": nodes[roots]})


def _label_components(edges: DataFrame, step: int) -> DataFrame:
    """Return each connected ``id`` with a ``label`` that uniquely identifies its component."""
    canonical_edges = edges.filter("id != other").selectExpr(
        "greatest(id, other) AS id", "least(id, other) AS other"
    )
    graph = stage(canonical_edges.distinct())
    if graph.fits_one_task:
        return checkpoint(
            graph.for_grouping()
            .mapInArrow(_contract_partition, EDGE_SCHEMA)
            .toDF("id", "label")
        )

    neighbours = graph.frame.selectExpr(
        "stack(4, id, other, other, id, id, id, other, other) AS (id, other)"
    )
    labels = checkpoint(
        neighbours.groupBy("id").agg(
            F.expr(f"min_by(other, xxhash64({step}, other)) AS label")
        )
    )
    half_relabelled = graph.frame.join(labels, "id").selectExpr(
        "other AS id", "label AS other"
    )
    contracted = half_relabelled.join(labels, "id").selectExpr("label AS id", "other")
    merged = labels.join(
        _label_components(contracted, step + 1).toDF("label", "final"), "label", "left"
    )
    return checkpoint(merged.selectExpr("id", "coalesce(final, label) AS label"))


def _contract_partition(batches: Batches) -> Batches:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        yield from spanning_edges(
            edges["id"].to_numpy(), edges["other"].to_numpy()
        ).to_batches()
