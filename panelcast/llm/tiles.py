"""Pairwise comparison within candidate groups, using bounded-size tiles instead of materialising the pairs.

Each group is split into blocks, and a tile holds one or two blocks. Only *probing* members are compared
with all others, so a group whose members are already known to belong together produces no tiles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import parent_indices, run_start_mask
from panelcast.operators.staging import checkpoint

_VALUES_PER_BATCH = 2048


@dataclass(frozen=True)
class Tile:
    """One or two blocks of group members to compare.

    Attributes:
        left: Row indices of the first block.
        right: Row indices of the second block, which may be the same as the first.
        wanted: Boolean mask of the (left, right) pairs that this tile must compare.
    """

    members: pa.Table
    left: np.ndarray
    right: np.ndarray
    wanted: np.ndarray


def compare_in_tiles(
    members: DataFrame, compare: Callable[[Tile], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile and return the combined results.

    ``members`` needs the columns ``group``, ``id``, ``label``, ``probing`` and ``load`` (the fraction of a
    block that the member occupies). Two members of a group are compared in exactly one of its tiles if their
    labels differ and at least one of them is probing.
    """
    block_counts = members.groupBy("group").agg(
        F.expr("int(ceil(sum(IF(probing, load, 0)))) AS probing_blocks"),
        F.expr("int(ceil(sum(IF(probing, 0, load)))) AS other_blocks"),
    )
    assigned = members.join(
        checkpoint(block_counts.filter("probing_blocks > 0")), "group"
    ).selectExpr(
        "*",
        "IF(probing, pmod(hash(id), probing_blocks), probing_blocks + pmod(hash(id), other_blocks)) AS block",
    )
    exploded = assigned.selectExpr(
        "*",
        "explode(sequence(0, probing_blocks + IF(probing, other_blocks, 0) - 1)) AS met",
    )
    tiled = exploded.selectExpr(
        *members.columns,
        "block",
        "least(block, met) AS low",
        "greatest(block, met) AS high",
    )

    def compare_tile(table: pa.Table) -> pa.Table:
        block, label, low, high = (
            table[name].to_numpy() for name in ("block", "label", "low", "high")
        )
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        label_predicate = np.less if low[0] == high[0] else np.not_equal
        return compare(
            Tile(table, left, right, label_predicate(label[left, None], label[right]))
        )

    # Group by one array key: with separate columns, Spark would reuse the join's partitioning and run all of
    # a group's tiles in one task.
    keyed = tiled.withColumn("tile", F.array("group", "low", "high"))
    return keyed.groupBy("tile").applyInArrow(compare_tile, schema)


def mark_probe_members(members: DataFrame) -> DataFrame:
    """Keep groups with multiple labels, and flag members without their group's most common label as ``probing``."""
    label_counts = members.groupBy("group", "label").count().groupBy("group")
    top_labels = label_counts.agg(
        F.expr("max(struct(count, label)).label AS largest"),
        F.count("*").alias("classes"),
    )
    top_labels = checkpoint(top_labels.filter("classes > 1"))
    # Spark splits a skewed join only if no aggregate by the same key follows it in the same query.
    return checkpoint(
        members.join(top_labels, "group").selectExpr(
            *members.columns, "label != largest AS probing"
        )
    )


def intersection_sizes(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of sets, using an inverted index of the sets in ``pairs``."""
    if not pairs.size:
        return np.zeros(0, np.int64)
    is_used = np.bincount(pairs.ravel(), minlength=len(sets)) > 0
    used_sets = [sets[i] for i in np.flatnonzero(is_used)]
    values = np.concatenate(used_sets)
    order = np.argsort(values)
    is_first = run_start_mask(values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = parent_indices([len(s) for s in used_sets])[order[is_shared]]
    value_ids = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((len(used_sets), len(used_sets)))
    for start, end in pairwise(
        [
            *np.flatnonzero(run_start_mask(value_ids // _VALUES_PER_BATCH)),
            len(value_ids),
        ]
    ):
        incidence = np.zeros(
            (len(used_sets), value_ids[end - 1] - value_ids[start] + 1), np.float32
        )
        incidence[set_ids[start:end], value_ids[start:end] - value_ids[start]] = 1
        overlaps += incidence @ incidence.T
    return overlaps[tuple((np.cumsum(is_used) - 1)[pairs])].astype(np.int64)
