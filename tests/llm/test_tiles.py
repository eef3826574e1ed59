from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from panelcast.llm.tiles import compare_in_tiles, mark_probe_members


def get_compared_pairs(spark, label_expr):
    """Return the candidate pairs of a single group, each with its tile's partition ID and size."""

    def get_candidate_pairs(tile):
        ids, (rows, columns) = tile.members["id"].to_numpy(), np.nonzero(tile.wanted)
        low_ids, high_ids = np.sort(
            [ids[tile.left[rows]], ids[tile.right[columns]]], axis=0
        )
        partition_ids, tile_sizes = (
            np.full(len(low_ids), value)
            for value in (TaskContext.get().partitionId(), len(ids))
        )
        return pa.table(
            {
                "low": low_ids,
                "high": high_ids,
                "task": partition_ids,
                "size": tile_sizes,
            }
        )

    members_df = spark.range(200).selectExpr(
        "id", "0L AS group", f"{label_expr} AS label", "0.1D AS load"
    )
    schema = "low long, high long, task long, size long"
    return compare_in_tiles(
        mark_probe_members(members_df), get_candidate_pairs, schema
    ).collect()


def test_cross_label_pairs_are_compared_once_in_small_tiles_across_tasks(
    spark, as_if_huge
):
    rows = get_compared_pairs(spark, "least(id, 40)")
    assert sorted(row[:2] for row in rows) == [
        pair for pair in combinations(range(200), 2) if pair[0] < 40
    ]
    assert max(row.size for row in rows) < 50 and len({row.task for row in rows}) > 2


def test_single_label_group_skips_comparison(spark):
    assert get_compared_pairs(spark, "7L") == []
