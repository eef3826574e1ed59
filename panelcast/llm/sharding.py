"""Shard a corpus by proportional stratified interleaving, preserving its source distribution in every shard.

Rows are shuffled within each source by a seeded hash and ranked. Sorting by fractional rank (rank relative
to source size) gives a global order in which every source is evenly distributed. That order is split into
equal ranges, so every shard, and every contiguous range within a shard, has the corpus's source distribution.

Both sorts are range-partitioned on keys that end in a hash, so a large source is spread across many tasks.
Only ids and sources are sorted; the other columns are joined back at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import quoted
from panelcast.llm.batches import unique_column_name
from panelcast.llm.tables import DOC_ID, SOURCE
from panelcast.operators.joins import join_staged
from panelcast.operators.ordering import with_positions
from panelcast.operators.staging import stage

SHARD, SLOT = "shard", "slot"


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    seed: int = 0,
    id_column: str = DOC_ID,
    source_column: str = SOURCE,
) -> DataFrame:
    """Add a zero-based ``shard`` column and a zero-based, contiguous ``slot`` index within each shard.

    Shard sizes differ by at most one document. Assignment depends only on ids, sources and the seed, so
    null, empty, long and duplicate texts get no special handling. Null is a valid id and counts as its own
    source. Rows with the same id and source are treated as one document and share a slot. Other columns are
    preserved unless their names collide with an output column. Empty input produces an empty result.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    keys = docs.selectExpr(
        f"{quoted(id_column)} AS id", f"{quoted(source_column)} AS source"
    ).distinct()
    hashed_keys = keys.withColumn("draw", F.xxhash64(F.lit(seed), "id"))
    ranked, num_docs = with_positions(hashed_keys, ["source", "draw", "id"], "rank")
    source_stats = stage(
        ranked.groupBy("source").agg(
            F.min("rank").alias("first"), F.count("*").alias("size")
        )
    )

    # Give each source its own pseudorandom offset; otherwise all single-row sources would land in the middle shard.
    source_offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**20)) / 2**20
    fractional_rank = (F.col("rank") - F.col("first") + source_offset) / F.col("size")
    normalized = join_staged(ranked, source_stats, ["source"]).select(
        "id", "source", "rank", fractional_rank.alias("fraction")
    )
    interleaved, _ = with_positions(normalized, ["fraction", "rank"], "position")

    key_column = unique_column_name(docs, "key")
    assignments = interleaved.selectExpr(
        "*", f"position * {shards} DIV {max(num_docs, 1)} AS cut"
    ).selectExpr(
        f"struct(id, source) AS {key_column}",
        f"int(cut) AS {SHARD}",
        f"position - (cut * {num_docs} + {shards - 1}) DIV {shards} AS {SLOT}",
    )
    join_condition = F.expr(
        f"{quoted(id_column)} <=> {key_column}.id AND {quoted(source_column)} <=> {key_column}.source"
    )
    return docs.drop(SHARD, SLOT).join(assignments, join_condition).drop(key_column)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order. A large shard is written by multiple tasks.
    """
    sharded.repartitionByRange(SHARD, SLOT).sortWithinPartitions(
        SHARD, SLOT
    ).write.partitionBy(SHARD).parquet(path)
