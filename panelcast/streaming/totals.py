"""Monthly category totals over a change feed in which later messages correct earlier ones.

A correction must retract the old version from its month, which a streaming aggregation cannot do. Instead,
each micro-batch applies signed deltas to ``totals`` and appends the new current versions to the ``versions``
log, which is periodically compacted into the ``standing`` snapshot. The log and snapshot are sorted by
contract id, so a batch reads only the id ranges it touches rather than the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.columns import AMOUNT, CATEGORY, CONTRACTS, MONTH, ROW_ID, TOTAL
from panelcast.functions.sql import alias_expressions
from panelcast.operators.feed import (
    SIGNED_SUM_EXPRS,
    SIGNED_TOTAL_EXPR,
    VERSION_ORDER,
    get_latest_versions,
    filter_valid_messages,
)
from panelcast.operators.joins import build_id_range_filter
from panelcast.operators.reshaping import union_all
from panelcast.operators.staging import checkpoint, stage
from panelcast.sources.store import VersionedTable
from panelcast.sources.tables import for_modelling
from panelcast.streaming.sinks import start

BATCHES_PER_COMPACTION = 32

_TOTALS_SCHEMA = (
    f"{CATEGORY} string, {MONTH} date, {CONTRACTS} bigint, "
    "exact_sum decimal(38, 12), oversized bigint, oversized_sum double"
)


def start_monthly_totals(
    feed_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the totals from the feed, handling late and duplicate messages."""
    versions_df = for_modelling(filter_valid_messages(feed_df)).select(
        ROW_ID, *VERSION_ORDER, CATEGORY, MONTH, AMOUNT
    )
    writer = versions_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: apply_batch(batch_df, batch_id, output_dir)
    )
    return start(writer, output_dir, interval)


def read_monthly_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the totals as of the last committed micro-batch."""
    totals_df = VersionedTable(spark, f"{output_dir}/totals").latest(_TOTALS_SCHEMA)
    return totals_df.selectExpr(
        CATEGORY, MONTH, CONTRACTS, f"{SIGNED_TOTAL_EXPR} AS {TOTAL}"
    )


def apply_batch(batch_df: DataFrame, batch_id: int, output_dir: str) -> None:
    """Apply one micro-batch. It reads only the output of earlier batches, so replays are idempotent."""
    totals, log, snapshot = (
        VersionedTable(batch_df.sparkSession, f"{output_dir}/{name}")
        for name in ("totals", "versions", "standing")
    )
    if totals.has(batch_id):
        return
    upserts_df = get_latest_versions(batch_df)
    signed_dfs = []
    if (prior_df := _read_prior_versions(batch_id, log, snapshot)) is not None:
        upserts_df, superseded_df = _detect_version_changes(upserts_df, prior_df)
        signed_dfs.append(superseded_df.withColumn("sign", F.lit(-1)))
    if not log.has(batch_id):
        upserts_df = log.write(upserts_df.orderBy(ROW_ID), version=batch_id)
    signed_dfs.append(upserts_df.withColumn("sign", F.lit(1)))

    deltas_df = (
        union_all(signed_dfs)
        .dropna(subset=CATEGORY)
        .select(CATEGORY, MONTH, *alias_expressions(**SIGNED_SUM_EXPRS))
    )
    updated_totals_df = (
        deltas_df.unionByName(totals.numbered(batch_id - 1, _TOTALS_SCHEMA))
        .groupBy(CATEGORY, MONTH)
        .agg(*(F.sum(name).alias(name) for name in SIGNED_SUM_EXPRS))
        .filter(F.col(CONTRACTS) > 0)
        .withColumn("oversized_sum", F.expr("IF(oversized > 0, oversized_sum, 0)"))
    )
    totals.write(updated_totals_df, version=batch_id)


def _read_prior_versions(
    batch_id: int, log: VersionedTable, snapshot: VersionedTable
) -> DataFrame | None:
    """Read the latest snapshot and the log since, compacting them when due. May include superseded versions."""
    snapshot_batch_id = max((number for number, _ in snapshot.versions()), default=0)
    source_dfs = [
        snapshot.latest() if snapshot_batch_id else None,
        log.appended(range(snapshot_batch_id, batch_id)),
    ]
    if not (existing_dfs := [df for df in source_dfs if df is not None]):
        return None
    if batch_id - snapshot_batch_id < BATCHES_PER_COMPACTION:
        return union_all(existing_dfs)
    return snapshot.write(
        get_latest_versions(union_all(existing_dfs)).orderBy(ROW_ID), version=batch_id
    )


def _detect_version_changes(
    incoming_df: DataFrame, prior_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming versions to upsert (new or newer), and the current versions they supersede.

    Unless the batch is too large to broadcast its ids, only prior versions with a matching id are shuffled.
    """
    staged = stage(incoming_df)
    pruned_df = prior_df.filter(build_id_range_filter(staged.frame, ROW_ID))
    matched_df = pruned_df.join(staged.only(ROW_ID).for_join(), ROW_ID, "left_semi")
    current_df = get_latest_versions(matched_df).select(
        ROW_ID, F.struct(*incoming_df.columns).alias("standing")
    )
    is_newer = F.struct(*VERSION_ORDER) > F.struct(
        *(f"standing.{name}" for name in VERSION_ORDER)
    )
    changes_df = checkpoint(
        staged.frame.join(current_df, ROW_ID, "left").filter(
            F.isnull("standing") | is_newer
        )
    )
    return changes_df.drop("standing"), changes_df.filter(
        F.isnotnull("standing")
    ).select("standing.*")
