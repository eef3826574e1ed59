"""Jobs that handle late-arriving corrections: restated model errors and point-in-time features for proposals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import (
    ACTUAL,
    AMOUNT,
    CATEGORY,
    MODEL,
    MONTH,
    ORIGIN,
    PERIOD,
    PREDICTION,
    PROPOSAL_ID,
    ROW_ID,
    SCORE_ID,
    SENT_AT,
    VALUE,
)
from panelcast.functions.errors import WMAPE_EPSILON
from panelcast.functions.sql import double, alias_expressions
from panelcast.operators import feed
from panelcast.operators.joins import join_staged
from panelcast.operators.replay import with_point_in_time_features
from panelcast.operators.staging import checkpoint, stage
from panelcast.session import new_run_dir
from panelcast.settings import DEFAULT_SETTINGS, ForecastSettings
from panelcast.sources.store import VersionedTable, publish_reports
from panelcast.sources.tables import (
    for_modelling,
    read_feed,
    read_proposals,
    read_score_log,
    read_stored_contracts,
)

_CONTRACT_COLUMNS = (ROW_ID, PERIOD, CATEGORY, VALUE)


def restate_model_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each model's logged monthly error and bias with the same metrics on the corrected contracts.

    A correction can move a prediction to another month. The restated log is written to ``output_dir`` as
    ``scored_contracts.parquet``, so that directory can be the ``data_dir`` of any audit job. Logged predictions
    with no matching contract are written to ``unmatched_scores``.
    """
    contracts, messages = _read_contracts_and_messages(spark, data_dir)
    corrected = for_modelling(feed.upsert(contracts, messages)).drop(ORIGIN)
    corrected = stage(
        corrected.select(
            ROW_ID, F.struct(PERIOD, MONTH, CATEGORY, AMOUNT).alias("contract")
        )
    )
    scores = checkpoint(
        join_staged(read_score_log(spark, data_dir), corrected, [ROW_ID])
    )

    log_columns = [SCORE_ID, "scored_at", MODEL, ROW_ID]
    value_exprs = [
        f"contract.{AMOUNT} AS valor_real",
        f"{PREDICTION} AS valor_previsto",
    ]
    matched = scores.filter("contract IS NOT NULL")
    tables = {
        "scored_contracts.parquet": matched.selectExpr(
            *log_columns, f"contract.{PERIOD}", f"contract.{CATEGORY}", *value_exprs
        ),
        "unmatched_scores": scores.filter("contract IS NULL").select(log_columns),
        "restated_months": _compare_logged_and_restated(
            scores.dropna(subset=PREDICTION)
        ),
    }
    return publish_reports(
        spark, tables, output_dir or new_run_dir(spark, "restatement")
    )["restated_months"]


def point_in_time_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each proposal with its category's features as of the time it was sent.

    This keeps later corrections from leaking into backtests. The result is also written to ``replayed_features``.
    """
    proposals = (
        read_proposals(spark, data_dir)
        .select(PROPOSAL_ID, SENT_AT, CATEGORY, MONTH)
        .distinct()
    )
    contracts, versions = map(
        for_modelling, _read_contracts_and_messages(spark, data_dir)
    )
    replayed = with_point_in_time_features(
        proposals, contracts, versions, settings.features
    )
    return VersionedTable(
        spark, f"{output_dir or new_run_dir(spark, 'replay')}/replayed_features"
    ).write(replayed)


def _read_contracts_and_messages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    messages = read_feed(spark, data_dir).select(
        *feed.VERSION_ORDER, *_CONTRACT_COLUMNS
    )
    return read_stored_contracts(spark, data_dir).select(
        *_CONTRACT_COLUMNS
    ), feed.filter_valid_messages(messages)


def _compare_logged_and_restated(scores: DataFrame) -> DataFrame:
    """Compute error metrics per model and month against both the logged and the restated actuals."""
    is_changed = (
        f"NOT ({MONTH} <=> contract.{MONTH} AND {ACTUAL} <=> contract.{AMOUNT})"
    )
    logged_fields = f"'logged', {MONTH}, {ACTUAL}"
    restated_fields = f"'restated', contract.{MONTH}, contract.{AMOUNT}"
    unpivot_expr = f"stack(2, {logged_fields}, false, {restated_fields}, {is_changed}) AS (view, {MONTH}, {ACTUAL}, is_changed)"
    metrics = {}
    for view in ("logged", "restated"):
        actual = f"IF(view = '{view}', {ACTUAL}, NULL)"
        metrics |= {
            f"{view}_rows": f"count({actual})",
            f"{view}_total": f"sum({actual})",
            f"{view}_wmape": f"sum(abs({actual} - {PREDICTION})) / (sum(abs({actual})) + {double(WMAPE_EPSILON)})",
            f"{view}_bias": f"avg({PREDICTION} - {actual})",
        }
    unpivoted = scores.selectExpr(MODEL, PREDICTION, unpivot_expr).dropna(
        subset=[MONTH, ACTUAL]
    )
    return unpivoted.groupBy(MODEL, MONTH).agg(
        *alias_expressions(**metrics, changed_rows="count_if(is_changed)")
    )
