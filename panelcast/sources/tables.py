"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet`` in a data directory.

Readers replace NaN and infinite values with null, so missing values have one representation downstream.
Contracts are read with the schema of their files, so extra columns become model inputs.
Message tables and logs have fixed schemas, which are the same for batch and streaming reads.
A versioned table resolves to its latest version, so one job's output directory can be the next job's data directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.columns import (
    ACTUAL,
    AMOUNT,
    BORROWER,
    CATEGORY,
    CODE_COLUMNS,
    CONTRACT_COUNT,
    MONTH,
    PERIOD,
    PREDICTION,
    ROW_ID,
    AUXILIARY_MEASURES,
    TEXT_COLUMNS,
    VALUE,
)
from panelcast.functions.dates import from_nanoseconds, month_start, parse_period
from panelcast.functions.numbers import finite, is_finite
from panelcast.functions.sql import quoted
from panelcast.sources.store import VersionedTable, exists

_DIMENSIONS_DDL = (
    "emitente_categoria string, finalidade string, produto string, "
    "cod_central bigint, cod_cooperativa bigint, cod_agencia bigint, documento_pessoa bigint"
)
_MEASURES_DDL = (
    "soma_total_maximos double, ticket_medio double, valor_juros double, "
    "valor_aliq_proagro double, contagem_contratos bigint"
)
SCHEMAS = {
    "credit_contracts": f"row_id bigint, periodo timestamp_ntz, {_DIMENSIONS_DDL}, {_MEASURES_DDL}",
    "contract_feed": (
        f"feed_id bigint, sent_at timestamp_ntz, row_id bigint, periodo string, {_DIMENSIONS_DDL}, {_MEASURES_DDL}"
    ),
    "credit_proposals": f"proposal_id bigint, sent_at timestamp_ntz, periodo timestamp_ntz, {_DIMENSIONS_DDL}",
    "scored_contracts": (
        "score_id bigint, scored_at timestamp_ntz, modelo string, row_id bigint, "
        "periodo timestamp_ntz, emitente_categoria string, valor_real double, valor_previsto double"
    ),
    "search_trials": (
        "trial_id bigint, search_id bigint, metric string, algorithm string, log_target boolean, "
        "params struct<tweedie_variance_power: double, n_estimators: int, learning_rate: double, num_leaves: int, "
        "subsample: double, colsample_bytree: double, alpha: double>, fold_scores array<double>"
    ),
}

# Output table of the feed merge. Used as a fallback when the data directory has no contracts table.
MERGED_CONTRACTS = "contracts"

# Maximum input size per micro-batch when processing a backlog.
MICRO_BATCH_BYTES = 64 * 2**30


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    columns = {quoted(name): dtype in ("double", "float") for name, dtype in df.dtypes}
    return df.selectExpr(
        *(
            f"{finite(name)} AS {name}" if is_float else name
            for name, is_float in columns.items()
        )
    )


def scan_parquet(
    spark: SparkSession,
    path: str,
    required_cols: Sequence[str] = (),
    optional_cols: Sequence[str] = (),
) -> DataFrame:
    """Read a Parquet table with its stored schema. Raise a ValueError listing any missing required columns.

    Required and optional columns are matched case-insensitively and renamed to the casing given here.
    """
    df = _read_with_stored_schema(spark, path)
    canonical_names = {name.lower(): name for name in (*required_cols, *optional_cols)}
    names = [canonical_names.get(name.lower(), name) for name in df.columns]
    if missing_cols := [name for name in required_cols if name not in names]:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing_cols)}")
    return nullify_non_finite(df if names == df.columns else df.toDF(*names))


def read_stored_contracts(
    spark: SparkSession,
    data_dir: str,
    required_cols: Sequence[str] = (CATEGORY, VALUE, *CODE_COLUMNS),
) -> DataFrame:
    """Read the consolidated contracts with all their stored columns.

    The period may be stored at any precision down to nanoseconds, or as a string. Unparseable strings become null.
    """
    known_cols = [
        *TEXT_COLUMNS,
        *CODE_COLUMNS,
        BORROWER,
        VALUE,
        *AUXILIARY_MEASURES,
        CONTRACT_COUNT,
    ]
    path = _resolve_table_path(spark, data_dir, "credit_contracts")
    merged_path = f"{data_dir}/{MERGED_CONTRACTS}"
    if not exists(spark, path) and exists(spark, merged_path):
        path = VersionedTable(spark, merged_path).latest_folder()
    contracts = scan_parquet(spark, path, [ROW_ID, PERIOD, *required_cols], known_cols)
    convert_period = {"string": parse_period, "bigint": from_nanoseconds}.get(
        dict(contracts.dtypes)[PERIOD]
    )
    return (
        contracts.withColumn(PERIOD, convert_period(PERIOD))
        if convert_period
        else contracts
    )


def for_modelling(contracts: DataFrame, target: str = VALUE) -> DataFrame:
    """Add ``month`` and rename the target to ``amount``. With a non-default target, drop the ``VALUE`` column."""
    if target != VALUE:
        contracts = contracts.drop(VALUE).withColumn(
            target, F.col(quoted(target)).cast("double")
        )
    return _with_month(contracts.withColumnRenamed(target, AMOUNT))


def read_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the consolidated contracts and apply ``for_modelling`` with the default target."""
    return for_modelling(read_stored_contracts(spark, data_dir))


def read_feed(spark: SparkSession, data_dir: str, stream: bool = False) -> DataFrame:
    """Read the feed of new and corrected contracts sent by the branches, leaving the period as a string."""
    return nullify_non_finite(_read_table(spark, data_dir, "contract_feed", stream))


def read_proposals(
    spark: SparkSession, data_dir: str, stream: bool = False, inputs: Sequence[str] = ()
) -> DataFrame:
    """Read the proposals (contracts not yet valued) and add ``month``. Redelivered proposals are not deduplicated.

    ``inputs`` lists the columns a model needs. They are read even if they are not in the fixed schema,
    and the read fails with an error listing any that are missing from the files.
    """
    schema = StructType.fromDDL(SCHEMAS["credit_proposals"])
    extra_cols = [name for name in inputs if name not in schema.names]
    # A stream may start before its first file arrives, so only inspect its files when extra columns are needed.
    if extra_cols or (inputs and not stream):
        stored_schema = scan_parquet(
            spark, _resolve_table_path(spark, data_dir, "credit_proposals"), inputs
        ).schema
        schema = StructType([*schema, *(stored_schema[name] for name in extra_cols)])
    return _with_month(_read_table(spark, data_dir, "credit_proposals", stream, schema))


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all logged predictions, with ``month``, ``actual`` and ``prediction`` columns."""
    return nullify_non_finite(_load_score_log(spark, data_dir, stream=False))


def read_scores(spark: SparkSession, data_dir: str, stream: bool = False) -> DataFrame:
    """Read the logged predictions that can be evaluated: rows where both actual and prediction are finite."""
    return _load_score_log(spark, data_dir, stream).where(
        f"{is_finite(ACTUAL)} AND {is_finite(PREDICTION)}"
    )


def read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hyperparameter search log, which has one row per candidate."""
    return _read_table(spark, data_dir, "search_trials", stream=False)


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values, such as model coefficients, without running a Spark job."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def _resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    path = f"{data_dir}/{table_name}.parquet"
    versions = VersionedTable(spark, path).versions()
    return versions[-1][1] if versions else path


def _read_with_stored_schema(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PARQUET_TYPE_ILLEGAL":
            raise
    # Spark has no nanosecond type. Scans are lazy, so this must stay set; it only affects otherwise unreadable files.
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return spark.read.parquet(path)


def _read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    stream: bool,
    schema: StructType | None = None,
) -> DataFrame:
    schema = schema or SCHEMAS[table_name]
    if not stream:
        return spark.read.schema(schema).parquet(
            _resolve_table_path(spark, data_dir, table_name)
        )
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MICRO_BATCH_BYTES
    )
    # The file stream source rejects a plain file path but accepts a glob that matches a file or a directory.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def _load_score_log(spark: SparkSession, data_dir: str, stream: bool) -> DataFrame:
    scores_df = _read_table(spark, data_dir, "scored_contracts", stream)
    return _with_month(
        scores_df.withColumnsRenamed(
            {"valor_real": ACTUAL, "valor_previsto": PREDICTION}
        )
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, month_start(PERIOD))
