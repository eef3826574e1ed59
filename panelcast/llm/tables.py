"""Column names and helpers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"
LANG = "lang"
SOURCE = "source"
N_CHARS = "n_chars"
ITEM_ID = "item_id"
VEC_ID, EMBEDDING = "vec_id", "embedding"
CONV_ID, TURN, ROLE = "conv_id", "turn", "role"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ensure_min_partitions(df: DataFrame, key: str = DOC_ID) -> DataFrame:
    """Repartition a scanned table by ``key`` only if it has fewer partitions than the cluster has cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, key)


def in_fold(fold: int, n_folds: int, key: str = DOC_ID) -> Column:
    """Test whether the CRC-32 of the key as a string, modulo ``n_folds``, equals ``fold``. Null keys match no fold."""
    return (F.crc32(F.col(key).cast("string")) % n_folds).eqNullSafe(fold)
