"""Joins between fact rows and a keyed table that handle large tables and key skew."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import quoted
from panelcast.operators.staging import StagedFrame, stage
from panelcast.session import get_hot_key_threshold

# A key outside the 100,000 most frequent accounts for less than 1/100,000 of the rows. It is shuffled
# without salting, which gives the same result.
MAX_HOT_KEYS = 100_000
MAX_KEY_SPLITS = 10_000
MAX_ID_RANGES = 64
_ID_RANGE_BUCKETS = 2**14

_KEY_HASH = "_key_hash"
_PIECES = "_pieces"
_SALT = "_salt"


def join_staged(
    df: DataFrame, table: StagedFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a staged table on null-safe keys. ``how`` must not preserve unmatched rows of ``table``.

    If the table's measured size is small enough, it is broadcast and ``df`` is not shuffled. Otherwise, hot
    keys are salted across several tasks, and the table's rows for those keys are replicated once per
    salt value. If ``keys`` is empty, the table must have at most one row.
    """
    if not keys:
        return df.withColumns(
            {name: table.frame.select(name).scalar() for name in table.frame.columns}
        )
    hot_keys = None if table.fits_broadcast else find_hot_keys(df, keys)
    if hot_keys is None:
        return _null_safe_join(df, table.for_join(), keys, how)

    def add_salt(join_side: DataFrame, salt_expr: str) -> DataFrame:
        joined = join_side.join(
            hot_keys, _hash_keys(df, keys) == F.col(_KEY_HASH), "left"
        )
        return joined.selectExpr(
            *map(quoted, join_side.columns), f"{salt_expr} AS {_SALT}"
        )

    salted = add_salt(df, f"spark_partition_id() % coalesce({_PIECES}, 1)")
    replicated = add_salt(
        table.frame, f"explode(sequence(0, coalesce({_PIECES}, 1) - 1))"
    )
    return _null_safe_join(salted, replicated.hint("merge"), [*keys, _SALT], how).drop(
        _SALT
    )


def build_id_range_filter(ids: DataFrame, key: str) -> Column:
    """Build a range predicate that covers all the integer IDs and enables data skipping on a sorted Parquet table.

    The ID range is split into a bounded number of buckets, and the widest gaps between non-empty buckets are excluded.
    """
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.shiftright(key, ((max_id - min_id) // _ID_RANGE_BUCKETS).bit_length())
    _, starts, ends = zip(
        *sorted(
            ids.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        )
    )
    splits = sorted(
        sorted(range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i])[
            : MAX_ID_RANGES - 1
        ]
    )
    ranges = (
        f"{quoted(key)} BETWEEN {starts[a]}L AND {ends[b - 1]}L"
        for a, b in pairwise([0, *splits, len(starts)])
    )
    return F.expr(" OR ".join(ranges))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hashes of keys above the hot key threshold with a broadcast hint, or None if there are none.

    The hashes only affect how work is partitioned, so a hash collision with a hot key is harmless.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    counts = df.groupBy(_hash_keys(df, keys).alias(_KEY_HASH)).count()
    frequent = (
        counts.filter(f"count > {threshold}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = stage(
        frequent.selectExpr(
            _KEY_HASH,
            f"int(least(ceil(count / {threshold}), {MAX_KEY_SPLITS})) AS {_PIECES}",
        )
    )
    return F.broadcast(hot_keys.frame) if hot_keys.rows else None


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys. The latter is None if no key is hot."""
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df, None
    is_hot = _hash_keys(df, keys) == F.col(_KEY_HASH)
    return df.join(hot_keys, is_hot, "left_anti"), df.join(
        hot_keys, is_hot, "left_semi"
    )


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in ``df``, since equal numbers of different types hash differently."""
    dtypes = dict(df.dtypes)
    return F.xxhash64(
        *(F.expr(f"try_cast({quoted(key)} AS {dtypes[key]})") for key in keys)
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items())
    )
    renamed = right.toDF(*(key_aliases.get(name, name) for name in right.columns))
    return left.join(renamed, join_condition, how).drop(*key_aliases.values())
