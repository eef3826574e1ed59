"""DuckDB reference SQL for the ``splitting`` jobs. Queries run against views named after the input tables."""

from panelcast.plans.contracts_sql import MODELLED_CONTRACTS_SQL


def _split(order_by: str) -> str:
    return f"""
    WITH dated AS (
        SELECT *, month >= max(month) OVER () - INTERVAL 3 MONTH AS is_late
        FROM ({MODELLED_CONTRACTS_SQL})
        WHERE month IS NOT NULL
    ),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY is_late ORDER BY {order_by}) - 1 AS place,
               count(*) OVER (PARTITION BY is_late) AS n
        FROM dated
    )
    SELECT row_id, month,
           CASE WHEN is_late THEN 'oot' WHEN place < n - ceil(n / 5) THEN 'train' ELSE 'test' END AS split,
           CASE WHEN NOT is_late THEN place END AS row_position
    FROM numbered
    """


DATASET_SPLIT_SQL = _split("emitente_categoria NULLS LAST, month, row_id")

TIME_ORDERED_SPLIT_SQL = f"""
SELECT row_id, month, split, row_position,
       CASE WHEN row_position >= t - 3 * m AND row_position < t
            THEN ((row_position - (t - 3 * m)) // m)::INT END AS validation_fold
FROM (SELECT *, count(*) FILTER (split = 'train') OVER () AS t, t // 4 AS m FROM ({_split("month, row_id")}))
"""

EXPANDING_FOLDS_SQL = f"""
WITH train AS (SELECT *, count(*) OVER () AS n FROM ({DATASET_SPLIT_SQL}) WHERE split = 'train')
SELECT fold, row_id, row_position,
       CASE WHEN row_position < n - (3 - fold) * (n // 4) THEN 'train' ELSE 'validation' END AS fold_role
FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM train)
WHERE row_position < n - (2 - fold) * (n // 4)
"""

TARGET_MEAN_BY_SPLIT_SQL = f"""
WITH labelled AS (SELECT split, amount FROM ({DATASET_SPLIT_SQL}) JOIN ({MODELLED_CONTRACTS_SQL}) USING (row_id))
SELECT split, count(*) AS contracts, count(amount) AS amounts, avg(amount) AS mean_amount
FROM (SELECT * FROM labelled UNION ALL SELECT 'development', amount FROM labelled WHERE split != 'oot')
GROUP BY split
"""
