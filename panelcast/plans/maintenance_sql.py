"""DuckDB reference SQL for the ``maintenance`` jobs. Queries run against views named after the input tables."""

from panelcast.plans.contracts_sql import PARSED_FEED_SQL, STORED_CONTRACTS_SQL
from panelcast.plans.features_sql import category_panel_sql

VALIDATED_FEED_SQL = f"""
SELECT DISTINCT feed_id, row_id, periodo, parsed_period, soma_total_maximos AS amount,
       count(*) OVER (PARTITION BY feed_id) AS deliveries,
       CASE WHEN row_id IS NULL THEN 'no_row_id' WHEN parsed_period IS NULL THEN 'bad_period' ELSE 'ok' END AS status
FROM ({PARSED_FEED_SQL})
"""

STANDING_VERSIONS_SQL = f"""
SELECT * EXCLUDE (feed_id, sent_at, parsed_period) REPLACE (parsed_period AS periodo)
FROM ({PARSED_FEED_SQL})
WHERE row_id IS NOT NULL AND parsed_period IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, feed_id DESC) = 1
"""

MERGED_CONTRACTS_SQL = f"""
WITH standing AS ({STANDING_VERSIONS_SQL})
SELECT *, 'kept' AS origin FROM ({STORED_CONTRACTS_SQL}) ANTI JOIN standing USING (row_id)
UNION ALL
SELECT *, CASE WHEN row_id IN (SELECT row_id FROM credit_contracts) THEN 'updated' ELSE 'inserted' END FROM standing
"""

REFRESHED_FEATURE_PANEL_SQL = category_panel_sql(
    f"SELECT *, soma_total_maximos AS amount, date_trunc('month', periodo)::DATE AS month FROM ({MERGED_CONTRACTS_SQL})"
)
