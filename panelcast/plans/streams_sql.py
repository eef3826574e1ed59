"""DuckDB reference queries for the expected output of the ``streams`` jobs once all input is processed."""

from panelcast.plans.audits_sql import metrics_by_sql
from panelcast.plans.features_sql import CATEGORY_FEATURE_NAMES, category_panel_sql
from panelcast.plans.maintenance_sql import STANDING_VERSIONS_SQL

STANDING_TOTALS_SQL = f"""
SELECT emitente_categoria, date_trunc('month', periodo)::DATE AS month, count(*) AS contracts,
       coalesce(sum(soma_total_maximos), 0) AS total
FROM ({STANDING_VERSIONS_SQL})
WHERE emitente_categoria IS NOT NULL
GROUP BY ALL
"""

MONTHLY_ERRORS_SQL = f"SELECT * EXCLUDE (mse, bias_share) FROM ({metrics_by_sql('modelo, month')}) WHERE month IS NOT NULL"

PROPOSAL_FEATURES_SQL = f"""
SELECT proposal_id, emitente_categoria, month, total IS NOT NULL AS has_history, {", ".join(CATEGORY_FEATURE_NAMES)}
FROM (
    SELECT DISTINCT proposal_id, emitente_categoria, date_trunc('month', periodo)::DATE AS month FROM credit_proposals
)
LEFT JOIN ({category_panel_sql(months_ahead=1)}) USING (emitente_categoria, month)
"""
