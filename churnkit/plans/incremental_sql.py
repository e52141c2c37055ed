"""DuckDB reference SQL for the incremental, merge and streaming queries.

Each states the table the job must hold after the whole input was processed.
"""

from __future__ import annotations

from churnkit.plans.cohort_sql import CHURNED_FEATURES_SQL
from churnkit.plans.report_sql import FCT_ACTIVITY_SQL
from churnkit.plans.sql_parts import daily_usage_ctes, latest_account_cte, month, parse_date
from churnkit.plans.text_sql import NOTE_SENTIMENT_SQL

_ONCE = "SELECT * FROM cancel_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1"

MERGE_CHURN_EVENTS_SQL = f"""
SELECT request_id, CAST(account_id AS VARCHAR) AS account_id, {parse_date('churn_date')} AS request_date,
       {month(parse_date('churn_date'))} AS request_month,
       coalesce(churn_primary_reason, churn_secondary_reason) AS reason, churn_notes AS notes, loaded_at
FROM ({_ONCE})"""

MERGE_ACCOUNT_DIMENSION_SQL = f"""WITH {latest_account_cte().strip()}
SELECT account_id, segment, market, onboarding_type, created_date, src_order FROM latest"""

STREAM_DAILY_USAGE_SQL = f"WITH {daily_usage_ctes()} SELECT * FROM daily"

STREAM_REQUEST_COUNTS_SQL = f"""
SELECT {month(parse_date('churn_date'))} AS month, count(DISTINCT request_id) AS requests,
       count(DISTINCT account_id) AS accounts
FROM cancel_requests WHERE {parse_date('churn_date')} IS NOT NULL GROUP BY 1 ORDER BY 1"""

STREAM_NOTE_SENTIMENT_SQL = NOTE_SENTIMENT_SQL.replace(
    "SELECT request_id, sentiment, sentiment_label FROM scored",
    "SELECT request_id, account_id, weighted_text, sentiment, sentiment_label FROM scored "
    "QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rid) = 1",
)

STREAM_RISK_REFRESH_SQL = CHURNED_FEATURES_SQL.replace(
    "SELECT account_id, churn_dt, last_active_dt,",
    "SELECT request_id, account_id, churn_dt, last_active_dt,",
).replace("churned AS (\n  SELECT account_id,", "churned AS (\n  SELECT request_id, account_id,")
STREAM_RISK_REFRESH_SQL = (
    f"SELECT * FROM ({STREAM_RISK_REFRESH_SQL}) QUALIFY row_number() OVER (PARTITION BY request_id) = 1"
)

INCREMENTAL_SQL = {
    "incremental_fct_activity": FCT_ACTIVITY_SQL,
    "merge_churn_events": MERGE_CHURN_EVENTS_SQL,
    "merge_account_dimension": MERGE_ACCOUNT_DIMENSION_SQL,
    "stream_daily_usage": STREAM_DAILY_USAGE_SQL,
    "stream_request_counts": STREAM_REQUEST_COUNTS_SQL,
    "stream_note_sentiment": STREAM_NOTE_SENTIMENT_SQL,
    "stream_risk_refresh": STREAM_RISK_REFRESH_SQL,
}
