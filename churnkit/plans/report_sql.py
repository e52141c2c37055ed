"""DuckDB reference SQL for the report-path queries in :mod:`churnkit.plans.report`."""

from __future__ import annotations

from churnkit.plans.sql_parts import month, parse_date, usage_breadth, usage_total

_EVENTS = f"""
events AS (
  SELECT CAST(account_id AS VARCHAR) AS account_id,
         {parse_date('churn_date')} AS request_date,
         coalesce(churn_primary_reason, churn_secondary_reason) AS reason,
         churn_notes AS notes
  FROM cancel_requests
)"""

_FACTS = f"""
facts AS (
  SELECT * FROM (
    SELECT CAST(account_id AS VARCHAR) AS account_id, {parse_date('date')} AS dt,
           {usage_total()} AS events_all, {usage_breadth()} AS categories_used
    FROM product_activity
  ) WHERE dt IS NOT NULL
)"""

_DIM = f"""
dim AS (
  SELECT CAST(account_id AS VARCHAR) AS account_id, CAST(facility_id AS VARCHAR) AS facility_id,
         CAST(org_id AS VARCHAR) AS org_id, CAST(parent_account_id AS VARCHAR) AS parent_account_id,
         {parse_date('created_date')} AS created_date,
         customer_segment AS segment, channel_category AS market, csm_status AS onboarding_type
  FROM account_dims
)"""


DIM_ACCOUNTS_SQL = f"WITH {_DIM} SELECT * FROM dim"

CHURN_EVENTS_SQL = f"""WITH {_EVENTS}
SELECT account_id, request_date, {month('request_date')} AS request_month, reason, notes FROM events"""

FCT_ACTIVITY_SQL = f"WITH {_FACTS} SELECT * FROM facts"

REPORT_SQL = {
    "dim_accounts": DIM_ACCOUNTS_SQL,
    "churn_events": CHURN_EVENTS_SQL,
    "fct_activity": FCT_ACTIVITY_SQL,
}
