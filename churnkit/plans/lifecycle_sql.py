"""DuckDB reference SQL for the account lifecycle queries in :mod:`churnkit.plans.lifecycle`."""

from __future__ import annotations

from churnkit.functions.usage import PRODUCTS
from churnkit.plans.sql_parts import blank_as_unknown, daily_usage_ctes, latest_account_cte, month, parse_date, usage_total


def _sums(cond: str) -> str:
    return ", ".join(f"CAST(coalesce(sum(d.{p}_usage) FILTER (WHERE {cond}), 0) AS BIGINT) AS {p}" for p in PRODUCTS)


PRODUCT_USAGE_BEFORE_CHURN_SQL = f"""WITH {daily_usage_ctes()},
req AS (
  SELECT row_number() OVER () AS rid, CAST(account_id AS VARCHAR) AS account_id, {parse_date('churn_date')} AS churn_dt
  FROM cancel_requests
),
churned AS (
  SELECT 1 AS churned, {_sums('d.date >= r.churn_dt - 30')}
  FROM req r LEFT JOIN daily d ON d.account_id = r.account_id AND d.date < r.churn_dt
  GROUP BY r.rid
),
gmax AS (SELECT max({parse_date('date')}) AS m FROM product_activity),
retained AS (
  SELECT 0 AS churned, {_sums('d.date >= g.m + 1 - 30')}
  FROM daily d CROSS JOIN gmax g
  WHERE d.account_id NOT IN (SELECT account_id FROM cancel_requests WHERE account_id IS NOT NULL)
  GROUP BY d.account_id
),
cohort AS (SELECT * FROM churned UNION ALL SELECT * FROM retained)
SELECT * FROM (
  {' UNION ALL '.join(
    f"SELECT '{p}' AS product, CAST(avg({p}) FILTER (WHERE churned = 1) AS DOUBLE) AS churned_mean, "
    f"CAST(avg({p}) FILTER (WHERE churned = 0) AS DOUBLE) AS retained_mean, "
    f"CAST(avg({p}) FILTER (WHERE churned = 1) - avg({p}) FILTER (WHERE churned = 0) AS DOUBLE) "
    f"AS delta_churned_minus_retained FROM cohort"
    for p in PRODUCTS
  )}
) ORDER BY delta_churned_minus_retained ASC NULLS LAST, product"""

_TIMELINE = f"""WITH {daily_usage_ctes()}, {latest_account_cte().strip()},
usage AS (
  SELECT account_id, min(date) AS first_active_dt, max(date) AS last_active_dt, count(*) AS active_days
  FROM daily GROUP BY 1
),
once AS (
  SELECT * FROM cancel_requests WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
asks AS (
  SELECT account_id, count(*) AS requests, min({parse_date('churn_date')}) AS first_request_date,
         max({parse_date('churn_date')}) AS last_request_date,
         count(*) FILTER (WHERE {parse_date('saved_date')} IS NOT NULL) AS saved,
         count(*) FILTER (WHERE {parse_date('winback_date')} IS NOT NULL) AS won_back
  FROM once GROUP BY 1
),
timeline AS (
  SELECT l.account_id, l.segment, l.created_date, u.first_active_dt, u.last_active_dt,
         coalesce(u.active_days, 0) AS active_days, coalesce(a.requests, 0) AS requests,
         a.first_request_date, a.last_request_date, coalesce(a.saved, 0) AS saved, coalesce(a.won_back, 0) AS won_back
  FROM latest l LEFT JOIN usage u USING (account_id) LEFT JOIN asks a USING (account_id)
)"""

ACCOUNT_LIFECYCLE_TIMELINE_SQL = f"{_TIMELINE} SELECT * FROM timeline"

COHORT_RETENTION_BY_START_MONTH_SQL = f"""{_TIMELINE}
SELECT {month('created_date')} AS start_month, count(*) AS accounts,
       avg(CASE WHEN last_active_dt - created_date >= 30 THEN 1.0 ELSE 0.0 END) AS retained_30d_share,
       avg(CASE WHEN last_active_dt - created_date >= 90 THEN 1.0 ELSE 0.0 END) AS retained_90d_share,
       avg(CASE WHEN last_active_dt - created_date >= 180 THEN 1.0 ELSE 0.0 END) AS retained_180d_share
FROM timeline WHERE created_date IS NOT NULL GROUP BY 1 ORDER BY 1"""

LOCATION_USAGE_CONCENTRATION_SQL = f"""WITH act AS (
  SELECT CAST(account_id AS VARCHAR) AS account_id, {parse_date('date')} AS dt, CAST(location_no AS INTEGER) AS location_no,
         {usage_total()} AS events
  FROM product_activity
),
per_location AS (
  SELECT account_id, location_no, count(*) AS rows, sum(events) AS events
  FROM act WHERE account_id IS NOT NULL AND dt IS NOT NULL GROUP BY 1, 2
),
busiest AS (
  SELECT account_id, location_no, events FROM per_location WHERE location_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY events DESC, location_no) = 1
),
totals AS (
  SELECT account_id, CAST(sum(rows) AS BIGINT) AS rows, count(location_no) AS locations,
         CAST(sum(events) AS BIGINT) AS events_all
  FROM per_location GROUP BY 1
)
SELECT t.account_id, t.rows, t.locations, t.events_all, b.location_no AS busiest_location_no,
       CAST(b.events AS BIGINT) AS busiest_location_events,
       CASE WHEN t.events_all > 0 THEN CAST(b.events AS DOUBLE) / t.events_all END AS busiest_location_share
FROM totals t LEFT JOIN busiest b USING (account_id)"""

CHURN_REASON_TRANSITIONS_SQL = f"""WITH once AS (
  SELECT CAST(account_id AS VARCHAR) AS account_id, request_id, {parse_date('churn_date')} AS dt,
         {blank_as_unknown('churn_primary_reason')} AS reason, {parse_date('saved_date')} IS NOT NULL AS saved
  FROM cancel_requests WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
pairs AS (
  SELECT reason AS from_reason, lead(reason) OVER w AS to_reason, saved, lead(dt) OVER w - dt AS gap
  FROM once WHERE dt IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY dt, request_id)
)
SELECT from_reason, to_reason, count(*) AS transitions, count(*) FILTER (WHERE saved) AS from_saved,
       avg(gap) AS avg_days_between
FROM pairs WHERE to_reason IS NOT NULL GROUP BY 1, 2
ORDER BY transitions DESC, from_reason, to_reason"""

LOCATION_DECLINE_BEFORE_CHURN_SQL = f"""WITH ld AS (
  SELECT DISTINCT CAST(account_id AS VARCHAR) AS account_id, CAST(location_no AS INTEGER) AS location_no,
         {parse_date('date')} AS dt
  FROM product_activity
),
req AS (
  SELECT request_id, CAST(account_id AS VARCHAR) AS account_id, {parse_date('churn_date')} AS churn_dt
  FROM cancel_requests WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
dated AS (SELECT * FROM req WHERE churn_dt IS NOT NULL),
per_location AS (
  SELECT r.request_id, l.location_no, bool_or(l.dt >= r.churn_dt - 30) AS recent, bool_or(l.dt < r.churn_dt - 30) AS prior
  FROM dated r JOIN ld l
    ON l.account_id = r.account_id AND l.location_no IS NOT NULL AND l.dt IS NOT NULL
   AND l.dt >= r.churn_dt - 60 AND l.dt < r.churn_dt
  GROUP BY 1, 2
)
SELECT r.request_id, r.account_id, r.churn_dt,
       count(p.location_no) FILTER (WHERE p.recent) AS locations_active_recent,
       count(p.location_no) FILTER (WHERE p.prior) AS locations_active_prior,
       count(p.location_no) FILTER (WHERE p.prior AND NOT p.recent) AS locations_gone_silent
FROM dated r LEFT JOIN per_location p USING (request_id)
GROUP BY 1, 2, 3"""

LIFECYCLE_SQL = {
    "product_usage_before_churn": PRODUCT_USAGE_BEFORE_CHURN_SQL,
    "account_lifecycle_timeline": ACCOUNT_LIFECYCLE_TIMELINE_SQL,
    "cohort_retention_by_start_month": COHORT_RETENTION_BY_START_MONTH_SQL,
    "location_usage_concentration": LOCATION_USAGE_CONCENTRATION_SQL,
    "churn_reason_transitions": CHURN_REASON_TRANSITIONS_SQL,
    "location_decline_before_churn": LOCATION_DECLINE_BEFORE_CHURN_SQL,
}
