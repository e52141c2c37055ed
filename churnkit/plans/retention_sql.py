"""DuckDB reference SQL for :mod:`churnkit.plans.retention` and the training panel job."""

from __future__ import annotations

from churnkit.plans.sql_parts import daily_usage_ctes, latest_account_cte, month, parse_date, usage_breadth, usage_total

_REQUESTS = f"req AS (SELECT DISTINCT request_id, account_id, {parse_date('churn_date')} AS churn_dt, loaded_at FROM cancel_requests)"
_LATEST_DAY = f"last_day AS (SELECT max({parse_date('date')}) AS m FROM product_activity)"

REQUEST_ACTIVITY_JOIN_SQL = f"""WITH facts AS (
  SELECT account_id, {parse_date('date')} AS dt, {usage_total()} AS events_all, {usage_breadth()} AS categories_used FROM product_activity
)
SELECT r.request_id, r.account_id, {parse_date('r.churn_date')} AS churn_dt, f.dt, f.events_all, f.categories_used
FROM cancel_requests r LEFT JOIN facts f ON f.account_id = r.account_id AND f.dt IS NOT NULL"""

USAGE_KNOWN_AT_REQUEST_SQL = f"""WITH {_REQUESTS},
facts AS (SELECT account_id, {parse_date('date')} AS dt, {usage_total()} AS events, loaded_at FROM product_activity),
sums AS (
  SELECT r.request_id, r.account_id, r.churn_dt,
    CAST(coalesce(sum(f.events) FILTER (WHERE f.loaded_at <= r.loaded_at), 0) AS BIGINT) AS events_30d_then,
    CAST(coalesce(sum(f.events), 0) AS BIGINT) AS events_30d_now,
    count(DISTINCT f.dt) FILTER (WHERE f.loaded_at <= r.loaded_at) AS active_days_30d_then,
    count(DISTINCT f.dt) AS active_days_30d_now
  FROM req r LEFT JOIN facts f ON f.account_id = r.account_id AND f.dt BETWEEN r.churn_dt - 30 AND r.churn_dt - 1
  GROUP BY 1, 2, 3
)
SELECT *, events_30d_then <> events_30d_now OR active_days_30d_then <> active_days_30d_now AS restated FROM sums"""

SILENCE_OUTCOMES_SQL = f"""WITH {_REQUESTS}, {_LATEST_DAY},
days AS (
  SELECT DISTINCT account_id, {parse_date('date')} AS dt FROM product_activity WHERE account_id IS NOT NULL AND {parse_date('date')} IS NOT NULL
),
ends AS (
  SELECT d.dt, (SELECT min(r.churn_dt) FROM req r WHERE r.account_id = d.account_id AND r.churn_dt > d.dt) AS asked,
    lead(d.dt) OVER (PARTITION BY d.account_id ORDER BY d.dt) AS again, m + 1 AS over
  FROM days d, last_day
),
silences AS (
  SELECT least(asked, again, over) - dt AS days,
    CASE least(asked, again, over) WHEN asked THEN 'requested' WHEN again THEN 'returned' ELSE 'still_open' END AS outcome
  FROM ends
)
SELECT CAST(days // 7 AS INTEGER) AS weeks_silent, count(*) AS silences, count(*) FILTER (WHERE outcome = 'requested') AS requested,
  count(*) FILTER (WHERE outcome = 'returned') AS returned, count(*) FILTER (WHERE outcome = 'still_open') AS still_open
FROM silences WHERE days >= 14 GROUP BY 1"""

_SURVIVAL = f"""WITH {_REQUESTS}, {_LATEST_DAY}, {latest_account_cte().strip()},
asked AS (SELECT account_id, min(churn_dt) AS first_dt, bool_or(churn_dt IS NULL) AS undated FROM req GROUP BY 1),
followed AS (
  SELECT l.segment, coalesce(a.first_dt <= m, false) AS leaves,
    (CASE WHEN a.first_dt <= m THEN a.first_dt ELSE m END) - l.created_date AS tenure_days
  FROM latest l CROSS JOIN last_day LEFT JOIN asked a ON a.account_id = l.account_id
  WHERE l.created_date <= m AND NOT coalesce(a.undated, false) AND NOT coalesce(a.first_dt < l.created_date, false)
),
points AS (SELECT segment, tenure_days, count(*) AS churned FROM followed WHERE leaves GROUP BY 1, 2),
risks AS (
  SELECT p.segment, CAST(p.tenure_days AS INTEGER) AS tenure_days,
    (SELECT count(*) FROM followed f WHERE f.segment IS NOT DISTINCT FROM p.segment AND f.tenure_days >= p.tenure_days) AS at_risk, p.churned
  FROM points p
),
survival AS (SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY segment ORDER BY tenure_days) AS survival FROM risks)"""
SURVIVAL_BY_SEGMENT_SQL = f"{_SURVIVAL} SELECT * FROM survival"


def _survival_at(day: str) -> str:
    return f"coalesce((SELECT min(s.survival) FROM survival s WHERE s.segment IS NOT DISTINCT FROM f.segment AND s.tenure_days <= {day}), 1)"


CANCELLATION_OUTLOOK_SQL = f"""{_SURVIVAL},
ages AS (SELECT segment, tenure_days, count(*) AS n FROM followed WHERE NOT leaves GROUP BY 1, 2)
SELECT segment, CAST(sum(n) AS BIGINT) AS current_accounts,
  {', '.join(f"sum(n * (1 - {_survival_at(f'f.tenure_days + {d}')} / {_survival_at('f.tenure_days')})) AS expected_{d}d" for d in (30, 90, 180))}
FROM ages f GROUP BY 1"""

RELATED_REQUESTS_BEFORE_CHURN_SQL = f"""WITH {_REQUESTS}, {latest_account_cte().strip()},
asked AS (
  SELECT r.request_id, r.account_id, r.churn_dt, l.parent_account_id
  FROM req r LEFT JOIN latest l ON l.account_id = r.account_id WHERE r.account_id IS NOT NULL AND r.churn_dt IS NOT NULL
),
pairs AS (
  SELECT a.request_id, o.account_id AS relative FROM asked a JOIN latest o
  ON o.account_id <> a.account_id AND (o.account_id = a.parent_account_id OR o.parent_account_id = a.parent_account_id)
)
SELECT a.request_id, a.account_id, a.churn_dt, a.parent_account_id, count(DISTINCT p.relative) AS relatives,
  count(DISTINCT r.account_id) FILTER (WHERE r.churn_dt >= a.churn_dt - 30) AS requested_30d, count(DISTINCT r.account_id) AS requested_before
FROM asked a LEFT JOIN pairs p ON p.request_id = a.request_id LEFT JOIN req r ON r.account_id = p.relative AND r.churn_dt < a.churn_dt
GROUP BY 1, 2, 3, 4"""


def _lookback(days: int) -> str:
    inside = f"FILTER (WHERE d.date >= s.snapshot - {days})"
    return (
        f"CAST(coalesce(sum(d.events_all) {inside}, 0) AS BIGINT) AS events_{days}d, count(d.date) {inside} AS active_days_{days}d, "
        f"coalesce(max(d.categories_used) {inside}, 0) AS breadth_max_{days}d"
    )


CHURN_TRAINING_PANEL_JOB_SQL = f"""WITH {_REQUESTS}, {daily_usage_ctes().strip()},
snapshots AS (SELECT CAST(unnest(generate_series(DATE '2023-04-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS snapshot)
SELECT s.snapshot, d.account_id,
  CAST(EXISTS (SELECT 1 FROM req r WHERE r.account_id = d.account_id AND r.churn_dt BETWEEN s.snapshot AND s.snapshot + 29) AS INTEGER) AS churned,
  max(d.date) AS last_active_dt, {_lookback(7)}, {_lookback(30)}, {_lookback(60)},
  CAST(s.snapshot - max(d.date) AS INTEGER) AS days_since_last_use
FROM snapshots s JOIN daily d ON d.date < s.snapshot
WHERE NOT EXISTS (SELECT 1 FROM req r WHERE r.account_id = d.account_id AND (r.churn_dt IS NULL OR r.churn_dt < s.snapshot))
GROUP BY 1, 2"""

MONTHLY_ACCOUNT_MOVEMENTS_SQL = f"""WITH days AS (
  SELECT DISTINCT account_id, {parse_date('date')} AS dt FROM product_activity WHERE account_id IS NOT NULL AND {parse_date('date')} IS NOT NULL
),
act AS (SELECT DISTINCT account_id, {month('dt')} AS month FROM days),
months AS (
  SELECT CAST(unnest(generate_series(CAST({month('min(dt)')} AS TIMESTAMP), CAST(max(dt) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month, max(dt) AS latest FROM days
),
first_seen AS (SELECT account_id, min(month) AS first_month FROM act GROUP BY 1),
req AS (SELECT account_id, min({parse_date('churn_date')}) AS asked FROM cancel_requests GROUP BY 1),
came AS (
  SELECT a.month, count(*) AS active, count(*) FILTER (a.month = f.first_month) AS new, count(p.month) AS continued
  FROM act a JOIN first_seen f USING (account_id) LEFT JOIN act p ON p.account_id = a.account_id AND p.month = a.month - INTERVAL 1 MONTH
  GROUP BY 1
),
went AS (
  SELECT CAST(p.month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS lost, count(*) FILTER (r.asked < p.month + INTERVAL 2 MONTH) AS lost_requested
  FROM act p LEFT JOIN act a ON a.account_id = p.account_id AND a.month = p.month + INTERVAL 1 MONTH LEFT JOIN req r ON r.account_id = p.account_id
  WHERE a.month IS NULL GROUP BY 1
)
SELECT m.month, coalesce(active, 0) AS active, coalesce(new, 0) AS new, coalesce(continued, 0) AS continued,
  coalesce(active - new - continued, 0) AS returned, coalesce(lost, 0) AS lost, coalesce(lost_requested, 0) AS lost_requested
FROM months m LEFT JOIN came USING (month) LEFT JOIN went USING (month) WHERE last_day(m.month) <= m.latest"""

RETENTION_SQL = {
    "request_activity_join": REQUEST_ACTIVITY_JOIN_SQL,
    "usage_known_at_request": USAGE_KNOWN_AT_REQUEST_SQL,
    "silence_outcomes": SILENCE_OUTCOMES_SQL,
    "survival_by_segment": SURVIVAL_BY_SEGMENT_SQL,
    "cancellation_outlook": CANCELLATION_OUTLOOK_SQL,
    "related_requests_before_churn": RELATED_REQUESTS_BEFORE_CHURN_SQL,
    "churn_training_panel_job": CHURN_TRAINING_PANEL_JOB_SQL,
    "monthly_account_movements": MONTHLY_ACCOUNT_MOVEMENTS_SQL,
}
