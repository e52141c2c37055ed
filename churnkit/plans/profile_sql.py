"""DuckDB reference SQL for the profile, quality, hierarchy and source queries."""

from __future__ import annotations

from churnkit.functions.usage import PRODUCTS, USAGE_COLUMNS
from churnkit.plans.report_sql import DIM_ACCOUNTS_SQL
from churnkit.plans.sql_parts import daily_usage_ctes, latest_account_cte, month, parse_date, strip

_DAILY = f"WITH {daily_usage_ctes()}"

ACTIVITY_QUALITY_PROFILE_SQL = f"""
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_activity)) AS exact_repeat_rows,
       count(*) FILTER (WHERE account_id IS NULL) AS null_account_rows,
       count(*) FILTER (WHERE {parse_date('date')} IS NULL) AS bad_date_rows,
       count(*) FILTER (WHERE account_id IS NOT NULL
                        AND account_id NOT IN (SELECT account_id FROM account_dims WHERE account_id IS NOT NULL))
         AS unknown_account_rows,
       (SELECT count(*) FROM (
          SELECT account_id, {parse_date('date')} AS d FROM product_activity
          WHERE account_id IS NOT NULL AND {parse_date('date')} IS NOT NULL
          GROUP BY 1, 2 HAVING count(*) > 1)) AS multi_row_account_days,
       CAST(coalesce(sum({' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in USAGE_COLUMNS)}), 0) AS BIGINT)
         AS null_usage_cells,
       CAST(coalesce(sum({' + '.join(f'CAST(coalesce({c} < 0, false) AS INTEGER)' for c in USAGE_COLUMNS)}), 0)
         AS BIGINT) AS negative_usage_cells
FROM product_activity"""

LATE_ACTIVITY_ARRIVALS_SQL = f"""
SELECT {month('dt')} AS month, count(*) AS rows, count(*) FILTER (WHERE lag_days >= 3) AS late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (
  SELECT {parse_date('date')} AS dt,
         CAST(CAST(timezone('UTC', loaded_at) AS DATE) - {parse_date('date')} AS INTEGER) AS lag_days
  FROM product_activity
) WHERE dt IS NOT NULL GROUP BY 1 ORDER BY 1"""

TOP_ACCOUNTS_BY_ROWS_SQL = """
SELECT account_id, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM product_activity) AS share,
       count(DISTINCT location_no) AS locations
FROM product_activity WHERE account_id IS NOT NULL
GROUP BY 1 ORDER BY rows DESC, account_id LIMIT 20"""

_POS = strip("pos_access")
ACCESS_FLAGS_LENIENT_SQL = f"""
SELECT account_id, dt AS date, CAST(sum(pa) AS BIGINT) AS pos_access, CAST(sum(da) AS BIGINT) AS d2c_access
FROM (
  SELECT account_id, {parse_date('date')} AS dt,
         coalesce(CASE WHEN regexp_full_match({_POS}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)')
                       THEN CAST(trunc(CAST({_POS} AS DOUBLE)) AS BIGINT) END, 0) AS pa,
         coalesce(d2c_access, 0) AS da
  FROM product_activity
) WHERE account_id IS NOT NULL AND dt IS NOT NULL GROUP BY 1, 2"""

WEEKLY_PRODUCT_ADOPTION_SQL = (
    f"{_DAILY} SELECT * FROM ("
    + " UNION ALL ".join(
        f"""SELECT CAST(date_trunc('week', date) AS DATE) AS week, '{p}' AS product,
  count(DISTINCT account_id) FILTER (WHERE {p}_usage > 0) AS accounts, CAST(sum({p}_usage) AS BIGINT) AS events
FROM daily GROUP BY 1"""
        for p in PRODUCTS
    )
    + ") WHERE accounts > 0 ORDER BY week, product"
)

DAILY_ACTIVE_ACCOUNTS_SQL = f"""{_DAILY}
SELECT date, count(DISTINCT account_id) AS active_accounts,
       count(DISTINCT account_id) FILTER (WHERE events_all > 0) AS using_accounts,
       CAST(sum(events_all) AS BIGINT) AS events
FROM daily GROUP BY 1 ORDER BY 1"""

ACCOUNT_USAGE_SUMMARY_SQL = f"""{_DAILY}
SELECT account_id, min(date) AS first_active_dt, max(date) AS last_active_dt, count(*) AS active_days,
       CAST(sum(events_all) AS BIGINT) AS events_total, max(categories_used) AS breadth_max,
       CAST({' + '.join(f'max(CAST({c} > 0 AS INTEGER))' for c in USAGE_COLUMNS)} AS INTEGER) AS products_ever
FROM daily GROUP BY 1"""

BREADTH_DISTRIBUTION_SQL = f"""{_DAILY}
SELECT categories_used, count(*) AS account_days, count(DISTINCT account_id) AS accounts,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM daily) AS share
FROM daily GROUP BY 1 ORDER BY 1"""

ACCOUNTS_NEVER_ACTIVE_SQL = f"""{_DAILY}, {latest_account_cte().strip()}
SELECT l.account_id, l.segment, l.market, l.onboarding_type, l.created_date,
       l.account_id IN (SELECT account_id FROM cancel_requests WHERE account_id IS NOT NULL) AS has_request
FROM latest l WHERE l.account_id NOT IN (SELECT account_id FROM daily)"""

ACTIVITY_AFTER_REQUEST_SQL = f"""{_DAILY},
anchors AS (
  SELECT DISTINCT account_id, {parse_date('churn_date')} AS churn_dt FROM cancel_requests
  WHERE account_id IS NOT NULL AND {parse_date('churn_date')} IS NOT NULL
)
SELECT a.account_id, a.churn_dt, count(*) AS post_active_days, CAST(sum(d.events_all) AS BIGINT) AS post_events,
       min(d.date) AS first_post_dt, max(d.date) AS last_post_dt
FROM anchors a JOIN daily d ON d.account_id = a.account_id AND d.date >= a.churn_dt
GROUP BY 1, 2"""

REPEAT_REQUESTERS_SQL = f"""
SELECT account_id, count(DISTINCT request_id) AS n_requests,
       min({parse_date('churn_date')}) AS first_request_date, max({parse_date('churn_date')}) AS last_request_date
FROM cancel_requests WHERE account_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT request_id) >= 2"""

SAVE_WINBACK_SUMMARY_SQL = f"""
WITH once AS (
  SELECT * FROM cancel_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
SELECT {month(parse_date('churn_date'))} AS month, count(*) AS requests,
       count(*) FILTER (WHERE {parse_date('saved_date')} IS NOT NULL) AS saved,
       count(*) FILTER (WHERE {parse_date('winback_date')} IS NOT NULL) AS won_back,
       CAST(count(*) FILTER (WHERE {parse_date('saved_date')} IS NOT NULL) AS DOUBLE) / count(*) AS save_rate
FROM once WHERE {parse_date('churn_date')} IS NOT NULL GROUP BY 1 ORDER BY 1"""

SEGMENT_CHURN_FUNNEL_SQL = f"""{_DAILY}, {latest_account_cte().strip()},
flags AS (
  SELECT l.segment,
         l.account_id IN (SELECT account_id FROM daily) AS active,
         l.account_id IN (SELECT account_id FROM cancel_requests WHERE account_id IS NOT NULL) AS requested
  FROM latest l
)
SELECT segment, count(*) AS accounts, count(*) FILTER (WHERE active) AS active_accounts,
       count(*) FILTER (WHERE requested) AS requested_accounts,
       count(*) FILTER (WHERE active AND NOT requested) AS retained_accounts
FROM flags GROUP BY 1 ORDER BY accounts DESC, segment ASC NULLS LAST"""

REQUEST_QUALITY_QUARANTINE_SQL = f"""
SELECT request_id, account_id, churn_date, problem FROM (
  SELECT *, CASE WHEN account_id IS NULL THEN 'null_account'
                 WHEN {parse_date('churn_date')} IS NULL THEN 'bad_date'
                 WHEN account_id NOT IN (SELECT account_id FROM account_dims WHERE account_id IS NOT NULL)
                   THEN 'unknown_account' END AS problem
  FROM cancel_requests
) WHERE problem IS NOT NULL"""

# Walks each account's parent chain one link at a time, remembering the path.
ACCOUNT_HIERARCHY_ROOTS_SQL = f"""WITH RECURSIVE {latest_account_cte().strip()},
walk(start, cur, depth, path, looped) AS (
  SELECT account_id, account_id, 0, [account_id], false FROM latest
  UNION ALL
  SELECT w.start, l2.account_id, w.depth + 1, list_append(w.path, l2.account_id),
         list_contains(w.path, l2.account_id)
  FROM walk w JOIN latest l1 ON l1.account_id = w.cur JOIN latest l2 ON l2.account_id = l1.parent_account_id
  WHERE NOT w.looped
),
last AS (
  SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth, bool_or(looped) AS looped
  FROM walk GROUP BY start
)
SELECT s.start AS account_id,
       CASE WHEN NOT s.looped THEN s.cur END AS root_account_id,
       CASE WHEN NOT s.looped THEN CAST(s.depth AS INTEGER) END AS depth,
       CASE WHEN NOT s.looped AND l.parent_account_id IS NOT NULL
                 AND l.parent_account_id NOT IN (SELECT account_id FROM latest) THEN l.parent_account_id END
         AS dangling_parent,
       s.looped AS in_cycle
FROM last s JOIN latest l ON l.account_id = s.cur"""

CHURN_BY_ROOT_ACCOUNT_SQL = f"""WITH roots AS ({ACCOUNT_HIERARCHY_ROOTS_SQL})
SELECT root_account_id, count(*) AS accounts,
       count(*) FILTER (WHERE account_id IN (SELECT account_id FROM cancel_requests WHERE account_id IS NOT NULL))
         AS churned_accounts,
       CAST(count(*) FILTER (WHERE account_id IN (SELECT account_id FROM cancel_requests
                                                  WHERE account_id IS NOT NULL)) AS DOUBLE) / count(*) AS churn_share,
       CAST(max(depth) AS INTEGER) AS max_depth
FROM roots WHERE root_account_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2 ORDER BY accounts DESC, root_account_id"""

PARSE_REQUEST_DATES_SQL = f"""
SELECT request_id, account_id, {parse_date('churn_date')} AS churn_date, {parse_date('created_date')} AS created_date,
       {parse_date('saved_date')} AS saved_date, {parse_date('winback_date')} AS winback_date,
       churn_primary_reason, churn_secondary_reason, churn_notes
FROM cancel_requests"""

REQUESTS_CSV_ROUNDTRIP_SQL = """
SELECT request_id, nullif(account_id, '') AS account_id, nullif(churn_date, '') AS churn_date,
       nullif(created_date, '') AS created_date, nullif(saved_date, '') AS saved_date,
       nullif(winback_date, '') AS winback_date, nullif(churn_primary_reason, '') AS churn_primary_reason,
       nullif(churn_secondary_reason, '') AS churn_secondary_reason, nullif(churn_notes, '') AS churn_notes, loaded_at
FROM cancel_requests"""

PROFILE_SQL = {
    "activity_quality_profile": ACTIVITY_QUALITY_PROFILE_SQL,
    "late_activity_arrivals": LATE_ACTIVITY_ARRIVALS_SQL,
    "top_accounts_by_rows": TOP_ACCOUNTS_BY_ROWS_SQL,
    "access_flags_lenient": ACCESS_FLAGS_LENIENT_SQL,
    "weekly_product_adoption": WEEKLY_PRODUCT_ADOPTION_SQL,
    "daily_active_accounts": DAILY_ACTIVE_ACCOUNTS_SQL,
    "account_usage_summary": ACCOUNT_USAGE_SUMMARY_SQL,
    "breadth_distribution": BREADTH_DISTRIBUTION_SQL,
    "accounts_never_active": ACCOUNTS_NEVER_ACTIVE_SQL,
    "activity_after_request": ACTIVITY_AFTER_REQUEST_SQL,
    "repeat_requesters": REPEAT_REQUESTERS_SQL,
    "save_winback_summary": SAVE_WINBACK_SUMMARY_SQL,
    "segment_churn_funnel": SEGMENT_CHURN_FUNNEL_SQL,
    "request_quality_quarantine": REQUEST_QUALITY_QUARANTINE_SQL,
    "account_hierarchy_roots": ACCOUNT_HIERARCHY_ROOTS_SQL,
    "churn_by_root_account": CHURN_BY_ROOT_ACCOUNT_SQL,
    "parse_request_dates": PARSE_REQUEST_DATES_SQL,
    "optional_accounts": DIM_ACCOUNTS_SQL,
    "requests_csv_roundtrip": REQUESTS_CSV_ROUNDTRIP_SQL,
}
