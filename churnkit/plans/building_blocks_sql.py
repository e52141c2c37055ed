"""DuckDB reference SQL for the single-operator queries in :mod:`churnkit.plans.building_blocks`."""

from __future__ import annotations

from churnkit.functions.usage import USAGE_COLUMNS
from churnkit.plans import cohort_sql, text_sql
from churnkit.plans.profile_sql import PARSE_REQUEST_DATES_SQL
from churnkit.plans.sql_parts import daily_usage_ctes, parse_date, strip, usage_breadth, usage_total

_STRING_COLS = ["account_id", "churn_primary_reason", "churn_secondary_reason", "churn_notes"]

SCAN_CSV_DATES_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if c in _STRING_COLS else c
    for c in [
        "request_id", "account_id", "churn_date", "created_date", "saved_date", "winback_date",
        "churn_primary_reason", "churn_secondary_reason", "churn_notes",
    ]
) + f" FROM ({PARSE_REQUEST_DATES_SQL})"

VALIDATE_COLUMNS_SQL = "SELECT * FROM cancel_requests"

USAGE_CAST_STRICT_SQL = (
    f"SELECT CAST(account_id AS VARCHAR) AS account_id, {parse_date('date')} AS dt, "
    + ", ".join(f"coalesce({c}, 0) AS {c}" for c in USAGE_COLUMNS)
    + " FROM product_activity"
)

_POS = strip("pos_access")
USAGE_COERCE_LENIENT_SQL = (
    "SELECT account_id, date, location_no, "
    + ", ".join(f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in USAGE_COLUMNS)
    + f""", coalesce(CASE WHEN regexp_full_match({_POS}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)')
                  THEN CAST(trunc(CAST({_POS} AS DOUBLE)) AS BIGINT) END, 0) AS pos_access,
       CAST(coalesce(d2c_access, 0) AS BIGINT) AS d2c_access, loaded_at
FROM product_activity"""
)

USAGE_TOTAL_SQL = (
    f"SELECT CAST(account_id AS VARCHAR) AS account_id, {parse_date('date')} AS dt, {usage_total()} AS events_all "
    "FROM product_activity"
)
USAGE_BREADTH_SQL = (
    f"SELECT CAST(account_id AS VARCHAR) AS account_id, {parse_date('date')} AS dt, "
    f"{usage_breadth()} AS categories_used FROM product_activity"
)

_COHORT = cohort_sql.LABELED_COHORT_SQL
BREADTH_BUCKET_SQL = f"""SELECT *, CASE WHEN breadth_max_30d BETWEEN 0 AND 3 THEN CAST(breadth_max_30d AS VARCHAR)
                      WHEN breadth_max_30d BETWEEN 4 AND 10 THEN '4+' END AS breadth_30d_bucket
FROM ({_COHORT})"""
INACTIVITY_FLAG_SQL = f"""SELECT *, CASE WHEN days_since_last_use >= 14 THEN 1 ELSE 0 END AS no_use_14d
FROM ({_COHORT})"""

_ANCHORS = f"""WITH {daily_usage_ctes()},
anchors AS (
  SELECT DISTINCT CAST(account_id AS VARCHAR) AS account_id, {parse_date('churn_date')} AS churn_dt
  FROM cancel_requests WHERE account_id IS NOT NULL AND {parse_date('churn_date')} IS NOT NULL
)"""

ACTIVITY_BEFORE_REQUEST_SQL = f"""{_ANCHORS}
SELECT a.account_id, a.churn_dt, d.date, d.events_all, d.categories_used
FROM anchors a LEFT JOIN daily d
  ON d.account_id = a.account_id AND d.date >= a.churn_dt - 30 AND d.date < a.churn_dt"""

LOOKBACK_RANGE_JOIN_SQL = f"""{_ANCHORS}
SELECT a.account_id, a.churn_dt, d.date, d.events_all, d.categories_used
FROM anchors a JOIN daily d
  ON d.account_id = a.account_id AND d.date >= a.churn_dt - 30 AND d.date < a.churn_dt"""

LAST_ACTIVITY_ASOF_SQL = f"""{_ANCHORS}
SELECT a.account_id, a.churn_dt, max(d.date) AS last_active_dt
FROM anchors a LEFT JOIN daily d ON d.account_id = a.account_id AND d.date < a.churn_dt
GROUP BY 1, 2"""

LOOKBACK_AGGREGATE_SQL = f"""{_ANCHORS}
SELECT a.account_id, a.churn_dt, CAST(coalesce(sum(d.events_all), 0) AS BIGINT) AS events_30d,
       CAST(count(d.date) AS BIGINT) AS active_days_30d,
       CAST(coalesce(max(d.categories_used), 0) AS INTEGER) AS breadth_max_30d
FROM anchors a LEFT JOIN daily d
  ON d.account_id = a.account_id AND d.date >= a.churn_dt - 30 AND d.date < a.churn_dt
GROUP BY 1, 2"""

RETAINED_ACTIVITY_SQL = f"""WITH {daily_usage_ctes()}
SELECT * FROM daily
WHERE account_id NOT IN (SELECT account_id FROM cancel_requests WHERE account_id IS NOT NULL)"""

RETAINED_ANCHORS_SQL = f"""WITH {daily_usage_ctes()},
gmax AS (SELECT max({parse_date('date')}) AS m FROM product_activity)
SELECT DISTINCT d.account_id, g.m AS churn_dt, CAST(g.m + 1 AS DATE) AS anchor_dt
FROM daily d CROSS JOIN gmax g
WHERE d.account_id NOT IN (SELECT account_id FROM cancel_requests WHERE account_id IS NOT NULL)"""

_TEXT = text_sql.NOTE_SENTIMENT_SQL.split(" SELECT request_id, sentiment, sentiment_label FROM scored")[0]
SENTIMENT_SCORE_SQL = f"{_TEXT} SELECT request_id, weighted_text, sentiment FROM scored"
SENTIMENT_LABEL_SQL = f"{_TEXT} SELECT request_id, sentiment, sentiment_label FROM scored"

BUILDING_BLOCKS_SQL = {
    "scan_csv_dates": SCAN_CSV_DATES_SQL,
    "validate_columns": VALIDATE_COLUMNS_SQL,
    "usage_cast_strict": USAGE_CAST_STRICT_SQL,
    "usage_coerce_lenient": USAGE_COERCE_LENIENT_SQL,
    "usage_total": USAGE_TOTAL_SQL,
    "usage_breadth": USAGE_BREADTH_SQL,
    "breadth_bucket": BREADTH_BUCKET_SQL,
    "inactivity_flag": INACTIVITY_FLAG_SQL,
    "activity_before_request": ACTIVITY_BEFORE_REQUEST_SQL,
    "lookback_range_join": LOOKBACK_RANGE_JOIN_SQL,
    "last_activity_asof": LAST_ACTIVITY_ASOF_SQL,
    "lookback_aggregate": LOOKBACK_AGGREGATE_SQL,
    "attach_account_attrs": cohort_sql.COHORT_WITH_ATTRIBUTES_SQL,
    "retained_activity": RETAINED_ACTIVITY_SQL,
    "retained_anchors": RETAINED_ANCHORS_SQL,
    "sentiment_score": SENTIMENT_SCORE_SQL,
    "sentiment_label": SENTIMENT_LABEL_SQL,
    "enriched_notes": text_sql.CHURN_TEXT_JOB_SQL,
}
