"""DuckDB reference SQL for the cohort-path queries in :mod:`churnkit.plans.cohort`.

Features are computed the direct way: every request row joined to all of its
account's earlier days, then filtered aggregates per request row.
"""

from __future__ import annotations

from churnkit.functions.usage import PRODUCTS
from churnkit.plans.sql_parts import daily_usage_ctes, latest_account_cte, parse_date
from churnkit.plans.text_sql import NOTE_SENTIMENT_SQL

WINDOWS = (7, 30, 60)
FEATURES = [f"{k}_{n}d" for n in WINDOWS for k in ("events", "active_days", "breadth_max")] + ["days_since_last_use"]


def _window_aggs(anchor: str) -> str:
    parts = []
    for n in WINDOWS:
        cond = f"d.date >= {anchor} - {n}"
        parts += [
            f"CAST(coalesce(sum(d.events_all) FILTER (WHERE {cond}), 0) AS BIGINT) AS events_{n}d",
            f"CAST(count(d.date) FILTER (WHERE {cond}) AS BIGINT) AS active_days_{n}d",
            f"CAST(coalesce(max(d.categories_used) FILTER (WHERE {cond}), 0) AS INTEGER) AS breadth_max_{n}d",
        ]
    return ",\n    ".join(parts)


_WINDOW_COLS = ", ".join(f"{k}_{n}d" for n in WINDOWS for k in ("events", "active_days", "breadth_max"))

_COHORT_CTES = f"""WITH {daily_usage_ctes()},
req AS (
  SELECT row_number() OVER () AS rid, request_id, CAST(account_id AS VARCHAR) AS account_id,
         {parse_date('churn_date')} AS churn_dt
  FROM cancel_requests
),
cf AS (
  SELECT r.rid, any_value(r.request_id) AS request_id, any_value(r.account_id) AS account_id,
         any_value(r.churn_dt) AS churn_dt, max(d.date) AS last_active_dt,
    {_window_aggs('r.churn_dt')}
  FROM req r LEFT JOIN daily d ON d.account_id = r.account_id AND d.date < r.churn_dt
  GROUP BY r.rid
),
churned AS (
  SELECT account_id, churn_dt, last_active_dt, {_WINDOW_COLS},
         CAST(churn_dt - last_active_dt AS INTEGER) AS days_since_last_use
  FROM cf
),
gmax AS (SELECT max({parse_date('date')}) AS m FROM product_activity),
retained_ids AS (
  SELECT DISTINCT account_id FROM daily
  WHERE account_id NOT IN (SELECT account_id FROM cancel_requests WHERE account_id IS NOT NULL)
),
retained AS (
  SELECT d.account_id, any_value(g.m) AS churn_dt, max(d.date) AS last_active_dt,
    {_window_aggs('(g.m + 1)')},
    CAST(any_value(g.m) + 1 - max(d.date) AS INTEGER) AS days_since_last_use
  FROM daily d JOIN retained_ids USING (account_id) CROSS JOIN gmax g
  GROUP BY d.account_id
),
labeled AS (
  SELECT *, 1 AS churned FROM churned
  UNION ALL BY NAME
  SELECT *, 0 AS churned FROM retained
),
{latest_account_cte().strip()},
with_attrs AS (
  SELECT l.*, a.segment, a.market, a.onboarding_type, a.created_date
  FROM labeled l LEFT JOIN latest a ON a.account_id = l.account_id
)"""

_LABELED_COLS = f"account_id, churn_dt, last_active_dt, {_WINDOW_COLS}, days_since_last_use"

DAILY_USAGE_SQL = f"WITH {daily_usage_ctes()} SELECT * FROM daily"
CHURNED_FEATURES_SQL = f"{_COHORT_CTES} SELECT {_LABELED_COLS} FROM churned"
RETAINED_ACCOUNTS_SQL = f"{_COHORT_CTES} SELECT account_id FROM retained_ids ORDER BY account_id"
RETAINED_FEATURES_SQL = f"{_COHORT_CTES} SELECT {_LABELED_COLS} FROM retained"
LABELED_COHORT_SQL = f"{_COHORT_CTES} SELECT {_LABELED_COLS}, churned FROM labeled"
LATEST_ACCOUNT_ROW_SQL = (
    f"WITH {latest_account_cte(unnamed=True).strip()} SELECT account_id, segment, market, onboarding_type, created_date FROM latest"
)
COHORT_WITH_ATTRIBUTES_SQL = f"""{_COHORT_CTES}
SELECT {_LABELED_COLS}, churned, segment, market, onboarding_type, created_date FROM with_attrs"""

FEATURE_MEANS_SQL = (
    f"{_COHORT_CTES} SELECT * FROM ("
    + " UNION ALL ".join(
        f"""SELECT '{f}' AS feature,
  CAST(avg({f}) FILTER (WHERE churned = 0) AS DOUBLE) AS retained_mean,
  CAST(avg({f}) FILTER (WHERE churned = 1) AS DOUBLE) AS churned_mean,
  CAST(avg({f}) FILTER (WHERE churned = 1) - avg({f}) FILTER (WHERE churned = 0) AS DOUBLE)
    AS delta_churned_minus_retained
FROM labeled"""
        for f in FEATURES
    )
    + ") ORDER BY delta_churned_minus_retained ASC NULLS LAST, feature"
)

CHURN_RATE_BY_BREADTH_SQL = f"""{_COHORT_CTES},
buckets AS (
  SELECT * FROM (VALUES ('0', 0), ('1', 1), ('2', 2), ('3', 3), ('4+', 4)) AS t(breadth_30d_bucket, pos)
),
tagged AS (
  SELECT churned, CASE WHEN breadth_max_30d BETWEEN 0 AND 3 THEN CAST(breadth_max_30d AS VARCHAR)
                       WHEN breadth_max_30d BETWEEN 4 AND 10 THEN '4+' END AS bucket
  FROM labeled
)
SELECT b.breadth_30d_bucket, CAST(avg(t.churned) AS DOUBLE) AS churn_rate
FROM buckets b LEFT JOIN tagged t ON t.bucket = b.breadth_30d_bucket
GROUP BY b.breadth_30d_bucket, b.pos ORDER BY b.pos"""

CHURN_RATE_BY_INACTIVITY_SQL = f"""{_COHORT_CTES}
SELECT CASE WHEN days_since_last_use >= 14 THEN 1 ELSE 0 END AS no_use_14d,
       CAST(avg(churned) AS DOUBLE) AS churn_rate
FROM labeled GROUP BY 1 ORDER BY 1"""


def _rate_by(col: str) -> str:
    return f"""{_COHORT_CTES}
SELECT {col}, CAST(avg(churned) AS DOUBLE) AS churn_rate
FROM with_attrs WHERE {col} IS NOT NULL GROUP BY 1 ORDER BY 1"""


MODELING_DATASET_SQL = f"""{_COHORT_CTES}
SELECT account_id, churned, churn_dt, last_active_dt, {_WINDOW_COLS}, days_since_last_use,
       segment, market, onboarding_type
FROM with_attrs"""

PREVIEW_ROWS_SQL = (
    MODELING_DATASET_SQL
    + " ORDER BY account_id ASC NULLS LAST, churn_dt ASC NULLS LAST, churned ASC NULLS LAST LIMIT 10"
)


def lookback_sql(n: int = 90) -> str:
    return f"""WITH {daily_usage_ctes()},
req AS (
  SELECT row_number() OVER () AS rid, request_id, CAST(account_id AS VARCHAR) AS account_id,
         {parse_date('churn_date')} AS churn_dt
  FROM cancel_requests
)
SELECT any_value(r.request_id) AS request_id, any_value(r.account_id) AS account_id,
       any_value(r.churn_dt) AS churn_dt, {n} AS lookback_days,
       CAST(coalesce(sum(d.events_all), 0) AS BIGINT) AS events,
       CAST(count(d.date) AS BIGINT) AS active_days,
       CAST(coalesce(max(d.categories_used), 0) AS INTEGER) AS breadth_max
FROM req r LEFT JOIN daily d
  ON d.account_id = r.account_id AND d.date < r.churn_dt AND d.date >= r.churn_dt - {n}
GROUP BY r.rid"""


USAGE_TREND_BEFORE_CHURN_SQL = f"""{_COHORT_CTES}
SELECT account_id, churn_dt, events_30d, events_60d - events_30d AS events_prior_30d,
       CASE WHEN events_60d - events_30d <> 0 THEN CAST(events_30d AS DOUBLE) / (events_60d - events_30d) END
         AS change_ratio,
       events_30d < events_60d - events_30d AS declined
FROM churned"""

_NAMES = ", ".join(f"'{p}'" for p in PRODUCTS)
_TOTALS = ", ".join(f"{p}_usage" for p in PRODUCTS)
CHURN_BY_PRODUCT_SET_SQL = f"""{_COHORT_CTES},
anchored AS (SELECT row_number() OVER () AS id, account_id, churned, churn_dt + 1 - churned AS anchor FROM labeled),
totals AS (SELECT account_id, date, unnest([{_NAMES}]) AS product, unnest([{_TOTALS}]) AS total FROM daily),
used AS (
  SELECT DISTINCT r.id, r.churned, t.product FROM anchored r JOIN totals t
  ON t.account_id = r.account_id AND t.date BETWEEN r.anchor - 30 AND r.anchor - 1 WHERE t.total > 0
),
sets AS (
  SELECT id, churned, product AS products FROM used
  UNION ALL SELECT a.id, a.churned, a.product || '+' || b.product FROM used a JOIN used b ON a.id = b.id AND a.product < b.product
  UNION ALL SELECT a.id, a.churned, a.product || '+' || b.product || '+' || c.product
  FROM used a JOIN used b ON a.id = b.id AND a.product < b.product JOIN used c ON b.id = c.id AND b.product < c.product
)
SELECT products, count(*) AS n, CAST(sum(churned) AS BIGINT) AS churned, avg(churned) AS churn_rate,
  avg(churned) / nullif((SELECT avg(churned) FROM labeled), 0) AS lift
FROM sets GROUP BY 1"""

USAGE_AGAINST_PEERS_SQL = f"""{_COHORT_CTES},
asked AS (
  SELECT DISTINCT c.account_id, c.churn_dt, l.segment, c.events_30d, c.active_days_30d
  FROM churned c JOIN latest l ON l.account_id = c.account_id WHERE c.churn_dt IS NOT NULL
),
firsts AS (SELECT account_id, min(churn_dt) AS first_dt, bool_or(churn_dt IS NULL) AS undated FROM req GROUP BY 1),
peers AS (
  SELECT a.segment, a.churn_dt, l.account_id FROM (SELECT DISTINCT segment, churn_dt FROM asked) a
  JOIN latest l ON l.segment IS NOT DISTINCT FROM a.segment AND l.created_date <= a.churn_dt - 30
  LEFT JOIN firsts f ON f.account_id = l.account_id WHERE f.account_id IS NULL OR (NOT f.undated AND f.first_dt > a.churn_dt)
),
usage AS (
  SELECT p.segment, p.churn_dt, count(DISTINCT p.account_id) AS peers, coalesce(sum(d.events_all), 0) AS events, count(d.date) AS days
  FROM peers p LEFT JOIN daily d ON d.account_id = p.account_id AND d.date BETWEEN p.churn_dt - 30 AND p.churn_dt - 1 GROUP BY 1, 2
)
SELECT a.account_id, a.churn_dt, a.segment, coalesce(u.peers, 0) AS peers, a.events_30d, a.active_days_30d,
  CAST(u.events AS DOUBLE) / u.peers AS peer_events_30d, CAST(u.days AS DOUBLE) / u.peers AS peer_active_days_30d
FROM asked a LEFT JOIN usage u ON u.segment IS NOT DISTINCT FROM a.segment AND u.churn_dt = a.churn_dt"""

RETENTION_WATCHLIST_JOB_SQL = f"""{_COHORT_CTES},
tagged AS (
  SELECT *, CASE WHEN breadth_max_30d BETWEEN 0 AND 3 THEN CAST(breadth_max_30d AS VARCHAR) WHEN breadth_max_30d BETWEEN 4 AND 10 THEN '4+' END AS bucket,
    CASE WHEN days_since_last_use >= 14 THEN 1 ELSE 0 END AS idle
  FROM with_attrs
)
SELECT t.account_id, t.segment, t.events_30d, t.active_days_30d, t.breadth_max_30d, t.days_since_last_use, t.bucket AS breadth_30d_bucket,
  t.idle AS no_use_14d, (SELECT count(*) FROM tagged p WHERE p.bucket = t.bucket AND p.idle = t.idle) AS peers,
  (SELECT avg(churned) FROM tagged p WHERE p.bucket = t.bucket AND p.idle = t.idle) AS peer_churn_rate
FROM tagged t WHERE t.churned = 0"""

REQUEST_DOSSIER_JOB_SQL = f"""WITH notes AS ({NOTE_SENTIMENT_SQL}),
usage AS ({_COHORT_CTES} SELECT request_id, churn_dt, events_30d, active_days_30d, breadth_max_30d, CAST(churn_dt - last_active_dt AS INTEGER) AS idle_days FROM cf),
{latest_account_cte().strip()}
SELECT DISTINCT r.request_id, r.account_id, u.churn_dt, coalesce(r.churn_primary_reason, r.churn_secondary_reason) AS reason,
  l.segment, l.market, l.onboarding_type, CAST(u.churn_dt - l.created_date AS INTEGER) AS tenure_days,
  u.events_30d, u.active_days_30d, u.breadth_max_30d, u.idle_days AS days_since_last_use, n.sentiment, n.sentiment_label,
  {parse_date('r.saved_date')} IS NOT NULL AS saved, {parse_date('r.winback_date')} IS NOT NULL AS won_back
FROM cancel_requests r JOIN notes n USING (request_id) JOIN usage u USING (request_id) LEFT JOIN latest l ON l.account_id = r.account_id"""

COHORT_SQL = {
    "daily_usage": DAILY_USAGE_SQL,
    "churned_features": CHURNED_FEATURES_SQL,
    "retained_accounts": RETAINED_ACCOUNTS_SQL,
    "retained_features": RETAINED_FEATURES_SQL,
    "labeled_cohort": LABELED_COHORT_SQL,
    "latest_account_row": LATEST_ACCOUNT_ROW_SQL,
    "cohort_with_attributes": COHORT_WITH_ATTRIBUTES_SQL,
    "feature_means": FEATURE_MEANS_SQL,
    "churn_rate_by_breadth": CHURN_RATE_BY_BREADTH_SQL,
    "churn_rate_by_inactivity": CHURN_RATE_BY_INACTIVITY_SQL,
    "churn_rate_by_segment": _rate_by("segment"),
    "churn_rate_by_market": _rate_by("market"),
    "churn_rate_by_onboarding": _rate_by("onboarding_type"),
    "modeling_dataset": MODELING_DATASET_SQL,
    "churn_cohort_job": MODELING_DATASET_SQL,
    "lookback_activity_window": lookback_sql(90),
    "usage_trend_before_churn": USAGE_TREND_BEFORE_CHURN_SQL,
    "churn_by_product_set": CHURN_BY_PRODUCT_SET_SQL,
    "usage_against_peers": USAGE_AGAINST_PEERS_SQL,
    "retention_watchlist_job": RETENTION_WATCHLIST_JOB_SQL,
    "request_dossier_job": REQUEST_DOSSIER_JOB_SQL,
}
