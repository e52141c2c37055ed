"""Reusable pieces of the DuckDB reference SQL that tests compare the Spark queries with.

The reference SQL states each query's result directly and naively (correlated
joins, windows over whole tables), independently of the Spark plans. It reads
the raw tables as views named after them.
"""

from __future__ import annotations

from churnkit.functions.usage import USAGE_COLUMNS

# Outer white space by Unicode rules, for DuckDB's RE2 engine.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def strip(expr: str) -> str:
    """Outer white space removed; NULL stays NULL."""
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def strip_or_empty(expr: str) -> str:
    return f"coalesce({strip(expr)}, '')"


def parse_date(expr: str) -> str:
    """Raw date text to DATE: yyyy-m-d with an optional time, yyyy/m/d or m/d/yyyy, else NULL."""
    s = strip(expr)
    iso = r"\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"
    ymd = r"\d{4}/\d{1,2}/\d{1,2}"
    mdy = r"\d{1,2}/\d{1,2}/\d{4}"
    return (
        "(CASE "
        f"WHEN regexp_full_match({s}, '{iso}') "
        rf"THEN try_cast(regexp_replace({s}, '^(\d{{4}})-(\d{{1,2}})-(\d{{1,2}}).*$', '\1-\2-\3') AS DATE) "
        f"WHEN regexp_full_match({s}, '{ymd}') "
        rf"THEN try_cast(regexp_replace({s}, '^(\d{{4}})/(\d{{1,2}})/(\d{{1,2}})$', '\1-\2-\3') AS DATE) "
        f"WHEN regexp_full_match({s}, '{mdy}') "
        rf"THEN try_cast(regexp_replace({s}, '^(\d{{1,2}})/(\d{{1,2}})/(\d{{4}})$', '\3-\1-\2') AS DATE) "
        "END)"
    )


def month(expr: str) -> str:
    return f"CAST(date_trunc('month', {expr}) AS DATE)"


def usage_total(prefix: str = "") -> str:
    return "CAST(" + " + ".join(f"coalesce({prefix}{c}, 0)" for c in USAGE_COLUMNS) + " AS BIGINT)"


def usage_breadth(prefix: str = "") -> str:
    return "CAST(" + " + ".join(f"CAST(coalesce({prefix}{c}, 0) > 0 AS INTEGER)" for c in USAGE_COLUMNS) + " AS INTEGER)"


def blank_as_unknown(expr: str) -> str:
    s = strip(expr)
    return f"(CASE WHEN {s} IS NULL OR {s} = '' THEN 'Unknown' ELSE {s} END)"


def daily_usage_ctes() -> str:
    """CTEs ``act`` and ``daily``: the cohort path's daily rollup."""
    sums = ", ".join(f"CAST(SUM(coalesce({c}, 0)) AS BIGINT) AS {c}" for c in USAGE_COLUMNS)
    return f"""
act AS (
  SELECT account_id, {parse_date('date')} AS dt, {', '.join(USAGE_COLUMNS)} FROM product_activity
),
daily0 AS (
  SELECT account_id, dt AS date, {sums}
  FROM act WHERE account_id IS NOT NULL AND dt IS NOT NULL GROUP BY 1, 2
),
daily AS (
  SELECT *, {usage_total()} AS events_all, {usage_breadth()} AS categories_used FROM daily0
)"""


def latest_account_cte(unnamed: bool = False) -> str:
    return f"""
latest AS (
  SELECT account_id, customer_segment AS segment, channel_category AS market, csm_status AS onboarding_type,
         {parse_date('created_date')} AS created_date, parent_account_id, src_order
  FROM account_dims
  WHERE account_id IS NOT NULL OR {unnamed}
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY src_order DESC) = 1
)"""
