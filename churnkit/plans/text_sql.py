"""DuckDB reference SQL for the text-path queries in :mod:`churnkit.plans.text`.

Sentiment is computed over unnested words with lag and lead, independently of
the array-based Spark scorer.
"""

from __future__ import annotations

from churnkit.plans.sql_parts import blank_as_unknown, strip_or_empty

# Lower-casing the dotted capital I yields i plus a combining dot by Unicode rules.
_LOWER = "lower(replace(weighted_text_raw, 'İ', 'i' || chr(775)))"

_TEXT_CTES = f"""WITH req AS (
  SELECT row_number() OVER () AS rid, *,
         repeat({strip_or_empty('churn_secondary_reason')} || ' ', 3)
         || repeat({strip_or_empty('churn_primary_reason')} || ' ', 2)
         || {strip_or_empty('churn_notes')} AS weighted_text_raw
  FROM cancel_requests
),
sw AS (SELECT list(word) AS sl FROM stop_words),
clean0 AS (
  SELECT r.*, list_filter(regexp_extract_all({_LOWER}, '[a-z]+'), lambda x: NOT list_contains(sw.sl, x)) AS toks
  FROM req r CROSS JOIN sw
),
clean AS (SELECT *, array_to_string(toks, ' ') AS weighted_text FROM clean0),
tok AS (
  SELECT rid, unnest(toks) AS w, unnest(range(1, len(toks) + 1)) AS pos FROM clean
),
hits AS (
  SELECT t.rid, t.pos, t.w, CAST(l.polarity AS DECIMAL(24,10)) AS p, CAST(l.intensity AS DECIMAL(24,10)) AS i,
         l.is_modifier AS m
  FROM tok t LEFT JOIN polarity_lexicon l ON l.word = t.w
),
nb AS (
  SELECT *,
         lag(p IS NOT NULL) OVER win AS prev_hit, lag(m) OVER win AS prev_mod, lag(i) OVER win AS prev_i,
         lead(p IS NOT NULL) OVER win AS next_hit, lag(w, 1) OVER win AS w1, lag(w, 2) OVER win AS w2
  FROM hits WINDOW win AS (PARTITION BY rid ORDER BY pos)
),
vals AS (
  SELECT rid, coalesce(prev_hit AND prev_mod, false) AS modified, p, prev_i, w1, w2
  FROM nb WHERE p IS NOT NULL AND NOT (m AND coalesce(next_hit, false))
),
vals2 AS (
  SELECT rid,
         CASE WHEN modified THEN greatest(least(p * prev_i, 1), -1) ELSE p END AS base,
         CASE WHEN modified THEN w2 ELSE w1 END AS before
  FROM vals
),
score AS (
  SELECT rid, avg(CASE WHEN coalesce(before IN ('no', 'not', 'never'), false) THEN base * -0.5 ELSE base END) AS s
  FROM vals2 GROUP BY rid
),
scored AS (
  SELECT c.*, CAST(coalesce(s.s, 0) AS DOUBLE) AS sentiment,
         CASE WHEN coalesce(s.s, 0) > 0.05 THEN 'Positive' WHEN coalesce(s.s, 0) < -0.05 THEN 'Negative'
              ELSE 'Neutral' END AS sentiment_label
  FROM clean c LEFT JOIN score s USING (rid)
),
terms AS (SELECT rid, request_id, churn_primary_reason, unnest(toks) AS term FROM clean),
terms2 AS (SELECT * FROM terms WHERE length(term) >= 2),
tf AS (
  SELECT term, count(*) AS frequency FROM terms2 GROUP BY term ORDER BY frequency DESC, term LIMIT 5000
)"""

WEIGHTED_TEXT_SQL = f"{_TEXT_CTES} SELECT request_id, weighted_text_raw FROM req"
CLEAN_TEXT_SQL = f"{_TEXT_CTES} SELECT request_id, weighted_text FROM clean"
TEXT_COVERAGE_SQL = f"""{_TEXT_CTES}
SELECT count(*) FILTER (WHERE weighted_text <> '') AS non_empty_rows, count(*) AS total_rows FROM clean"""
NOTE_SENTIMENT_SQL = f"{_TEXT_CTES} SELECT request_id, sentiment, sentiment_label FROM scored"
SENTIMENT_DISTRIBUTION_SQL = f"""{_TEXT_CTES},
labels AS (SELECT * FROM (VALUES ('Negative', 0), ('Neutral', 1), ('Positive', 2)) AS t(sentiment_label, pos))
SELECT l.sentiment_label, count(s.rid) AS n
FROM labels l LEFT JOIN scored s USING (sentiment_label) GROUP BY l.sentiment_label, l.pos ORDER BY l.pos"""
SENTIMENT_MEAN_SQL = f"{_TEXT_CTES} SELECT avg(sentiment) AS avg_sentiment FROM scored"
TERM_FREQUENCIES_SQL = f"{_TEXT_CTES} SELECT term, frequency FROM tf ORDER BY frequency DESC, term"
DOC_TERM_COUNTS_SQL = f"""{_TEXT_CTES},
once AS (
  SELECT rid, request_id FROM clean WHERE weighted_text <> ''
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rid) = 1
)
SELECT t.request_id, t.term, count(*) AS n
FROM terms2 t JOIN once o ON o.rid = t.rid JOIN tf ON tf.term = t.term
GROUP BY 1, 2"""
TOP_KEYWORDS_SQL = f"{_TEXT_CTES} SELECT term, frequency FROM tf ORDER BY frequency DESC, term LIMIT 25"
KEYWORD_WEIGHTS_SQL = f"""{_TEXT_CTES},
top AS (SELECT term, frequency FROM tf ORDER BY frequency DESC, term LIMIT 25)
SELECT term, frequency, CAST(frequency AS DOUBLE) / max(frequency) OVER () AS weight
FROM top ORDER BY frequency DESC, term"""


def _top_reason(col: str) -> str:
    return f"""SELECT {blank_as_unknown(col)} AS {col}, count(*) AS count
FROM cancel_requests GROUP BY 1 ORDER BY count DESC, {col} LIMIT 15"""


KEYWORDS_BY_REASON_SQL = f"""{_TEXT_CTES},
counts AS (
  SELECT {blank_as_unknown('churn_primary_reason')} AS reason, term, count(*) AS frequency
  FROM terms2 GROUP BY 1, 2
)
SELECT reason, CAST(rank AS INTEGER) AS rank, term, frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY reason ORDER BY frequency DESC, term) AS rank FROM counts
) WHERE rank <= 10 ORDER BY reason, rank"""

SENTIMENT_BY_REASON_SQL = f"""{_TEXT_CTES}
SELECT {blank_as_unknown('churn_primary_reason')} AS reason, count(*) AS n, avg(sentiment) AS avg_sentiment,
       count(*) FILTER (WHERE sentiment_label = 'Negative') AS negative,
       count(*) FILTER (WHERE sentiment_label = 'Neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_label = 'Positive') AS positive
FROM scored GROUP BY 1 ORDER BY n DESC, reason"""

SENTIMENT_BY_SEGMENT_SQL = f"""{_TEXT_CTES},
latest AS (
  SELECT account_id, customer_segment AS segment FROM account_dims
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY src_order DESC) = 1
)
SELECT l.segment, count(*) AS n, avg(s.sentiment) AS avg_sentiment,
       avg(CASE WHEN s.sentiment_label = 'Negative' THEN 1.0 ELSE 0.0 END) AS negative_share
FROM scored s LEFT JOIN latest l ON l.account_id = s.account_id
GROUP BY 1 ORDER BY n DESC, segment ASC NULLS LAST"""

_ENRICHED_NOTES_COLS = (
    "request_id, account_id, churn_date, created_date, saved_date, winback_date, churn_primary_reason, "
    "churn_secondary_reason, churn_notes, loaded_at, weighted_text_raw, weighted_text, sentiment, sentiment_label"
)
CHURN_TEXT_JOB_SQL = f"{_TEXT_CTES} SELECT {_ENRICHED_NOTES_COLS} FROM scored"

TEXT_SQL = {
    "weighted_text": WEIGHTED_TEXT_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "text_coverage": TEXT_COVERAGE_SQL,
    "note_sentiment": NOTE_SENTIMENT_SQL,
    "sentiment_distribution": SENTIMENT_DISTRIBUTION_SQL,
    "sentiment_mean": SENTIMENT_MEAN_SQL,
    "term_frequencies": TERM_FREQUENCIES_SQL,
    "doc_term_counts": DOC_TERM_COUNTS_SQL,
    "top_keywords": TOP_KEYWORDS_SQL,
    "keyword_weights": KEYWORD_WEIGHTS_SQL,
    "top_primary_reasons": _top_reason("churn_primary_reason"),
    "top_secondary_reasons": _top_reason("churn_secondary_reason"),
    "keywords_by_reason": KEYWORDS_BY_REASON_SQL,
    "sentiment_by_reason": SENTIMENT_BY_REASON_SQL,
    "sentiment_by_segment": SENTIMENT_BY_SEGMENT_SQL,
    "churn_text_job": CHURN_TEXT_JOB_SQL,
}
