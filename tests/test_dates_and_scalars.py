import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnkit.functions.dates import parse_date, utc_date, week_start
from churnkit.functions.text import blank_as, strip_ws
from churnkit.functions.usage import lenient_long
from churnkit.operators.cohort import breadth_bucket, inactivity_flag
from churnkit.operators.reports import round_half_away


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2023-03-05", dt.date(2023, 3, 5)),
        ("2023-03-05 10:00:00", dt.date(2023, 3, 5)),
        ("2023/03/05", dt.date(2023, 3, 5)),
        ("2023/3/5", dt.date(2023, 3, 5)),
        ("3/5/2023", dt.date(2023, 3, 5)),
        (" 2023-03-05", dt.date(2023, 3, 5)),
        ("\t2023-03-05\n", dt.date(2023, 3, 5)),
        ("2023-03", None),
        ("2023-02-30", None),
        ("2023-13", None),
        ("31.04.2023", None),
        ("0000-00-00", None),
        ("not-a-date", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_date(spark, text, expected):
    assert _one(spark, parse_date(F.col("v")), text) == expected


@pytest.mark.parametrize("text,expected", [("1.9", 1), ("-1.9", -1), ("-1.5", -1), (" 2", 2), ("x", 0), ("true", 0), ("", 0), (None, 0)])
def test_lenient_number(spark, text, expected):
    assert _one(spark, lenient_long(F.col("v")), text) == expected


@pytest.mark.parametrize("value,label", [(0, "0"), (3, "3"), (4, "4+"), (10, "4+"), (11, None)])
def test_breadth_bucket(spark, value, label):
    assert _one(spark, breadth_bucket("v"), value, "v int") == label


@pytest.mark.parametrize("value,flag", [(13, 0), (14, 1), (None, 0)])
def test_inactivity_flag(spark, value, flag):
    df = spark.createDataFrame([(value,)], "days_since_last_use int")
    assert df.select(inactivity_flag().alias("f")).first()["f"] == flag


def test_shares_round_half_away_from_zero(spark):
    counts = [190, 75, 45, 34, 30, 20]
    total = sum(counts)
    df = spark.createDataFrame([(c,) for c in counts], "n long")
    got = [r["p"] for r in df.select(round_half_away(F.lit(100.0) * F.col("n") / F.lit(total), 1).alias("p")).collect()]
    assert got == [48.2, 19.0, 11.4, 8.6, 7.6, 5.1]
    assert _one(spark, round_half_away(F.col("v"), 1), 48.25, "v double") == 48.3
    assert _one(spark, round_half_away(F.col("v"), 2), 1.005, "v double") == 1.01


def test_strip_and_unknown(spark):
    assert _one(spark, strip_ws(F.col("v")), "\t Sales  ") == "Sales"
    assert _one(spark, blank_as(F.col("v")), " ") == "Unknown"
    assert _one(spark, blank_as(F.col("v")), None) == "Unknown"


def test_week_and_utc_day(spark):
    assert _one(spark, week_start(F.col("v")), dt.date(2024, 1, 7), "v date") == dt.date(2024, 1, 1)
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    assert _one(spark, utc_date(F.col("v")), ts, "v timestamp") == dt.date(2024, 1, 1)
