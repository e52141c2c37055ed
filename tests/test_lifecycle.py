"""Hand-computed cases for location concentration and reason transitions."""

from churnkit.functions.usage import USAGE_COLUMNS
from churnkit.operators import lifecycle
from tables import REQUEST_DDL

LOCATION_DDL = "account_id string, date string, location_no int, " + ", ".join(f"{c} int" for c in USAGE_COLUMNS)


def _loc_row(account, date, location, print_usage=0, pos_usage=0):
    usage = [0] * len(USAGE_COLUMNS)
    usage[0], usage[1] = print_usage, pos_usage
    return (account, date, location, *usage)


def test_location_concentration(spark):
    rows = [
        # a: location 7 has 5 events over two days, location 3 has 3, a NULL location has 2.
        _loc_row("a", "2023-01-01", 7, 2, 1),
        _loc_row("a", "2023-01-02", 7, 2),
        _loc_row("a", "2023-01-02", 3, 3),
        _loc_row("a", "2023-01-02", None, 2),
        # b: a tie between locations 9 and 4 goes to the lower number; a repeated row counts twice.
        _loc_row("b", "2023-01-01", 9, 1),
        _loc_row("b", "2023-01-01", 4, 1),
        _loc_row("b", "2023-01-01", 4, 0),
        _loc_row("b", "2023-01-01", 4, 0),
        # c: no events at all, so the share is NULL.
        _loc_row("c", "2023-01-01", 1),
        # d: only a NULL location, so no busiest location.
        _loc_row("d", "2023-01-01", None, 4),
        # Left out: NULL account, junk date, empty date.
        _loc_row(None, "2023-01-01", 1, 50),
        _loc_row("a", "soon", 3, 50),
        _loc_row("a", "", 3, 50),
    ]
    activity = spark.createDataFrame(rows, LOCATION_DDL)
    got = {r.account_id: tuple(r)[1:] for r in lifecycle.location_usage_concentration(activity).collect()}
    assert got == {
        "a": (4, 2, 10, 7, 5, 0.5),
        "b": (4, 2, 2, 4, 1, 0.5),
        "c": (1, 1, 0, 1, 0, None),
        "d": (1, 0, 4, None, None, None),
    }


def _req(request_id, account, churn_date, primary, saved=None):
    return (request_id, account, churn_date, churn_date, saved, None, primary, "x", "note")


def test_reason_transitions(spark):
    rows = [
        # a: Product -> Sales -> Product, the first one saved; request 2 is exported twice.
        _req(1, "a", "2023-01-01", "Product", saved="2023-01-05"),
        _req(2, "a", "2023-01-11", " Sales "),
        _req(2, "a", "2023-01-11", " Sales "),
        _req(3, "a", "2023-03-12", "Product"),
        # b: two requests on one day are ordered by request id; a blank reason is Unknown.
        _req(5, "b", "2023-02-01", "   "),
        _req(4, "b", "2023-02-01", "Product"),
        # c: a single request makes no pair; a junk date drops the other one.
        _req(6, "c", "2023-01-01", "Product"),
        _req(7, "c", "never", "Sales"),
        # A NULL account makes no pair.
        _req(8, None, "2023-01-01", "Product"),
        _req(9, None, "2023-01-02", "Sales"),
    ]
    requests = spark.createDataFrame(rows, REQUEST_DDL)
    got = [tuple(r) for r in lifecycle.reason_transitions(requests).collect()]
    assert got == [
        ("Product", "Sales", 1, 1, 10.0),
        ("Product", "Unknown", 1, 0, 0.0),
        ("Sales", "Product", 1, 0, 60.0),
    ]


def test_location_decline(spark):
    activity = spark.createDataFrame(
        [
            # Location 1 is active in both windows before 2023-03-01.
            _loc_row("a", "2023-01-10", 1, 1),
            _loc_row("a", "2023-02-20", 1, 1),
            # Location 2 is active only in the earlier window (a repeated row counts once).
            _loc_row("a", "2023-01-15", 2, 1),
            _loc_row("a", "2023-01-15", 2, 1),
            # Location 3 is new in the recent window; a row with no usage still counts as active.
            _loc_row("a", "2023-02-27", 3, 0),
            # Location 4 is older than both windows of the March request.
            _loc_row("a", "2022-12-01", 4, 1),
            # Location 5 reports only on the request day itself, which is outside both windows.
            _loc_row("a", "2023-03-01", 5, 1),
            # A NULL location, a junk date and a NULL account are left out.
            _loc_row("a", "2023-02-25", None, 1),
            _loc_row("a", "later", 6, 1),
            _loc_row(None, "2023-02-25", 7, 1),
        ],
        LOCATION_DDL,
    )
    requests = spark.createDataFrame(
        [
            _req(1, "a", "2023-03-01", "Product"),
            _req(1, "a", "2023-03-01", "Product"),
            _req(2, "a", "2023-01-20", "Sales"),
            _req(3, "b", "2023-03-01", "Product"),
            _req(4, None, "2023-03-01", "Product"),
            _req(5, "a", "someday", "Product"),
        ],
        REQUEST_DDL,
    )
    rows = lifecycle.location_decline(requests, activity).collect()
    got = sorted((r.request_id, r.account_id, str(r.churn_dt), *tuple(r)[3:]) for r in rows)
    assert got == [
        (1, "a", "2023-03-01", 2, 2, 1),
        (2, "a", "2023-01-20", 2, 1, 1),
        (3, "b", "2023-03-01", 0, 0, 0),
    ]
