"""Small raw tables built by the tests, in the shape of the exports."""

from churnkit.functions.usage import USAGE_COLUMNS

ACTIVITY_DDL = "account_id string, date string, " + ", ".join(f"{c} int" for c in USAGE_COLUMNS)
REQUEST_DDL = (
    "request_id bigint, account_id string, churn_date string, created_date string, saved_date string, "
    "winback_date string, churn_primary_reason string, churn_secondary_reason string, churn_notes string"
)
ACCOUNT_DDL = (
    "account_id string, facility_id string, org_id string, parent_account_id string, created_date string, "
    "customer_segment string, channel_category string, csm_status string, src_order bigint"
)


def activity_row(account, date, print_usage=0, pos_usage=0):
    usage = [0] * len(USAGE_COLUMNS)
    usage[0], usage[1] = print_usage, pos_usage
    return (account, date, *usage)


def request_row(request_id, account, churn_date, primary="Product", secondary="Too slow", notes="note"):
    return (request_id, account, churn_date, churn_date, None, None, primary, secondary, notes)


def account_row(account, segment="SMB", src_order=0, parent=None, status="Active", created="2022-01-01"):
    return (account, "F1", "1", parent, created, segment, "Inbound", status, src_order)


# Lookback example: usage around a request on 2023-03-31.
LOOKBACK_ACTIVITY = [
    activity_row("a", "2023-02-28", 8),
    activity_row("a", "2023-03-01", 4),
    activity_row("a", "2023-03-24", 1),
    activity_row("a", "2023-03-24", 0, 2),
    activity_row("a", "2023-03-30", 0),
    activity_row("a", "2023-03-31", 9, 9),
    activity_row("c", "2023-03-29", 5),
    activity_row("d", "2023-01-01", 1),
    activity_row("r", "2023-03-18", 3, 1),
]
LOOKBACK_REQUESTS = [
    request_row(1, "a", "2023-03-31"),
    request_row(2, "b", "2023-03-31"),
    request_row(3, "c", "2023-03-31"),
    request_row(3, "c", "2023-03-31"),
    request_row(4, "d", "2023-03-31"),
    request_row(5, "e", None),
]
