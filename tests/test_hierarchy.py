from churnkit.operators.hierarchy import account_hierarchy_roots, churn_by_root_account
from tables import ACCOUNT_DDL, REQUEST_DDL, account_row, request_row


def test_roots_depths_dangling_and_cycles(spark):
    accounts = spark.createDataFrame(
        [
            account_row("root"),
            account_row("child", parent="root"),
            account_row("grandchild", parent="child"),
            account_row("orphan", parent="ghost"),
            account_row("self", parent="self"),
            account_row("loop1", parent="loop2"),
            account_row("loop2", parent="loop1"),
            account_row("into_loop", parent="loop1"),
            account_row("moved", parent="nobody", src_order=1),
            account_row("moved", parent="root", src_order=2),
        ],
        ACCOUNT_DDL,
    )
    got = {r.account_id: tuple(r)[1:] for r in account_hierarchy_roots(accounts).collect()}
    assert got == {
        "root": ("root", 0, None, False),
        "child": ("root", 1, None, False),
        "grandchild": ("root", 2, None, False),
        "orphan": ("orphan", 0, "ghost", False),
        "self": (None, None, None, True),
        "loop1": (None, None, None, True),
        "loop2": (None, None, None, True),
        "into_loop": (None, None, None, True),
        "moved": ("root", 1, None, False),
    }
    requests = spark.createDataFrame([request_row(1, "child", "2023-01-01")], REQUEST_DDL)
    per_root = [tuple(r) for r in churn_by_root_account(account_hierarchy_roots(accounts), requests).collect()]
    assert per_root == [("root", 4, 1, 0.25, 2)]


def test_long_chain_resolves_in_few_rounds(spark):
    rows = [account_row("n0")] + [account_row(f"n{i}", parent=f"n{i - 1}") for i in range(1, 40)]
    got = {r.account_id: (r.root_account_id, r.depth) for r in account_hierarchy_roots(spark.createDataFrame(rows, ACCOUNT_DDL)).collect()}
    assert got["n39"] == ("n0", 39)
    assert all(root == "n0" for root, _ in got.values())
