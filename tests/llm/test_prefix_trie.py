import hashlib
import re
from collections import Counter, defaultdict

import pytest

from churnkit.llm.prefix_trie import prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _by_hand(turns, ids):
    said = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        said[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    members = defaultdict(list)
    talks = {c: tuple(t[1:] for t in sorted(said[c])) for c in {*said, *ids}}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    return Counter(
        (
            min(inside),
            len(node),
            min(members[node[:-1]]) if node else None,
            len(inside),
            children[node],
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(inside) if talks[c] == node).encode()).hexdigest(),
        )
        for node, inside in members.items()
    )


def _turns():
    """Made-up dialogues: many share a start, some are copies, one is very long and one continues it."""
    turns = []
    for conv in range(60):
        turns += [(conv, 0, "system", "Be brief and kind.", "x"), (conv, 1, "user", f"question {conv % 7}", "x")]
        turns += [(conv, 2 + i, "assistant", f"answer {conv % 3} {i}", "x") for i in range(conv % 5)]
    turns += [(100, i, "user", f"turn {i}", "x") for i in range(40)]
    turns += [(101, i, "user", f"turn {i}", "x") for i in range(45)]
    turns += [(102, i, "user", f"turn {i}", "x") for i in range(40)]
    turns += [(103, None, None, None, "x"), (103, None, "user", "b", "x"), (103, None, "user", "a", "x"), (103, 5, "user", None, "x")]
    turns += [(104, 1, "user", "again", "x")] * 3 + [(104, 1, "us", "eragain", "x")]
    return turns


@pytest.mark.parametrize("container, run", [(10_000, 512), (3, 512), (10_000, 8), (2, 3), (1, 1)])
def test_equals_a_dictionary_of_all_beginnings(spark, container, run):
    turns = _turns()
    silent = spark.createDataFrame([(7,), (200,), (201,), (None,)], "conv_id long")
    found = prefix_nodes(spark.createDataFrame(turns, SCHEMA), silent, container, run).collect()
    assert Counter(tuple(r) for r in found) == _by_hand(turns, [7, 200, 201])


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_nodes(empty).count() == 0
    only = prefix_nodes(empty, spark.createDataFrame([(10,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,10").hexdigest())]
