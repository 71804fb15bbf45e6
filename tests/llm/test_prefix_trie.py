"""The trie of forked conversations equals one built from their whole texts."""

import hashlib
import random
from collections import defaultdict

import pytest

from sessionflow.llm.prefix_trie import compose, prefix_trie

_FORKS = "conv_id long, base_id long, shared_turns int"
_TURNS = "conv_id long, turn int, role string, text string"


def _plain(turns, forks):
    """Nodes by walking every whole conversation turn by turn; also each node's last turn."""
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [x[2:] for x in sorted(rows)] for c, rows in own.items()}
    base = {c: (b, n) for c, b, n in forks}
    whole, members, children = {}, defaultdict(list), defaultdict(set)
    for c in own:
        b, n = base.get(c, (None, 0))
        whole[c] = tuple(own.get(b, [])[:n] + own[c][n:])
        for depth in range(len(whole[c]) + 1):
            members[whole[c][:depth]].append(c)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = sum(saved[x] for x in children[node])
        if node:
            children[node[:-1]].add(node)
            saved[node] += (len(ids) - 1) * len(node[-1][1].encode())
        ends = ",".join(str(c) for c in sorted(ids) if whole[c] == node)
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest(), node[-1] if node else None,
        )
    return own, out


@pytest.fixture()
def many_tasks(spark):
    """Small shuffles stay dealt out over all partitions, so that long conversations run over several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_forked_conversations_equal_a_plain_trie(spark, many_tasks):
    rng = random.Random(11)
    # Made-up chat turns: few different ones, so that conversations share beginnings.
    said = [("user", "hello"), ("user", "hellö"), ("assistant", "yes"), ("assistant", ""), (None, None)]
    turns = []
    for conv in range(-3, 40):
        length = 300 if conv in (7, 8) else rng.randint(1, 6)
        turns += [(conv, t, *(said[0] if length == 300 else rng.choice(said))) for t in range(length)]
    turns += [(41, None, "user", "first"), (41, 0, "user", "hello"), (42, 3, None, "x"), (42, 3, None, "x"), (None, 0, "user", "lost")]
    # Forks of long ones, of one that has too few turns, of missing ones, and one that has no turn left.
    forks = [(1, 7, 250), (2, 7, 3), (3, 41, 9), (4, 99, 1), (42, 99, 2), (5, 5, 2), (6, 1, 0), (77, 1, 2), (None, 1, 1)]
    own, expected = _plain(turns, forks)
    got = prefix_trie(spark.createDataFrame(turns, _TURNS), spark.createDataFrame(forks, _FORKS)).collect()
    assert len(got) == len(expected)
    for r in got:
        last = own[r["source_conv"]][r["source_turn"] - 1] if r["depth"] else None
        facts = [r[c] for c in ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")]
        assert (*facts, last) == expected[r["conv_id"], r["depth"]]


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], _TURNS), spark.createDataFrame([], _FORKS)).collect() == []


def test_hashes_compose_in_any_grouping():
    a, b, c = (bytes([x]) * 16 for x in (1, 2, 3))
    none = bytes(16)
    ab = compose(4, a, 0, none, b)
    bc = compose(5, b, 0, none, c)
    assert compose(9, ab, 0, none, c) == compose(4, a, 0, none, bc)
    # A head put back in place of itself changes nothing.
    assert compose(4, a, 4, a, ab) == ab
