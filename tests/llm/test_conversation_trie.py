"""The conversation trie against a plain one built from dictionaries."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from clickpath.llm import conversation_trie
from clickpath.llm.conversation_trie import SlotTable, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, without_turns=()):
    turns = defaultdict(list, {c: [] for c in without_turns})
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
        ends[path].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[k] for k in children[node])
    digest = lambda node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
    return sorted(
        ((m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n], digest(n)) for n, m in members.items()),
        key=lambda r: r[:2],
    )


def some_turns():
    """Invented chats: shared openings, repeated and null turns, equal conversations, one long conversation."""
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi there", "a b c", "", None]), "x") for c in range(60) for t in range(rng.randint(1, 5))]
    rows += [(70 + k, t, "user", f"w{t} more", "x") for k in range(5) for t in range(3)]
    rows += [(3, 0, "user", "hi there", "x")] * 2 + [(3, None, "user", "late", "x")]
    return rows + [(80, t, "user", f"turn {t // 2}", "x") for t in range(60)]


@pytest.mark.parametrize(("stretch", "shard_rows", "ids"), [(4096, 1_000_000, 1 << 16), (4, 40, 8)])
def test_trie(spark, monkeypatch, stretch, shard_rows, ids):
    for name, value in (("STRETCH", stretch), ("SHARD_ROWS", shard_rows), ("_IDS", ids)):
        monkeypatch.setattr(conversation_trie, name, value)
    rows = some_turns()
    more = spark.createDataFrame([(1,), (500,), (501,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), more).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == plain_trie(rows, [500, 501])


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_distinct_and_verified():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    table = SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000])) == list(range(4000))
    assert (table.slots(keys[4000:]) == -1).all()
