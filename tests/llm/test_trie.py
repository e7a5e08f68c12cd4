"""The conversation trie against a dictionary of all prefixes."""

import hashlib
import random
from collections import defaultdict

from tallyclock.llm.trie import prefix_names, prefix_trie, with_turns

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>, name string, depth int"


def conversations(spark, rows):
    """Conversations with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], CONVERSATIONS)


def slow_trie(rows):
    turns = {i: tuple((r or "", t or "") for r, t in ts or []) for i, ts in rows if i is not None}
    members, children = defaultdict(list), defaultdict(list)
    for i in sorted(turns):
        for depth in range(len(turns[i]) + 1):
            members[turns[i][:depth]].append(i)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(i) for i in members[node] if turns[i] == node)
        parent = members[node[:-1]][0] if node else None
        found.append((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def trie(spark, rows):
    return sorted((tuple(r) for r in prefix_trie(conversations(spark, rows)).collect()), key=str)


def test_matches_a_dictionary_of_prefixes(spark):
    """The turns are made up for the test."""
    rng = random.Random(8)
    turns = [("user", "hi"), ("user", "hi "), ("assistant", "hi"), (None, None), ("", ""), ("user", "naïve 🙂"), ("userh", "i")]
    rows = [(i, [rng.choice(turns[: 2 + i % 6]) for _ in range(rng.randrange(12))]) for i in range(-3, 300)]
    rows += [(70_000 + i, rows[40][1]) for i in range(500)]
    rows += [(900, None), (901, []), (None, [("user", "lost")])]
    rows += [(1000 + i, [("user", "on")] * n) for i, n in enumerate((1, 63, 64, 65, 150))]
    assert trie(spark, rows) == slow_trie(rows)


def test_small_tries(spark):
    assert trie(spark, []) == []
    assert trie(spark, [(5, None)]) == slow_trie([(5, None)])
    assert trie(spark, [(5, [("a", "b")]), (5, [("a", "b")])]) == slow_trie([(5, [("a", "b")])])


def test_long_texts(spark):
    rows = [(i, [("user", "long " * 100_000), ("user", str(i % 2))]) for i in range(4)]
    assert trie(spark, rows) == slow_trie(rows)


def test_names_do_not_depend_on_length():
    turns = [bytes([i]) * 16 for i in range(40)]
    names = prefix_names(turns, b"", 64)
    assert len(set(names)) == 40
    assert all(prefix_names(turns[:n], b"", 1 << n.bit_length()) == names[:n] for n in range(40))


def test_turns_in_order(spark):
    """The turns are made up for the test."""
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, None, None), (1, 1, "x", "b"), (2, 1, "user", "d")]
    found = dict(with_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect())
    assert [tuple(t) for t in found[1]] == [("user", "a"), ("", ""), ("x", "b"), ("user", "c")]
    assert [tuple(t) for t in found[2]] == [("user", "d")]
