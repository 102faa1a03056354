"""The prefix tree against one built from every opening of every conversation."""

import hashlib
import random

import pytest

from tickwatch.llm import prefix_trie as pt


def expected(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in under), sum(n not in parents for n in under),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up(count):
    """Invented conversations over few texts, so that openings are shared."""
    pick = random.Random(4)
    texts = ["", "hi", "héllo", "what is it?", "no"]
    found = {i * 37 - 200: [(pick.choice(["user", "bot"]), pick.choice(texts)) for _ in range(pick.randrange(7))]
             for i in range(count)}
    return found | {9000 + i: [("user", "same"), ("bot", "again")] for i in range(40)} | {
        9500: [("user", f"turn {i}") for i in range(50)]}


@pytest.mark.parametrize("cells, many", [(1 << 22, 1000), (16, 3)])
def test_equals_all_openings(spark, monkeypatch, cells, many):
    monkeypatch.setattr(pt, "MANY_CHILDREN", many)
    conversations = made_up(150)
    table = spark.createDataFrame(list(conversations.items()), "conv_id long, turns array<struct<role:string,text:string>>")
    found = pt.prefix_trie(table.repartition(5), pt.SketchRules(cells=cells, slice=16))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == expected(conversations)


def test_turns_in_order(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 1, "user", "c"), (1, 1, "bot", "z"), (None, 1, "user", "x"),
            (1, 1, "bot", "z")]
    found = pt.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in found] == [
        (1, [("", ""), ("bot", "z"), ("bot", "z"), ("user", "c"), ("user", "b")])]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")
    assert pt.prefix_trie(none).count() == 0
