import hashlib
import random

from pitchside.llm.prefix_tree import end_digests, prefix_nodes

SCHEMA = "conv_id long, turns array<struct<role: string, text: string, depth: int>>, node string"


def brute_force(conversations):
    """The tree by listing every beginning of every conversation."""
    members = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    rows, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        children = [n for n in members if n and n[:-1] == node]
        leaves[node] = sum(leaves[c] for c in children) or 1
        saved[node] = sum(saved[c] for c in children) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        parent = members[node[:-1]][0] if node else None
        rows.add((len(node), members[node][0], parent, len(members[node]), len(children), leaves[node], saved[node]))
    ends = {}
    for conv_id, turns in sorted(conversations.items()):
        ends.setdefault(turns, []).append(str(conv_id))
    return rows, {hashlib.sha256(",".join(ids).encode()).hexdigest() for ids in ends.values()}


def table(spark, conversations):
    return spark.createDataFrame([(i, [(*t, 1) for t in turns], "other column") for i, turns in conversations.items()], SCHEMA)


def check(spark, conversations):
    rows, digests = brute_force(conversations)
    given = table(spark, conversations)
    found = prefix_nodes(given).collect()
    assert len(found) == len(rows) == len({r.node for r in found})
    assert {tuple(r)[1:] for r in found} == rows
    ends = end_digests(given).collect()
    assert len(ends) == len(digests) and {r.ends_sha256 for r in ends} == digests
    assert {r.node for r in ends} <= {r.node for r in found}


def test_tree_of_random_conversations_equals_brute_force(spark):
    draw = random.Random(2)
    turns = [("user", "a"), ("user", "né𝄞"), ("assistant", "a"), ("", "")]
    check(spark, {i: tuple(draw.choices(turns, k=draw.randint(0, 5))) for i in range(120)})


def test_long_conversations_copies_and_conversations_without_turns(spark):
    long = tuple(("user", f"turn {i}") for i in range(700))
    conversations = {1: (), 2: (), 3: long, 4: long, 5: long[:300], 6: long[:300] + (("user", "else"),)}
    conversations |= {i: (("user", "hello"),) for i in range(100, 400)}
    check(spark, conversations)


def test_nulls_count_as_empty_and_no_conversations_give_no_nodes(spark):
    given = spark.createDataFrame([(1, None, ""), (2, [(None, None, 1)], ""), (3, [("", "", 2)], "")], SCHEMA)
    assert {tuple(r)[1:] for r in prefix_nodes(given).collect()} == {(0, 1, None, 3, 1, 1, 0), (1, 2, 1, 2, 0, 1, 0)}
    assert prefix_nodes(given.limit(0)).count() == 0 and end_digests(given.limit(0)).count() == 0
