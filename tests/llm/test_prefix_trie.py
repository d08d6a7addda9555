"""The trie of conversations against brute force. All turns are made up for the test."""

import hashlib
import random

from hinterland.llm.jobs import conversation_prefixes

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string, node string"


def expected(conversations):
    """Every sequence of first turns with its figures, from all pairs of node and conversation."""
    paths = [(c, tuple((t[0] or "", t[1] or "") for t in turns or ())) for c, turns, *_ in conversations]
    nodes = sorted({path[:d] for _, path in paths for d in range(len(path) + 1)}, key=len)
    members = {n: [c for c, path in paths if path[: len(n)] == n] for n in nodes}
    out = []
    for node in nodes:
        below = [n for n in nodes if n[: len(node)] == node]
        inner = {n[:-1] for n in nodes if n}
        ends = sorted(c for c, path in paths if path == node)
        out.append(
            (
                min(members[node]),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(members[node]),
                sum(len(n) == len(node) + 1 for n in below),
                sum(n not in inner for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(out, key=repr)


def invented(count, seed):
    draw = random.Random(seed)
    turns = [("user", "hello"), ("user", "où ça?"), ("bot", "here"), ("bot", None), (None, "here")]
    rows = [(i, draw.choices(turns, k=draw.randrange(7)), "clash", None) for i in range(count)]
    copies = [(count + i, rows[3][1], None, None) for i in range(40)]
    return [*rows, *copies, (900, None, None, None), (901, [("user", "x")] * 300, None, None), (902, [("user", "x")] * 299, None, None)]


def test_equals_brute_force(spark):
    for seed in range(3):
        rows = invented(120, seed)
        frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
        assert sorted(map(tuple, conversation_prefixes(frame).collect()), key=repr) == expected(rows)


def test_nodes_reach_over_many_parts(spark):
    """With more parts than kinds of conversation, most nodes are put together from pieces."""
    adaptive, parts = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        rows = invented(60, 9)
        found = conversation_prefixes(spark.createDataFrame(rows, SCHEMA)).collect()
        assert sorted(map(tuple, found), key=repr) == expected(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_empty_table(spark):
    assert conversation_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0
