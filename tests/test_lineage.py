from collections import deque
from datetime import datetime, timedelta

from tidewater.operators import lineage

SCHEMA = ("edge_id bigint, logged_at timestamp_ntz, source_bucket string, source_object string, "
          "target_bucket string, target_object string, transformation string")


def edges(spark, pairs):
    rows = [(i, datetime(2024, 1, 1) + timedelta(seconds=i), sb, so, tb, to, f"t{i}")
            for i, ((sb, so), (tb, to)) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(pairs, start, upstream=True):
    """Breadth-first search over plain Python sets: each edge at its smallest depth."""
    graph = {(s, t) for s, t in pairs if s[0] is not None and s[1] is not None}
    depth = {}
    frontier = deque([start])
    d = 0
    while frontier:
        d += 1
        nodes = set(frontier)
        step = [e for e in graph if (e[1] if upstream else e[0]) in nodes and e not in depth]
        for e in step:
            depth[e] = d
        frontier = deque({(e[0] if upstream else e[1]) for e in step})
    return depth


def node(n):
    return ("z", n)


def check(spark, pairs, start, upstream=True):
    cur = lineage.current_edges(edges(spark, pairs))
    fn = lineage.lineage_trace if upstream else lineage.lineage_impact
    got = {((r.source_bucket, r.source_object), (r.target_bucket, r.target_object)): r.depth
           for r in fn(cur, *start).collect()}
    assert got == brute_force(pairs, start, upstream)
    return got


def test_chain_diamond_cycle_and_self_loop(spark):
    a, b, c, d, e = map(node, "abcde")
    pairs = [(a, b), (b, d), (a, c), (c, d), (d, e), (e, a), (b, b), ((None, None), e), (a, b)]
    got = check(spark, pairs, e)
    assert got[(d, e)] == 1 and got[(b, d)] == 2 and got[(a, b)] == 3 and got[(e, a)] == 4
    check(spark, pairs, a, upstream=False)


def test_unknown_target_and_ordering(spark):
    a, b, c = map(node, "abc")
    cur = lineage.current_edges(edges(spark, [(a, b), (b, c)]))
    assert lineage.lineage_trace(cur, "z", "nowhere").count() == 0
    assert [r.depth for r in lineage.lineage_trace(cur, "z", "c").collect()] == [2, 1]


def test_current_edges_keep_latest_logging(spark):
    rows = [(1, datetime(2024, 1, 1), "s", "x", "t", "y", "old"), (2, datetime(2024, 1, 2), "s", "x", "t", "y", "new"),
            (3, datetime(2024, 1, 2), None, None, "t", "y", "a"), (4, datetime(2024, 1, 2), None, None, "t", "y", "b")]
    out = {(r.source_bucket, r.transformation): r.times_logged
           for r in lineage.current_edges(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {("s", "new"): 2, (None, "b"): 2}


def test_random_graph_matches_breadth_first_search(spark):
    import random
    rng = random.Random(7)
    nodes = [node(f"n{i}") for i in range(30)]
    pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(120)]
    check(spark, pairs, nodes[0])
    check(spark, pairs, nodes[1], upstream=False)
