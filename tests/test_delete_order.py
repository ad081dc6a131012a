"""The order of deletion against a plain walk over every path."""

import os
import random
from datetime import datetime

import pytest

from tidewater.operators import catalog, graph
from tidewater.plans import jobs

EDGES = "source_bucket string, source_object string, target_bucket string, target_object string"


def descendants(edges):
    """All nodes that each node leads to over one or more edges."""
    out = {}
    for start in {node for edge in edges for node in edge}:
        seen, todo = set(), [start]
        while todo:
            at = todo.pop()
            new = {b for a, b in edges if a == at} - seen
            seen |= new
            todo += new
        out[start] = seen
    return out


def expected(expired, edges):
    """Step of each expired dataset without live descendants; expired maps datasets to true or false."""
    below = descendants(edges)
    listed = {node for node, gone in expired.items() if gone and all(expired.get(other, True) for other in below.get(node, ()))}
    steps = {}

    def step(node):
        if node not in steps:
            later = {other for other in below.get(node, set()) & listed if node not in below[other]}
            steps[node] = 1 + max(map(step, later), default=0)
        return steps[node]

    return {node: step(node) for node in listed}


@pytest.mark.parametrize("seed", [0])
def test_steps_match_a_plain_walk(spark, seed):
    draw = random.Random(seed)
    names = [f"d{i}" for i in range(40)]
    edges = [(draw.choice(names), draw.choice(names)) for _ in range(42)] + [("d1", "d1"), ("x", "y"), ("y", "z"), ("z", "x"), ("z", "w"), ("w", "v"), ("v", "w")]
    expired = {name: draw.random() < 0.9 for name in names[:34]} | {"x": True, "y": True, "w": True}
    expiry = spark.createDataFrame([("zone", name, datetime(2026, 1, 1), gone) for name, gone in expired.items()], "source_bucket string, object_name string, expires_at timestamp_ntz, expired boolean")
    lineage = spark.createDataFrame([("zone", a, "zone", b) for a, b in edges] + [(None, None, "zone", "d2"), ("zone", None, "zone", "d3")], EDGES)
    got = {row.object_name: row.delete_step for row in catalog.retention_delete_order(expiry, lineage).collect()}
    assert got == expected(expired, edges) and got["x"] == got["y"] == got["w"] + 1


def test_strong_components_match_mutual_reach(spark):
    draw = random.Random(8)
    edges = [(draw.randrange(30), draw.randrange(30)) for _ in range(45)]
    below = descendants(edges)
    got = {}
    for row in graph.strong_components(spark.createDataFrame(edges, "near int, far int")).collect():
        got.setdefault(row.root, set()).add(row.node)
    want = {frozenset(b for b in below[a] if a in below[b]) | {a} for a in below}
    assert {frozenset(group) for group in got.values()} == {group for group in want if len(group) > 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogued_datasets_match_a_plain_walk(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("this copy of the tables is not there")
    expired = {(r.source_bucket, r.object_name): r.expired for r in jobs.retention_expiry(spark, tables).collect()}
    edges = {((r.source_bucket, r.source_object), (r.target_bucket, r.target_object)) for r in jobs.lineage_current_edges(spark, tables).collect() if None not in (r.source_bucket, r.source_object)}
    got = {(r.source_bucket, r.object_name): r.delete_step for r in jobs.retention_delete_order(spark, tables).collect()}
    assert got == expected(expired, edges) and got
