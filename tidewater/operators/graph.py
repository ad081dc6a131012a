"""Components, reach and paths of very large graphs, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) of every node that isn't the least of its component; links are ``a`` and ``b``.

    In each round every root hooks onto its least linked root, chains of hooks
    are shortened by doubling, and links are carried over to the new roots.
    """
    ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    links = stored(links.select(*ordered).where("a < b").distinct(), "component-links")
    roots = None
    while not links.isEmpty():
        hooks = stored(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")), "component-hooks")
        while True:
            further = hooks.select(F.col("node").alias("root"), F.col("root").alias("beyond"))
            longer = hooks.join(further, "root", "left").select("node", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved"))
            longer = stored(longer, "component-hooks")
            hooks = longer.drop("moved")
            if longer.where("moved").isEmpty():
                break
        to = hooks.select(F.col("node").alias("root"), F.col("root").alias("new"))
        roots = hooks if roots is None else roots.join(to, "root", "left").select("node", F.coalesce("new", "root").alias("root")).unionByName(hooks)
        roots = stored(roots, "component-roots")
        for side in ("a", "b"):
            links = links.join(to.withColumnRenamed("root", side), side, "left").withColumn(side, F.coalesce("new", side)).drop("new")
        links = stored(links.where("a <> b").select(*ordered).distinct(), "component-links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots


def reached(edges: DataFrame, seeds: DataFrame, max_distance: int | None = None) -> DataFrame:
    """Every node that a seed leads to, with the fewest edges to it: ``node``, ``mark``, ``distance``.

    ``edges`` has the columns ``near`` and ``far``, seeds ``node`` and ``mark``.
    A seed itself counts only when a cycle leads back to it.  Each (node, mark)
    is walked from once, so cycles end, and each hop stores its new nodes only.
    """
    edges = stored(edges.select("near", "far").distinct(), "graph-edges")
    frontier, found, distance = stored(seeds.select("node", "mark").distinct(), "graph-seeds"), None, 0
    while max_distance is None or distance < max_distance:
        distance += 1
        following = edges.join(frontier.withColumnRenamed("node", "near"), "near").select(F.col("far").alias("node"), "mark").distinct()
        if found is not None:
            following = following.join(found, ["node", "mark"], "left_anti")
        frontier = stored(following, "graph-nodes")
        if frontier.isEmpty():
            break
        new = frontier.withColumn("distance", F.lit(distance))
        found = new if found is None else found.unionByName(new)
    return frontier.where("false").withColumn("distance", F.lit(0)) if found is None else found


def strong_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) of every node that lies on a cycle with another one; edges are ``near`` and ``far``.

    Nodes that no cycle can pass are trimmed first.  Then each node takes the
    greatest name among the nodes that lead to it; those that lead back to the
    node of that name, through nodes that took it too, are one component.  It
    leaves the graph, and the rest goes round again.
    """
    edges = stored(edges.select("near", "far").where("near <> far").distinct(), "graph-edges")
    found = edges.select(F.col("near").alias("node"), F.col("near").alias("root")).limit(0)
    while True:
        held = edges.count()
        while held:
            edges = edges.join(edges.select(F.col("far").alias("near")).distinct(), "near", "left_semi").join(edges.select(F.col("near").alias("far")).distinct(), "far", "left_semi")
            edges = stored(edges, "cyclic-edges")
            before, held = held, edges.count()
            if held == before:
                break
        if not held:
            return found
        names = stored(edges.select(F.col("near").alias("node"), F.col("near").alias("name")).distinct(), "greatest-names")
        while True:
            passed = edges.join(names.withColumnRenamed("node", "near"), "near").groupBy(F.col("far").alias("node")).agg(F.max("name").alias("passed"))
            names = stored(names.drop("changed").join(passed, "node", "left").select("node", F.greatest("name", "passed").alias("name"), (F.col("passed") > F.col("name")).alias("changed")), "greatest-names")
            if names.where("changed").isEmpty():
                break
        near, far = (names.select(F.col("node").alias(side), F.col("name").alias(f"{side}_name")) for side in ("near", "far"))
        alike = edges.join(near, "near").join(far, "far").where("near_name = far_name").select(F.col("far").alias("near"), F.col("near").alias("far"))
        roots = names.where("node = name").select("node", F.col("node").alias("mark"))
        component = stored(reached(alike, roots).select("node", F.col("mark").alias("root")), "strong-component")
        found = found.unionByName(component)
        gone = component.select("node").unionByName(roots.select("node")).distinct()
        for side in ("near", "far"):
            edges = edges.join(gone.withColumnRenamed("node", side), side, "left_anti")
        edges = stored(edges, "graph-edges")


def longest_paths(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """(``node``, ``steps``) of every node of ``weights``: the greatest sum of weights on a path from it; no cycles are allowed.

    Each round looks one edge further, so there are as many as the longest path has edges.
    """
    edges = stored(edges.select("near", "far").distinct(), "graph-edges")
    steps = stored(weights.select("node", "weight", F.col("weight").alias("steps")), "path-steps")
    while True:
        beyond = edges.join(steps.select(F.col("node").alias("far"), "steps"), "far").groupBy(F.col("near").alias("node")).agg(F.max("steps").alias("beyond"))
        longer = steps.join(beyond, "node", "left").select("node", "weight", (F.col("weight") + F.coalesce("beyond", F.lit(0))).alias("longer"), "steps")
        longer = stored(longer, "path-steps")
        steps = longer.select("node", "weight", F.col("longer").alias("steps"))
        if longer.where("longer <> steps").isEmpty():
            return steps.select("node", "steps")
