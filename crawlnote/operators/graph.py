"""Category-graph walks as iterated frontier joins.

A category graph is a table of edges ``(wiki, parent, child)`` between
categories.  :func:`walk` starts from root categories tagged with a label and
descends level by level to a fixed depth: each round joins the frontier to the
edges, drops skipped categories, and removes ``(label, category)`` pairs
already visited with a left anti join, so cycles terminate and every pair keeps
its shortest depth.  The number of rounds is bounded by the depth, each round
is a shuffle join over the graph, and no part of the graph is collected.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlnote.session import ensure_checkpoint_dir


def walk(edges: DataFrame, roots: DataFrame, max_depth: int, skip: Sequence[str] = (),
         checkpoint: bool = True, mark: Sequence[str] = ()) -> DataFrame:
    """Categories reachable from each root within ``max_depth`` levels.

    ``edges``: ``wiki, parent, child``; ``roots``: ``wiki, label, category``
    (depth 1).  Returns ``wiki, label, category, depth`` with the shortest
    depth of every reachable ``(wiki, label, category)``.  Categories in
    ``skip`` are never entered at any depth.

    Categories in ``mark`` are entered, and everything below them is told apart: the
    result then has a column ``marked``, true for what is reached through one of them,
    and a row for either way if there are both.

    With ``checkpoint`` each round's visited set is checkpointed to the
    session's checkpoint folder, so later rounds start from stored data
    instead of re-running every earlier round, and a lost executor only
    costs the current round.
    """
    skip = list(skip)
    if checkpoint:
        ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select("wiki", "parent", "child").distinct()
    if skip:
        e = e.where(~F.col("child").isin(*skip))
    start = roots.select("wiki", "label", "category").distinct()
    if skip:
        start = start.where(~F.col("category").isin(*skip))
    state = ["wiki", "label", "category"]
    if mark:
        state.append("marked")
        start = start.withColumn("marked", F.col("category").isin(*mark))
    visited = start.withColumn("depth", F.lit(1))
    frontier = start
    for depth in range(2, max_depth + 1):
        step = frontier.withColumnRenamed("category", "parent").join(e, ["wiki", "parent"]).withColumnRenamed("child", "category")
        if mark:
            step = step.withColumn("marked", F.col("marked") | F.col("category").isin(*mark))
        frontier = step.select(*state).distinct().join(visited, state, "left_anti")
        visited = visited.unionByName(frontier.withColumn("depth", F.lit(depth)))
        if checkpoint and depth < max_depth:
            visited = visited.checkpoint()
            frontier = visited.where(F.col("depth") == depth).drop("depth")
    return visited


def members_of(reached: DataFrame, articles: DataFrame) -> DataFrame:
    """Articles of reached categories: ``wiki, label, article, depth`` with the
    smallest depth at which any reached category lists the article.
    ``articles``: ``wiki, category, title``."""
    a = articles.select("wiki", "category", F.col("title").alias("article")).distinct()
    j = reached.join(a, ["wiki", "category"])
    return j.groupBy("wiki", "label", "article").agg(F.min("depth").cast("int").alias("depth"))
