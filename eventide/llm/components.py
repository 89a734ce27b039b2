"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import new_run_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``: long, not null).

    In each step every node moves to the neighbour, or itself, that comes first in an order
    drawn anew, and the links move along.  The graph shrinks by a constant factor a step,
    long chains included, until no link is left.  ``component`` is one node of each.
    """
    folder = new_run_dir(links.sparkSession, "components")
    left = write_table(links.select("a", "b").where("a <> b").distinct(), f"{folder}/links-0")
    moves: list[DataFrame] = []
    while not left.isEmpty():
        step = len(moves)
        order = lambda node: F.struct(F.xxhash64(node, F.lit(step)), F.col(node).alias("node"))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(order("b")).alias("other")).select(
            F.col("a").alias("node"), F.least(order("a"), F.col("other"))["node"].alias("target")
        )
        moved = write_table(first, f"{folder}/moves-{step}")
        for end in ("a", "b"):
            target = moved.select(F.col("node").alias(end), F.col("target").alias(f"new_{end}"))
            left = left.join(target, end)
        left = left.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        left = write_table(left.where("a <> b").distinct(), f"{folder}/links-{step + 1}")
        moves.append(moved)
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[0].select("node", F.col("target").alias("component"))
    for moved in moves[1:]:
        later = moved.select(F.col("node").alias("component"), "target")
        found = found.join(later, "component", "left").select("node", F.coalesce("target", "component").alias("component"))
    return found
