"""Graph traversal with grouped minima and joins, over links or over memberships.

* ``link_components``: connected components of a table of links.
* ``connected_components``: components of a membership table (node, group), e.g.
  (actor, movie), where nodes that share a group are linked.
* ``bfs_hops``: distances from one source node over a membership table,
  expanding the frontier through groups not yet visited.

No operator materialises every pair of a group's members: that is quadratic in
the group's size, and one hot group could hold a third of all rows.  Memberships
are links between a node and its group instead, so the work per round is linear
in the table.

Components are found by star contraction.  Each round points every node at the
smallest neighbour of its neighbours, first over its larger neighbours and then
over its smaller ones, until every component is a star around its smallest
member.  Long chains shrink geometrically.  A hub with very many links is the
small side of a join whose large side adaptive execution splits.

Each round's result is written with ``DataFrame.checkpoint()`` (reliable, to
``spark.checkpoint.dir``), which cuts the lineage so a lost executor recomputes
at most one round, and the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another; ``component`` is the smallest node reachable.

    Links with a null end and links of a node to itself are left out.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    stars = stars.distinct().checkpoint()
    while True:
        both = stars.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
            stars.select(F.col("high").alias("node"), F.col("low").alias("other"))
        )
        nearest = both.groupBy("node").agg(F.min("other").alias("least")).select(
            F.col("node").alias("low"), F.least("node", "least").alias("least")
        )
        linked = stars.join(nearest, "low").select("high", F.col("least").alias("low")).distinct()
        lowest = linked.groupBy("high").agg(F.min("low").alias("least"))
        moved = linked.join(lowest, "high").select(
            F.explode(
                F.array(
                    F.struct(F.col("high"), F.col("least").alias("low")),
                    F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
                )
            ).alias("link")
        )
        stars = moved.select("link.*").where(F.col("high") != F.col("low")).distinct().checkpoint()
        several = stars.groupBy("high").count().where("count > 1").select("high")
        inner = stars.select(F.col("low").alias("high")).join(stars.select("high"), "high", "left_semi")
        if several.unionByName(inner).isEmpty():
            break
    roots = stars.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def connected_components(members: DataFrame, node: str, group: str) -> DataFrame:
    """``(node, component)`` where component is the smallest node id in the node's component.

    In the links between nodes and groups, nodes sort before groups, so the
    smallest member of a component is always a node.
    """
    known = members.where(F.col(node).isNotNull() & F.col(group).isNotNull())
    no_node, no_group = (F.lit(None).cast(members.schema[c].dataType) for c in (node, group))
    links = known.select(
        F.struct(F.lit(0).alias("kind"), F.col(node).alias("id"), no_group.alias("group")).alias("a"),
        F.struct(F.lit(1).alias("kind"), no_node.alias("id"), F.col(group).alias("group")).alias("b"),
    )
    found = link_components(links, "a", "b").where("node.kind = 0")
    return found.select(F.col("node.id").alias(node), F.col("component.id").alias("component"))


def bfs_hops(members: DataFrame, node: str, group: str, source) -> DataFrame:
    """``(node, hops)`` for every node reachable from ``source``; hops counts shared-group steps."""
    checkpoint_root(members.sparkSession)
    edges = members.select(node, group).where(F.col(node).isNotNull() & F.col(group).isNotNull()).distinct()
    edges = edges.checkpoint()
    hops = [edges.where(F.col(node) == F.lit(source)).select(node).distinct().withColumn("hops", F.lit(0)).checkpoint()]
    opened = [edges.limit(0).select(group)]
    while not hops[-1].isEmpty():
        groups = edges.join(hops[-1].select(node), node, "left_semi").select(group).distinct()
        opened.append(groups.join(reduce(DataFrame.unionByName, opened), group, "left_anti").checkpoint())
        reached = edges.join(opened[-1], group, "left_semi").select(node).distinct()
        visited = reduce(DataFrame.unionByName, hops).select(node)
        hops.append(reached.join(visited, node, "left_anti").withColumn("hops", F.lit(len(hops))).checkpoint())
    return reduce(DataFrame.unionByName, hops)
