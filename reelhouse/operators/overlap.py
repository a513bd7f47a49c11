"""Pairs of nodes that share at least ``k`` groups, counted without pairing up the members of hot groups.

Joining a membership table (node, group) with itself on the group emits every
pair of members of every group.  For small groups that is a few rows per
membership, and counting them is the cheapest way.  A movie holding a third of
all credits would alone produce a quadratic number of pairs, nearly all of which
share only that movie.  This operator finds the same pairs exactly:

1. Nodes with fewer than ``k`` groups, and groups with fewer than two such
   nodes, cannot take part and are dropped.
2. A group of more than ``common`` members is common.  Groups are ordered rarest
   first (by member count, then id).  A node's *tail* holds its last common
   groups in that order, ``k - 1`` at most; the rest is its *prefix*.  This is
   the prefix filtering of the All-Pairs / PPJoin similarity joins, applied to
   common groups only.
3. The groups in both prefixes are counted for each pair.  All other groups that
   two nodes share are in the tail of the node whose tail begins first.  So a
   pair can only reach ``k`` if its count reaches ``k`` less the longer tail, and
   a pair without tails is counted already.
4. For the pairs that are left, the groups of both tails are looked up among the
   memberships of common groups, which completes the count.

The ``k - 1`` most common groups of the whole table are in no prefix if they are
common, so the hottest groups are never paired up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root

COMMON = 1000
PAIRS_PER_TASK = 500_000


def prefix_counts(prefix: DataFrame, k: int, parts: int) -> DataFrame:
    """``(a, b, shared, tail)`` for pairs that may share ``k`` groups: groups in both prefixes, and the longer tail's length.

    ``prefix`` has ``(n, g, tail)``, where ``tail`` is the length of the node's tail.
    Pairs are many times the memberships that they come from, so both are dealt
    into ``parts`` parts by the number of pairs, not by the size of the input, and
    are counted after the shuffle only.  No task then has to spill.
    """
    dealt = prefix.repartition(parts, "g")
    left = dealt.select(F.col("n").alias("a"), "g", F.col("tail").alias("tail_a"))
    right = dealt.select(F.col("n").alias("b"), "g", F.col("tail").alias("tail_b"))
    pairs = left.join(right, "g").where(F.col("a") < F.col("b")).select("a", "b", F.greatest("tail_a", "tail_b").alias("tail"))
    counts = pairs.repartition(parts, "a", "b").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("shared"), F.max("tail").alias("tail")
    )
    return counts.where(F.col("shared") + F.col("tail") >= k)


def common_tails(hot: DataFrame, length: int) -> DataFrame:
    """``(n, groups)``: the last ``length`` groups of each node in ``hot``, which has ``(n, g, size)``."""
    rest, tails = hot.select("n", F.struct("size", "g").alias("rank")), None
    for _ in range(length):  # grouped maxima, so that no node's whole list of groups is gathered
        last = rest.groupBy("n").agg(F.max("rank").alias("rank")).checkpoint()
        rest = rest.join(last, ["n", "rank"], "left_anti")
        tails = last if tails is None else tails.unionByName(last)
    return tails.groupBy("n").agg(F.collect_list("rank.g").alias("groups"))


def pairs_sharing_at_least(members: DataFrame, node: str, group: str, k: int, common: int = COMMON) -> DataFrame:
    """``(a, b, shared)`` for nodes ``a < b`` with ``shared >= k`` distinct groups in common.

    Pairing up whole groups is avoided for those of more than ``common`` members;
    this changes the cost only, never the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    edges = members.select(F.col(node).alias("n"), F.col(group).alias("g")).where(
        F.col("n").isNotNull() & F.col("g").isNotNull()
    ).distinct()
    degree = edges.groupBy("n").agg(F.count(F.lit(1)).alias("deg"))
    edges = edges.join(degree.where(F.col("deg") >= k), "n", "left_semi")
    size = edges.groupBy("g").agg(F.count(F.lit(1)).alias("size"))
    checkpoint_root(members.sparkSession)
    edges = edges.join(size.where(F.col("size") >= 2), "g").select("n", "g", "size").checkpoint()
    pairs, most = edges.agg(F.sum(F.least(F.col("size"), F.lit(common))) / 2, F.max("size")).first()
    parts = int(pairs or 0) // PAIRS_PER_TASK + 1
    if k == 1 or (most or 0) <= common:
        return prefix_counts(edges.select("n", "g", F.lit(0).alias("tail")), k, parts).select("a", "b", "shared")

    hot = edges.where(F.col("size") > common)
    tails = common_tails(hot, k - 1).checkpoint()
    prefix = edges.join(tails, "n", "left").where(F.col("groups").isNull() | ~F.array_contains("groups", F.col("g")))
    counts = prefix_counts(prefix.select("n", "g", F.coalesce(F.size("groups"), F.lit(0)).alias("tail")), k, parts).checkpoint()

    some = counts.where("tail > 0").select("a", "b")
    asked = some.join(tails.select(F.col("n").alias("a"), F.col("groups").alias("of_a")), "a", "left").join(
        tails.select(F.col("n").alias("b"), F.col("groups").alias("of_b")), "b", "left"
    )
    both = F.array_union(F.coalesce("of_a", F.array()), F.coalesce("of_b", F.array()))
    found = asked.select("a", "b", F.explode(both).alias("g"))
    for end in ("a", "b"):
        found = found.join(hot.select(F.col("n").alias(end), "g"), [end, "g"], "left_semi")
    total = counts.select("a", "b", "shared").unionByName(found.select("a", "b", F.lit(1).cast("bigint").alias("shared")))
    return total.groupBy("a", "b").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= k)
