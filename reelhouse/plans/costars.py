"""The co-star graph: actors linked when credited in the same existing movie.

Only credits whose movie exists count, and repeated credit rows count once.
Traversals run on the (actor, movie) membership table without building
actor-to-actor edges; see ``reelhouse.operators.graph``.  Frequent pairs are
counted by ``reelhouse.operators.overlap``, which pairs up the casts of movies
but avoids it for very large ones.  ``FREQUENT_COSTAR_PAIRS_SQL`` is the plain
self-join statement of the same result, used as the test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.graph import bfs_hops, connected_components
from reelhouse.operators.overlap import pairs_sharing_at_least
from reelhouse.sources.tables import read_table


def existing_credits(actor: DataFrame, movie: DataFrame) -> DataFrame:
    """Distinct (actor_id, movie_id) credits whose movie exists."""
    films = movie.select(F.col("id").alias("movie_id"))
    return actor.select("actor_id", "movie_id").join(films, "movie_id", "left_semi").distinct()


def costar_components(actor: DataFrame, movie: DataFrame) -> DataFrame:
    """Each credited actor with the smallest actor id of their connected component."""
    return connected_components(existing_credits(actor, movie), "actor_id", "movie_id")


def costar_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return costar_components(read_table(spark, folder, "actor"), read_table(spark, folder, "movie"))


def costar_distance(actor: DataFrame, movie: DataFrame, source: str = "P0") -> DataFrame:
    """Least number of shared-movie steps from ``source`` to every actor reachable from it."""
    hops = bfs_hops(existing_credits(actor, movie), "actor_id", "movie_id", source)
    return hops.select("actor_id", F.col("hops").cast("int").alias("hops"))


def costar_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    return costar_distance(read_table(spark, folder, "actor"), read_table(spark, folder, "movie"))


def frequent_costar_pairs(actor: DataFrame, movie: DataFrame, min_shared: int = 3) -> DataFrame:
    """Pairs of actors (``actor_a < actor_b``) credited together in at least ``min_shared`` movies."""
    pairs = pairs_sharing_at_least(existing_credits(actor, movie), "actor_id", "movie_id", min_shared)
    return pairs.select(F.col("a").alias("actor_a"), F.col("b").alias("actor_b"), F.col("shared").alias("num_shared"))


def frequent_costar_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_costar_pairs(read_table(spark, folder, "actor"), read_table(spark, folder, "movie"))


FREQUENT_COSTAR_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT actor_id, movie_id FROM actor WHERE movie_id IN (SELECT id FROM movie))
SELECT x.actor_id AS actor_a, y.actor_id AS actor_b, count(*) AS num_shared
FROM c x JOIN c y ON x.movie_id = y.movie_id AND x.actor_id < y.actor_id
GROUP BY x.actor_id, y.actor_id HAVING count(*) >= 3
"""
