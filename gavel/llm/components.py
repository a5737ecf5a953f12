"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.session import ensure_checkpoint_dir


# Links that are worth a partition of their own.
PARTITION_LINKS = 100_000


def _partitions(edges: DataFrame) -> int:
    """How many partitions links are held in: one a core, more once they hold ``PARTITION_LINKS`` each.

    Every task of a shuffle writes files of its own, so a few links in hundreds of
    partitions would take far more disk, round after round, than the links themselves.
    """
    return max(edges.sparkSession.sparkContext.defaultParallelism, -(-edges.count() // PARTITION_LINKS))


def _all_settled(edges: DataFrame, partitions: int) -> bool:
    """Whether every id hangs on one id only, and on none that hangs on another."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("hangs")).union(edges.select("b", F.lit(0)))
    places = ends.groupBy("id").agg(F.sum("hangs").alias("n"), F.min("hangs").alias("least")).coalesce(partitions)
    return not places.agg(F.count_if(F.expr("n > 1 or (n = 1 and least = 0)"))).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """Columns id and component (the smallest id reachable) for every id in ``links`` (a, b).

    Every round hangs each id's neighbours on its smallest neighbour, first the larger
    ones, then the smaller ones, until all ids hang on the smallest id of their
    component. The rounds grow with the logarithm of the longest path. Only the number of
    ids that do not hang there yet reaches the driver. Links with a null end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.where(F.col("a") > F.col("b")).distinct().checkpoint()
    n = _partitions(edges)
    edges = edges.coalesce(n)
    while not _all_settled(edges, n):
        # Larger neighbours of each id move to its smallest neighbour, or stay with the id itself.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select(F.col("a").alias("id"), F.least("a", "least").alias("least"))
        edges = edges.join(least, F.col("b") == F.col("id")).select("a", F.col("least").alias("b"))
        edges = edges.coalesce(n).distinct().coalesce(n)
        # Smaller neighbours of each id, and the id, move to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), "least")
        edges = moved.union(least).coalesce(n).distinct().toDF("a", "b").coalesce(n).checkpoint()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct().coalesce(n)
    )
