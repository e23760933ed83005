"""Connected components of a link table, and groups looked up by key, on Spark throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrodata.session import shared_dir


# A key with more than this share of all rows is looked up by broadcast; there are at most 1,000.
FREQUENT_SHARE = 0.001


def look_up(rows: DataFrame, named: DataFrame, key: str, total: int) -> DataFrame:
    """Add the columns of `named` to `rows`, by `key`, also if a few keys hold most of the rows.

    `named` has one row for every key of `rows`, with `n`, the number of its rows;
    `total` is the number of all rows. Rows with a frequent key stay where they are.
    Both tables are read twice, so they should be stored.
    """
    frequent = F.broadcast(named.where(F.col("n") > total * FREQUENT_SHARE).drop("n"))
    return rows.join(frequent, key).unionByName(
        rows.join(frequent, key, "left_anti").join(named.drop("n"), key))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    `links` has two integer columns, `a` and `b`. Returns (node, component).
    Alternates the large-star and small-star steps: each node's neighbours are
    tied to the smallest of them, until nothing changes. That takes about
    log(n) rounds even for long chains. A minimum is taken before rows move, so
    a node with very many links is no single task's work. Each round is
    checkpointed to the shared folder.
    """
    shared_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("centre"), F.least("a", "least").alias("least"))
        large = (both.where("b > a").join(least, F.col("a") == F.col("centre"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("centre"), "least")
        small = (large.join(low, F.col("a") == F.col("centre")).select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").union(low.select("centre", "least")))
        edges = small.distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
