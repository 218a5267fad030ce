"""Connected components of a table of links, by rounds of star contraction.

Each round links every node to the smallest one near it, so chains shorten
fast and a component ends as a star around its smallest node. A round is a
grouped minimum and a join on the executors; its links go to the shared
checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelchurn.sources.storage import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for each linked node but the roots.

    ``links`` has two columns of one sortable type. Links with a null end and
    links of a node to itself are ignored. An empty table gives an empty one.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    stars = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint()
    before = None
    while before != (now := _digest(stars)):
        before = now
        stars = _contract(_contract(stars, larger=True), larger=False).checkpoint()
    return stars


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node that are larger (or else smaller) than it to its smallest neighbour."""
    if larger:
        sides = links.select(F.explode(F.array(
            F.struct(F.col("node").alias("at"), F.col("root").alias("to")),
            F.struct(F.col("root").alias("at"), F.col("node").alias("to")))).alias("side")).select("side.*")
    else:
        sides = links.select(F.col("node").alias("at"), F.col("root").alias("to"))
    smallest = sides.groupBy("at").agg(F.min("to").alias("low")).select("at", F.least("at", "low").alias("low"))
    moved = sides.join(smallest, "at")
    if larger:
        moved = moved.where(F.col("to") > F.col("at")).select(F.col("to").alias("node"), F.col("low").alias("root"))
    else:
        moved = moved.select(F.explode(F.array("at", "to")).alias("node"), F.col("low").alias("root"))
    return moved.where(F.col("node") != F.col("root")).distinct()


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes, to tell whether a round changed anything."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)
