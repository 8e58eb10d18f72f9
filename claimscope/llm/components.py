"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.storage import delete_own_folder, run_folder, write_table


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The lowest node of each linked node's component, as (`node`, `root`).

    `links` has the columns `low` and `high`. Nodes without a link to another
    don't appear. Alternates two steps until nothing changes: each node hands
    its higher neighbours to its lowest neighbour, then its lower ones. Both
    are a minimum per node and a join with it, so no node's neighbours are
    gathered. The minima are stored before the join, so that Spark can split
    the links of a node that has very many.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    ordered = links.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
    links = write_table(ordered.where("low < high").distinct(), f"{folder}/links")
    before, turn = None, 0
    while (state := _state(links)) != before:
        before = state
        turn += 1
        both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
            links.select(F.col("high").alias("node"), F.col("low").alias("other"))
        )
        lowest = both.groupBy("node").agg(F.min("other").alias("least"))
        lowest = write_table(lowest.select("node", F.least("node", "least").alias("least")), f"{folder}/higher-{turn}")
        handed = both.where("other > node").join(lowest, "node").select(F.col("least").alias("low"), F.col("other").alias("high"))
        links = write_table(handed.where("low < high").distinct(), f"{folder}/links-{turn}a")

        lowest = links.groupBy("high").agg(F.min("low").alias("least"))
        lowest = write_table(lowest, f"{folder}/lower-{turn}")
        handed = links.join(lowest, "high").select(F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        links = write_table(handed.where("low < high").distinct(), f"{folder}/links-{turn}b")
        for done in ("links" if turn == 1 else f"links-{turn - 1}b", f"higher-{turn}", f"links-{turn}a", f"lower-{turn}"):
            delete_own_folder(spark, f"{folder}/{done}")
    roots = links.groupBy("high").agg(F.min("low").alias("root")).select(F.col("high").alias("node"), "root")
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
