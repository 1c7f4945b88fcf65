"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorledger.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Columns id and component (the smallest id reachable) of every id in columns a and b.

    Every id takes the smallest component among its neighbours, then that component's own, so
    that labels travel twice as far in each round. Each round is written before the next.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = keep(both, "links")
    labels = keep(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        hooked = labels.join(near, F.col("id") == F.col("a")).select("id", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        of_next = labels.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        moved = keep(hooked.join(of_next, "next").select("id", F.least("next", "beyond").alias("component"), "old"), "labels")
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return labels
