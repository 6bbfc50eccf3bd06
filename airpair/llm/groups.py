"""Connected groups of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpair.llm.common import release, saved


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and the smallest ``group`` node that it reaches, for every node of ``links`` (columns ``a``, ``b``).

    Each pass takes the least label among a node's neighbours and then that
    label's own label, until nothing changes; long chains shrink by half or
    more.  Only the number of changes reaches the driver.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("group")))
    held = labels
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("group").alias("low"))
        lower = labels.join(near, labels.node == near.a).select("node", F.least("group", "low").alias("next"), F.col("group").alias("was"))
        of_next = labels.select(F.col("node").alias("next"), F.col("group").alias("beyond"))
        moved = saved(lower.join(of_next, "next").select("node", F.least("next", "beyond").alias("group"), "was"))
        release(held)
        labels, held = moved.select("node", "group"), moved
        if moved.where(F.col("group") != F.col("was")).isEmpty():
            release(both)
            return labels
