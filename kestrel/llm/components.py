"""Connected components of a graph given as links, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b: long) reaches: node, label.

    In each round a node takes the smallest label among its neighbours and then its label's own label.
    The second step halves long chains, so few rounds are needed. Every round is saved, so neither the
    plan nor a recovery grows. Rounds end when no label changes.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        heard = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("heard"))
        )
        nearer = labels.join(heard, "node").select("node", F.col("label").alias("old"), F.least("label", "heard").alias("via"))
        onward = labels.select(F.col("node").alias("via"), F.col("label").alias("next"))
        moved = nearer.join(onward, "via", "left").select("node", "old", F.least("via", F.coalesce("next", "via")).alias("label")).checkpoint()
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels
