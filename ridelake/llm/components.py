"""Connected components of a large graph, as a loop of Spark joins.

Edges are re-tied to ever smaller nodes in two alternating steps until all
nodes of a component hang on its smallest one.  Minimums are combined
before each shuffle.  Each round's edges are written to the shared working
folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.ordering import stored


def _tied(pairs: DataFrame, own: bool) -> DataFrame:
    """Tie every ``v`` next to ``u`` to the smallest node around ``u``; with ``own``, ``u`` too."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    tied = pairs.join(least, "u").select(F.col("v").alias("a"), F.col("least").alias("b"))
    if own:
        tied = tied.unionByName(least.select(F.col("u").alias("a"), F.col("least").alias("b")))
    return tied.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for edges ``a, b`` of longs; the component is its smallest node."""
    tied = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    seen = None
    while True:
        both = tied.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(tied.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
        outward = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("least").alias("b"))
        inward = _tied(outward.distinct().select(F.col("a").alias("u"), F.col("b").alias("v")), own=True)
        tied = stored(inward, "components")
        state = tied.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return tied.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                tied.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
