"""Order-dependent columns without passing a whole table through one task.

Rows are cut into blocks that follow the order.  Running totals are taken
inside every block and then lifted by the totals of the earlier blocks,
a table of one row per block.  A key that holds most rows is thus spread
over its blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.session import work_dir

NULL_KEY = -(2**63)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back, so later steps don't recompute it."""
    path = work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    setting = str(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return int(setting) if setting.isdigit() else 200


def with_blocks(df: DataFrame, key: str, blocks: int | None = None, name: str = "_block") -> DataFrame:
    """Number blocks of similar size along the integer column ``key`` (NULL first).

    Cuts are approximate quantiles, fixed when this is called, so every use
    of the result puts a row in the same block.  Equal keys share a block.
    """
    from pyspark.ml.feature import Bucketizer

    n = blocks or 4 * shuffle_partitions(df)
    position = F.coalesce(F.col(key), F.lit(NULL_KEY)).cast("double")
    found = df.select(
        F.percentile_approx(position, [i / n for i in range(1, n)] or [0.5], 10 * n).alias("cuts")
    ).first()
    splits = [float("-inf"), *sorted(set(found["cuts"] or [0.0])), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="_position", outputCol=name, handleInvalid="keep")
    return cut.transform(df.withColumn("_position", position)).drop("_position").withColumn(name, F.col(name).cast("int"))


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on equal ``keys``, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def with_running_total(
    df: DataFrame, amount: Column, by: Sequence[str], block: str, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all earlier rows of the same ``by`` columns.

    ``block`` must grow with the order.  The first row gets 0.
    """
    rows = df.withColumn("_amount", amount.cast("long"))
    inside = Window.partitionBy(*by, block).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        rows.groupBy(*by, block)
        .agg(F.sum("_amount").alias("_total"))
        .select(*[F.col(c).alias(f"_of_{c}") for c in (*by, block)], F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    )
    matches = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*by, block)]
    return (
        rows.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .join(totals, reduce(lambda a, b: a & b, matches))
        .withColumn(name, F.col("_inside") + F.col("_before"))
        .drop("_amount", "_inside", "_before", *[f"_of_{c}" for c in (*by, block)])
    )
