"""Small lookup tables (zones, payment types) kept as CSV seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators import quality
from ridelake.sinks.tables import write_table

ZONE_SEED = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

PAYMENT_SEED = T.StructType(
    [T.StructField("payment_type", T.IntegerType()), T.StructField("description", T.StringType())]
)


#: Spark gives this text to fields without a character, to tell them from quoted empty text.
NULL_MARK = "\x00"


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a seed CSV with a header in a fixed layout.

    Quoted text is kept exactly: ``N/A``, line breaks, outer blanks and empty
    text.  Only a field without any character, quotes included, is NULL.  Seeds are small, so joins broadcast them after a size
    check (:func:`ridelake.operators.joins.bounded_broadcast`).
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .csv(path)
    )


def load_lookup_seeds(spark: SparkSession, zones: str, payments: str, target: str) -> DataFrame:
    """Store the zone and payment seeds as tables below ``target``, replacing earlier ones, and read both back.

    Fails if a payment id is missing or repeated, or a payment has no name.
    """
    checks = [quality.not_null("payment_type"), quality.unique("payment_type"), quality.not_null("description")]
    write_table(load_seed(spark, zones, ZONE_SEED), f"{target}/zones")
    write_table(load_seed(spark, payments, PAYMENT_SEED), f"{target}/payments")
    stored_payments = spark.read.parquet(f"{target}/payments")
    quality.raise_on_failures(quality.run_checks(stored_payments, checks))
    nothing = F.lit(None).cast("string")
    zone_rows = spark.read.parquet(f"{target}/zones").select(
        F.lit("zones").alias("seed"), F.col("LocationID").alias("id"), F.col("Zone").alias("name"), F.col("Borough").alias("borough"), "service_zone"
    )
    return zone_rows.unionByName(
        stored_payments.select(
            F.lit("payments").alias("seed"),
            F.col("payment_type").alias("id"),
            F.col("description").alias("name"),
            nothing.alias("borough"),
            nothing.alias("service_zone"),
        )
    )
