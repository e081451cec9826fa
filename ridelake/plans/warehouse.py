"""Trip warehouse: staged trips, conformed trips, trip facts and revenue marts.

The chain is ``stage -> union -> key, enrich, deduplicate -> facts ->
monthly revenue``.  Expressed as one lazy plan it costs two shuffles (the
deduplication window and the revenue aggregation); the zone and payment
lookups are broadcast.  :func:`build_warehouse` stores the intermediate
tables so each later step reads Parquet instead of recomputing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.keys import surrogate_key
from ridelake.functions.time import trip_duration_minutes
from ridelake.operators import aggregates, dedup, joins, staging, unions
from ridelake.session import configure, work_dir
from ridelake.sinks.partitioned import write_partitioned
from ridelake.sinks.tables import publish_table, publish_view, qualified, write_table
from ridelake.sources.tables import GREEN, PAYMENTS, YELLOW, ZONES, read_table, table_path

#: The stored trip facts, partitioned by pickup month; ``trip_facts`` is a view on them.
FACTS_BY_MONTH = "trip_facts_by_month"
STORED_MONTH = "stored_month"

TRIP_KEY = ("vendor_id", "pickup_datetime", "pickup_location_id", "service_type")

# Non-key columns that order rows tied on drop-off, so rebuilds keep the same survivor.
TIE_BREAKS = (
    "rate_code_id",
    "dropoff_location_id",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "ehail_fee",
    "total_amount",
    "payment_type",
)

CONFORMED_COLUMNS = (
    "trip_id",
    "vendor_id",
    "service_type",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
)

FACT_COLUMNS = (
    "trip_id",
    "vendor_id",
    "service_type",
    "rate_code_id",
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone",
    "dropoff_location_id",
    "dropoff_borough",
    "dropoff_zone",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "trip_duration_minutes",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
)


# ---------------------------------------------------------------- transformations


def conform_trips(unioned: DataFrame, payments: DataFrame) -> DataFrame:
    """Deduplicate, key and describe payments of unioned staged trips.

    One row per (vendor, pickup second, pickup zone, service): the earliest
    drop-off.  ``trip_id`` is the surrogate key of those four columns.
    Deduplicating first means the key and the lookup join run on survivors
    only.
    """
    survivors = dedup.dedup_earliest_dropoff(unioned, TRIP_KEY, TIE_BREAKS)
    keyed = survivors.withColumn("trip_id", surrogate_key(survivors, TRIP_KEY))
    return joins.enrich_payment_description(keyed, payments).select(*CONFORMED_COLUMNS)


def build_trip_facts(conformed: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Conformed trips with pickup/drop-off borough and zone and duration in minutes."""
    enriched = joins.enrich_zones(conformed, zones_dim)
    return enriched.withColumn(
        "trip_duration_minutes",
        trip_duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime")),
    ).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- jobs over raw tables


def stage_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips (20 columns)."""
    configure(spark)
    return staging.stage_yellow(read_table(spark, root, YELLOW))


def stage_green(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips (20 columns)."""
    configure(spark)
    return staging.stage_green(read_table(spark, root, GREEN))


def unioned_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green and yellow trips stacked, duplicates kept."""
    return unions.union_services(stage_green(spark, root), stage_yellow(spark, root))


def conformed_trips(spark: SparkSession, root: str) -> DataFrame:
    """Keyed, payment-described, deduplicated trips (22 columns)."""
    return conform_trips(unioned_trips(spark, root), read_table(spark, root, PAYMENTS))


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension with snake-case names."""
    configure(spark)
    return staging.dim_zones(read_table(spark, root, ZONES))


def dim_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vendors of the unioned trips with their names."""
    return aggregates.dim_vendors(unioned_trips(spark, root))


def trip_facts(spark: SparkSession, root: str) -> DataFrame:
    """Trip fact table (27 columns)."""
    return build_trip_facts(conformed_trips(spark, root), dim_zones(spark, root))


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per pickup zone name and service."""
    return aggregates.monthly_zone_revenue(trip_facts(spark, root))


def green_october_2019_trip_total(spark: SparkSession, root: str) -> DataFrame:
    """Green trips of October 2019 from the monthly revenue mart."""
    return aggregates.monthly_trip_total(monthly_zone_revenue(spark, root), "green", 2019, 10)


def top_green_revenue_zone_2020(spark: SparkSession, root: str) -> DataFrame:
    """The pickup zone with the highest green revenue in 2020."""
    return aggregates.top_revenue_zones(monthly_zone_revenue(spark, root), "green", 2020, 1)


def with_stored_month(df: DataFrame, ts_col: str = "pickup_datetime") -> DataFrame:
    """Add the month that stored facts are partitioned by, as text; ``'none'`` without a time."""
    return df.withColumn(STORED_MONTH, F.coalesce(F.date_format(ts_col, "yyyy-MM"), F.lit("none")))


def facts_by_month(conformed: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Trip facts with their stored month, gathered by it.

    The rows move before they get their long key and names.
    """
    moved = with_stored_month(conformed.drop("trip_id")).hint("rebalance", STORED_MONTH)
    return with_stored_month(build_trip_facts(moved.withColumn("trip_id", surrogate_key(moved, TRIP_KEY)), zones_dim))


def publish_models(spark: SparkSession, root: str, paths: dict[str, str], facts_schema: StructType, database: str | None) -> DataFrame:
    """Bind every model's name in the catalog: staged trips and zones as views on the raw tables, the others as stored."""

    def name(model: str) -> str:
        return qualified(database, model)

    for service, table in (("green", GREEN), ("yellow", YELLOW)):
        columns = ", ".join(staging.staged_expressions(service))
        query = f"SELECT {columns} FROM parquet.`{table_path(root, table)}` WHERE {staging.WITH_VENDOR}"
        publish_view(spark, name(f"stage_{service}"), query)
    columns = ", ".join(staging.STAGED_COLUMNS)
    publish_view(
        spark,
        name("unioned_trips"),
        f"SELECT {columns} FROM {name('stage_green')} UNION ALL SELECT {columns} FROM {name('stage_yellow')}",
    )
    publish_view(spark, name("dim_zones"), f"SELECT {', '.join(staging.ZONE_EXPRESSIONS)} FROM parquet.`{table_path(root, ZONES)}`")
    publish_table(spark, name(FACTS_BY_MONTH), paths[FACTS_BY_MONTH], STORED_MONTH, facts_schema)
    publish_view(spark, name("trip_facts"), f"SELECT {', '.join(FACT_COLUMNS)} FROM {name(FACTS_BY_MONTH)}")
    for model in ("conformed_trips", "dim_vendors", "green_october_2019_trip_total", "top_green_revenue_zone_2020"):
        publish_table(spark, name(model), paths[model])
    return publish_table(spark, name("monthly_zone_revenue"), paths["monthly_zone_revenue"])


def store_warehouse(
    spark: SparkSession, root: str, green: DataFrame, yellow: DataFrame, target: str, database: str | None = None
) -> DataFrame:
    """Build every model from raw ``green`` and ``yellow`` rows and publish it in ``database``.

    Each model is written to a new build folder under ``target``.  Names are
    bound only after every step succeeded, so a failing build leaves the
    previous results published.  Returns the monthly zone revenue table.
    """
    build = uuid.uuid4().hex

    def path(name: str) -> str:
        return f"{target.rstrip('/')}/{name}/build={build}"

    unioned = unions.union_services(staging.stage_green(green), staging.stage_yellow(yellow))
    write_table(conform_trips(unioned, read_table(spark, root, PAYMENTS)), path("conformed_trips"))
    conformed = spark.read.parquet(path("conformed_trips"))
    # Deduplication keeps a row for every key, and the vendor is part of the key, so the
    # stored conformed trips hold exactly the unioned trips' vendors: no second raw scan.
    write_table(aggregates.dim_vendors(conformed), path("dim_vendors"))
    facts = facts_by_month(conformed, staging.dim_zones(read_table(spark, root, ZONES)))
    write_partitioned(facts, path(FACTS_BY_MONTH), STORED_MONTH, gathered=True)
    stored = spark.read.schema(facts.schema).parquet(path(FACTS_BY_MONTH))
    write_table(aggregates.monthly_zone_revenue(stored), path("monthly_zone_revenue"))
    monthly = spark.read.parquet(path("monthly_zone_revenue"))
    write_table(aggregates.monthly_trip_total(monthly, "green", 2019, 10), path("green_october_2019_trip_total"))
    write_table(aggregates.top_revenue_zones(monthly, "green", 2020, 1), path("top_green_revenue_zone_2020"))
    models = ("conformed_trips", "dim_vendors", FACTS_BY_MONTH, "monthly_zone_revenue", "green_october_2019_trip_total", "top_green_revenue_zone_2020")
    return publish_models(spark, root, {m: path(m) for m in models}, facts.schema, database)


def build_warehouse(spark: SparkSession, root: str, target: str | None = None, database: str | None = None) -> DataFrame:
    """Rebuild the whole warehouse from the raw tables and publish every model under its name.

    Staged and unioned trips, the zone dimension and ``trip_facts`` are
    catalog views; the other models are catalog tables under ``target``
    (default: a new folder under the shared checkpoint root).  Later
    sessions on the same metastore read them by name.
    """
    configure(spark)
    green, yellow = read_table(spark, root, GREEN), read_table(spark, root, YELLOW)
    return store_warehouse(spark, root, green, yellow, target or work_dir(spark, "warehouse"), database)


def zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and revenue per pickup and drop-off borough pair and service.

    Built on the trip facts; trips whose zone ids are not in the lookup
    fall under ``'Unknown'`` on that side.
    """
    return aggregates.borough_pair_flows(trip_facts(spark, root))
