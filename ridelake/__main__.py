"""Command line: run a job over a folder of raw tables and store its result.

    python -m ridelake run monthly_zone_revenue --raw /data/raw --out /data/out/revenue
    spark-submit --py-files ridelake.zip ridelake/__main__.py run build_warehouse --raw /data/raw
    python -m ridelake refresh --raw /data/raw --start 2019-01-01 --end 2019-02-01 --target /data/refresh
    python -m ridelake stream-hourly --messages /data/topics --sink /data/hourly --checkpoint /data/cp
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from ridelake.plans import analytics, checks, date_range, files, maintenance, monthly_load, warehouse
from ridelake.streaming import jobs as streams

# Jobs that take (spark, raw folder) and return a DataFrame.
JOBS = {
    "stage_yellow": warehouse.stage_yellow,
    "stage_green": warehouse.stage_green,
    "unioned_trips": warehouse.unioned_trips,
    "conformed_trips": warehouse.conformed_trips,
    "dim_zones": warehouse.dim_zones,
    "dim_vendors": warehouse.dim_vendors,
    "trip_facts": warehouse.trip_facts,
    "monthly_zone_revenue": warehouse.monthly_zone_revenue,
    "zone_pair_flows": warehouse.zone_pair_flows,
    "build_warehouse": warehouse.build_warehouse,
    "trips_on_day": analytics.trips_on_day,
    "longest_trip_hours": analytics.longest_trip_hours,
    "least_frequent_pickup_zones": analytics.least_frequent_pickup_zones,
    "base_id_codes": analytics.base_id_codes,
    "trips_per_service": analytics.trips_per_service,
    "stage_fhv": analytics.stage_fhv,
    "fhv_monthly_trips_by_base": analytics.fhv_monthly_trips_by_base,
    "not_null_check": checks.not_null_check,
    "non_negative_check": checks.non_negative_check,
    "accepted_values_check": checks.accepted_values_check,
    "freshness_check": checks.freshness_check,
    "clean_trips": date_range.clean_trips,
    "clean_trips_check_results": date_range.clean_trips_check_results,
    "daily_trips_report": date_range.daily_trips_report,
    "load_yellow_month": monthly_load.load_yellow_month,
    "load_green_month": monthly_load.load_green_month,
    "incremental_trip_facts": maintenance.incremental_trip_facts,
    "rewrite_yellow_parquet": files.rewrite_yellow_parquet,
    "decode_ride_messages": streams.decode_ride_messages,
    "decode_green_trip_messages": streams.decode_green_trip_messages,
    "hourly_zone_revenue_backfill": streams.hourly_zone_revenue_backfill,
    "late_ride_messages": streams.late_ride_messages,
    "global_session_zone_counts": streams.global_session_zone_counts,
    "zone_session_counts": streams.zone_session_counts,
    "ride_message_volume": streams.ride_message_volume,
    "topic_quiet_spells": streams.topic_quiet_spells,
}


def _session():
    from pyspark.sql import SparkSession

    return SparkSession.builder.appName("ridelake").getOrCreate()


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridelake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one job and store or show its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--raw", required=True, help="folder of raw tables (<name>.parquet)")
    run.add_argument("--out", help="write the result here as Parquet (default: show 20 rows)")

    refresh = sub.add_parser("refresh", help="ingest, clean, check and report a date range")
    refresh.add_argument("--raw", required=True)
    refresh.add_argument("--start", required=True, type=_date)
    refresh.add_argument("--end", required=True, type=_date)
    refresh.add_argument("--target", help="folder of the refresh tables (appended and replaced)")
    refresh.add_argument("--taxi-types", default="yellow,green")

    hourly = sub.add_parser("stream-hourly", help="hourly zone revenue from ride message files")
    source = hourly.add_mutually_exclusive_group(required=True)
    source.add_argument("--messages", help="folder receiving captured message files")
    source.add_argument("--kafka", help="broker bootstrap servers; reads the rides topic (needs the Kafka connector)")
    hourly.add_argument("--sink", required=True)
    hourly.add_argument("--checkpoint", required=True)
    hourly.add_argument("--once", action="store_true", help="drain the available input and stop")

    args = parser.parse_args(argv)
    spark = _session()
    if args.command == "run":
        result = JOBS[args.job](spark, args.raw)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(20, truncate=False)
        return 0
    if args.command == "refresh":
        outcome = date_range.refresh_date_range(
            spark, args.raw, args.start, args.end, tuple(args.taxi_types.split(",")), target=args.target
        )
        for row in outcome.failed_checks:
            print(f"check failed: {row['check']}({row['column']}) violations={row['violations']}", file=sys.stderr)
        return 0 if outcome.passed else 1
    if args.command == "stream-hourly":
        sink = streams.hourly_revenue_sink(args.sink)
        if args.kafka:
            from ridelake.session import configure
            from ridelake.streaming.topics import RIDES, read_kafka_stream

            configure(spark)
            query = streams.hourly_zone_revenue_from(
                read_kafka_stream(spark, args.kafka, RIDES), sink, args.checkpoint, available_now=args.once
            )
        else:
            query = streams.run_hourly_zone_revenue(
                spark, args.messages, sink, args.checkpoint, file_glob="*.parquet", available_now=args.once
            )
        if not args.once:
            query.awaitTermination()
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())
