"""Landing green trips.  Messages built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.sources.tables import read_table
from ridelake.streaming import decode, landing, topics
from ridelake.streaming.jobs_sql import LAND_GREEN_TRIPS_SQL
from tests.sql_compare import assert_same_rows, duck


def tables(spark) -> list[Counter]:
    return [Counter(map(str, spark.table(t).collect())) for t in (landing.LANDED, landing.QUARANTINE)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_each_message_is_landed_or_in_quarantine(spark, request, scratch, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(landing.land_green_trips(spark, root, scratch), duck(root), LAND_GREEN_TRIPS_SQL)
    messages = read_table(spark, root, "ride_messages").where("topic = 'green-trips'")
    kept = decode.decode_green_trips(messages, keep_message_columns=True)
    unreadable = messages.join(kept, ["msg_partition", "msg_offset"], "left_anti").select("msg_partition", "msg_offset", "msg_timestamp", "msg_value")
    assert Counter(spark.table(landing.QUARANTINE).drop(landing.MESSAGE, landing.DAY).collect()) == Counter(unreadable.collect())
    before = tables(spark)
    stream = topics.read_message_stream(spark, root, topics.GREEN_TRIPS, "ride_messages.parquet")
    landing.start_landing(stream, scratch, f"{scratch}/second-reading")
    assert tables(spark) == before


def test_order_of_arrival_and_restarts_change_nothing(spark, scratch):
    rng = random.Random(4)
    start = dt.datetime(2025, 11, 1)
    texts = [f'{{"lpep_pickup_datetime": "2019-10-0{1 + i % 3} 10:00:00", "PULocationID": {i}}}' for i in range(12)] + [None, "", "{", "{}"]
    rows = [("green-trips", n % 3, n, start + dt.timedelta(hours=n), rng.choice(texts)) for n in range(60)]
    found = []
    for attempt in range(3):
        target = f"{scratch}/{attempt}"
        landing.create_tables(spark, target)
        rng.shuffle(rows)
        for part in range(3):
            spark.createDataFrame(rows[part * 20 : part * 20 + 20], topics.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/in")
            stream = topics.read_message_stream(spark, f"{target}/in", topics.GREEN_TRIPS)
            landing.start_landing(stream, target, f"{target}/checkpoint")
        found.append(tables(spark))
    assert found[0] == found[1] == found[2]
    trips = {r.PULocationID: r.received_at for r in spark.table(landing.LANDED).collect()}
    for i, text in enumerate(texts[:12]):
        arrivals = [at for *_, at, value in rows if value == text]
        assert trips.get(i) == min(arrivals, default=None)
    assert spark.table(landing.QUARANTINE).count() == sum(value in texts[12:] for *_, value in rows)
    assert spark.table(landing.LANDED).agg(F.count("*")).first()[0] == len(trips)
