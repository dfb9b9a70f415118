"""Held-out accuracy of the learned models on built rows with a real effect."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.builders import trips
from transitlens.operators import models


def test_delay_model_beats_the_median_when_routes_differ(spark):
    rng = random.Random(7)
    rows = []
    # Made-up runs: route r2 runs about 10 minutes later than r1, plus noise; 8 days, the last held out.
    for day in range(8):
        date = dt.date(2025, 9, 8) + dt.timedelta(days=day)
        for route, base in (("r1", 0), ("r2", 600)):
            for i in range(12):
                start = dt.datetime.combine(date, dt.time(6 + i, 0))
                end = start + dt.timedelta(minutes=30)
                delay = base + rng.randint(-90, 90)
                rows.append((route, "h", f"t{i}", 0, "s", str(start), str(start), str(end),
                             str(end + dt.timedelta(seconds=delay)), delay))
    df = trips(spark, [r[:9] for r in rows])
    delays = spark.createDataFrame([(r[0], r[2], r[5], r[9]) for r in rows],
                                   "route_id string, trip_id string, scheduled_start string, d int")
    df = (df.join(delays.withColumn("scheduled_start", F.col("scheduled_start").cast("timestamp_ntz")),
                  ["route_id", "trip_id", "scheduled_start"])
          .withColumn("dropoff_deviation_sec", F.col("d")).drop("d"))
    scored = models.arrival_delay_model(df)
    assert scored.count() == 24
    err = scored.agg(F.avg(F.abs(F.col("delay_sec") - F.col("predicted_delay_sec"))).alias("m"),
                     F.avg(F.abs(F.col("delay_sec") - F.col("baseline_delay_sec"))).alias("b")).first()
    assert err.m < 0.5 * err.b


def test_bias_correction_removes_a_route_bias(spark):
    rng = random.Random(3)
    rows = []
    # Made-up polls: route r1 predictions run 120 s early, r2 60 s late, plus noise.
    for day in range(4):
        date = dt.date(2025, 9, 8) + dt.timedelta(days=day)
        for route, bias in (("r1", -120), ("r2", 60)):
            for i in range(50):
                rows.append((route, i % 13, bias + rng.randint(-20, 20), date))
    errors = spark.createDataFrame(rows, "route_id string, lead_bucket int, error_sec long, service_date date")
    out = models.prediction_bias_correction(errors)
    got = out.agg(F.avg(F.abs("error_sec")).alias("raw"), F.avg(F.abs("corrected_error_sec")).alias("fixed")).first()
    assert got.fixed < 0.3 * got.raw
