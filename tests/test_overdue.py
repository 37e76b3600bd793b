"""The overdue report, from what a stream has stored."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fullyear.streaming.overdue import SEEN_SCHEMA, overdue_outlets


def test_overdue_outlets_are_found_without_a_group_for_each_period(spark):
    # Made-up deliveries: outlet 2 is late in the second period, outlet 3 unknown until then.
    day = lambda n: datetime(2023, 1, 1) + timedelta(days=n)
    rows = [(1, 1, 0), (2, 1, 0), (None, 1, 0), (1, 2, 30), (None, 2, 30), (2, 2, 50), (3, 2, 50), (None, 2, 50)]
    seen = spark.createDataFrame([(o, "23", m, day(n), f"{m}-{n}") for o, m, n in rows], SEEN_SCHEMA)
    latest = spark.createDataFrame([(day(60),)], "latest timestamp")
    report = overdue_outlets(seen, latest)
    assert [tuple(r) for r in report.collect()] == [("23", 2, 2, day(44), day(50))]
    assert "Window" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert overdue_outlets(seen, latest.select(F.lit(day(44)).alias("latest"))).isEmpty()
