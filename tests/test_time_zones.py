"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spokeyard import jobs
from spokeyard.plans import pipeline


def _instants(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c).cast("string").alias(c) for c, t in df.dtypes]
    return sorted(str(tuple(r)) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job", [
    pipeline.duration_by_weekday, pipeline.duration_by_hour, pipeline.dim_date, pipeline.dim_time,
    jobs.station_daily_flow, jobs.late_arrival_report, jobs.weekday_hour_profile, jobs.trip_chains,
    jobs.station_demand_forecast,
], ids=lambda j: j.__name__)
def test_same_results_under_another_session_zone(spark, odd_dir, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _instants(job(spark, odd_dir))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = _instants(job(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
