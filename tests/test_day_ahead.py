"""Day-ahead features, carbon intensity, greenest hours and weather requests. Small tables are made up for the tests."""

from datetime import date, datetime, timedelta

import pytest

from voltaic.functions.columns import hours
from voltaic.operators.requests import region_coordinates, weather_requests

START = datetime(2024, 5, 1)
HOUR = timedelta(hours=1)


def test_weather_requests(spark):
    table = [("CAL", 1.0, 2.0), ("NY", 3.0, 4.0), ("TEX", None, 5.0), ("NE", float("nan"), 5.0)]
    regions = spark.createDataFrame(table, "region string, latitude double, longitude double")
    given = {"CAL": (10, 20), "NY": (30, None), "SITE": (50, 60), "NONE": (None, 1), "TEX": (float("nan"), 1)}
    placed = {r.region: (r.latitude, r.longitude) for r in region_coordinates(regions, given).collect()}
    assert {r: p for r, p in placed.items() if None not in p} == {"CAL": (10, 20), "NY": (3, 4), "SITE": (50, 60)}
    assert set(placed) == {"CAL", "NY", "TEX", "NE", "SITE", "NONE"}
    as_of = datetime(2024, 2, 1)
    plan = lambda back: {(r.region, r.endpoint): (r.start_date, r.end_date) for r in weather_requests(region_coordinates(regions, given), as_of, back, 2).collect()}
    assert len(plan(30)) == 6 and len(plan(7)) == 3
    assert plan(30)["NY", "archive"] == (date(2024, 1, 2), date(2024, 1, 25))
    assert plan(30)["NY", "forecast"] == (date(2024, 1, 25), date(2024, 2, 3)) and plan(3)["NY", "forecast"][0] == date(2024, 1, 29)
