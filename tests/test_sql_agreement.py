"""Spark jobs agree with independent DuckDB statements over the same landed tables."""

import duckdb
import pytest

from tests.conftest import assert_same_rows
from voltaic.plans import explore, forecasting, ingest, refine, reports
from voltaic.plans.duckdb_sql import ORACLE_SQL

JOBS = {
    "silver_demand": refine.silver_demand,
    "silver_generation": refine.silver_generation,
    "hourly_fuel_mix": refine.hourly_fuel_mix,
    "demand_window_features": refine.demand_window_features,
    "top_demand_spikes": reports.top_demand_spikes,
    "demand_by_region": reports.demand_by_region,
    "avg_generation_by_fuel": reports.avg_generation_by_fuel,
    "fuel_summary": reports.fuel_summary,
    "renewable_share_by_region": reports.renewable_share_by_region,
    "check_invariants": explore.check_invariants,
    "resolve_locations": ingest.resolve_locations,
    "anomaly_rate": explore.anomaly_rate,
    "region_demand_stats": explore.region_demand_stats,
    "time_profiles": explore.time_profiles,
    "peak_hour_profile": explore.peak_hour_profile,
    "box_stats": explore.box_stats,
    "iqr_outliers": explore.iqr_outliers,
    "chronological_split": forecasting.chronological_split,
    "mean_baseline": forecasting.mean_baseline,
    "renewable_by_hour": explore.renewable_by_hour,
    "day_type_summary": reports.day_type_summary,
    "weekend_pivot": explore.weekend_pivot,
    "renewable_mix_by_region": explore.renewable_mix_by_region,
    "peak_histogram": explore.peak_histogram,
}

ORDERED = {"top_demand_spikes", "peak_hour_profile"}


@pytest.fixture(scope="module")
def con(data_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in ["demand_readings", "generation_readings", "grid_regions"]:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return c


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_dir, con, name):
    got = JOBS[name](spark, data_dir).collect()
    expected = con.sql(ORACLE_SQL[name]).fetchall()
    assert_same_rows([tuple(r) for r in got], expected, ordered=name in ORDERED)
