"""Null counts and invariants on small frames built by the tests."""

from datetime import datetime

from voltaic.operators.quality import check_invariants, null_report
from voltaic.operators.stats import missing_pct
from voltaic.schemas import BRONZE_DEMAND

T = datetime(2024, 1, 1)


def test_null_report_counts_nan_as_value(spark):
    rows = [(T, "CAL", float("nan"), T, "EIA_API"), (T, None, None, T, "EIA_API"), (None, "CAL", 1.0, T, "EIA_API")]
    df = spark.createDataFrame(rows, BRONZE_DEMAND)
    got = {r.column_name: (r.row_count, r.null_count) for r in null_report(df, "demand_readings").collect()}
    assert got == {"timestamp": (3, 1), "region": (3, 1), "demand_mwh": (3, 1), "ingested_at": (3, 0), "source": (3, 0)}


def test_invariants(spark):
    rows = [(T, "CAL", -1.0, T, "x"), (T, "CAL", 2.0, T, "x"), (None, "CAL", float("nan"), T, "x"),
            (None, "CAL", None, T, "x")]
    df = spark.createDataFrame(rows, BRONZE_DEMAND)
    got = {r.check_name: r.violations for r in check_invariants(df, "t").collect()}
    assert got == {"unique_keys": 2, "non_negative": 1, "zone_aware": 0}
    naive = df.selectExpr("cast(timestamp as timestamp_ntz) as timestamp", "region", "demand_mwh")
    assert {r.check_name: r.violations for r in check_invariants(naive, "t").collect()}["zone_aware"] == 4


def test_missing_pct_lists_only_gaps(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, 1.0)], "a double, b double")
    assert [(r.column_name, r.missing_pct) for r in missing_pct(df).collect()] == [("b", 66.67)]
