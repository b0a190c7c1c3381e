"""Plan shape and partitioning properties of the jobs."""

import re

import pytest
from voltaic.ml.split import assemble_features, chronological_split
from voltaic.operators.cleaning import clean_generation
from voltaic.operators.features import hourly_fuel_mix
from voltaic.plans import explore, reports
from voltaic.plans.layers import Layers


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_and_partitioned_windows(spark, data_dir):
    layers = Layers(spark, data_dir)
    for df in [layers.gold, reports.top_demand_spikes(spark, data_dir), explore.anomaly_rate(spark, data_dir)]:
        plan = physical(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        for spec in re.findall(r"windowspecdefinition\(([^,]+),", plan):
            assert "region" in spec


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = physical(reports.avg_generation_by_fuel(spark, data_dir))
    assert "ReadSchema: struct<fuel_type:string,generation_mwh:double>" in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    raw = Layers(spark, data_dir).landed("generation_readings")
    a = hourly_fuel_mix(clean_generation(raw))
    b = hourly_fuel_mix(clean_generation(raw.repartition(13, "fuel_type")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fuel_mix_shuffles_generation_once(spark, data_dir):
    raw = Layers(spark, data_dir).landed("generation_readings")
    assert len(re.findall(r"(?m)^\W*Exchange hashpartitioning", physical(hourly_fuel_mix(clean_generation(raw))))) == 1


def test_demand_statistics_read_only_demand(spark, data_dir):
    plan = physical(Layers(spark, data_dir).gold.select("region", "timestamp", "demand_mwh"))
    assert "demand_readings" in plan
    assert "generation_readings" not in plan and "weather_readings" not in plan
