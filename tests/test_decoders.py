"""Payload decoders and the reject quarantine on small payloads written for the tests."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from voltaic.schemas import WEATHER_MEASURES
from voltaic.sources.decoders import (
    decode_demand,
    decode_generation,
    decode_load_xml,
    decode_weather,
    stitch_weather,
)
from voltaic.sources.rejects import eia_rejects, weather_rejects, xml_rejects

FETCHED = datetime(2024, 1, 2, 6, 0)


def eia_payloads(spark, bodies, status=200):
    rows = [(i, "CAL", FETCHED, FETCHED, FETCHED, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows,
        "response_id long, region string, fetched_at timestamp, window_start timestamp, "
        "window_end timestamp, http_status int, body string",
    )


def weather_payload(spark, hourly, endpoint="forecast", rid=1, fetched=FETCHED, status=200):
    body = json.dumps({"hourly": hourly}) if hourly is not None else json.dumps({"error": True, "reason": "x"})
    return spark.createDataFrame(
        [(rid, "CAL", endpoint, fetched, status, body)],
        "response_id long, region string, endpoint string, fetched_at timestamp, http_status int, body string",
    )


# Made-up measures: the place of the measure, and a half more an hour later.
TWO_HOURS = {"time": ["2024-02-03T05:00", "2024-02-03T06:00"]} | {m: [i, i + 0.5] for i, m in enumerate(WEATHER_MEASURES)}


def test_weather_two_hours(spark):
    out = decode_weather(weather_payload(spark, TWO_HOURS)).collect()
    assert len(out) == 2
    assert {r.region for r in out} == {"CAL"}
    assert sorted(r.timestamp for r in out) == [datetime(2024, 2, 3, 5), datetime(2024, 2, 3, 6)]
    assert sorted((r.temperature_2m, r.relative_humidity_2m) for r in out) == [(0.0, 7.0), (0.5, 7.5)]


def test_weather_empty_and_unequal(spark):
    assert decode_weather(weather_payload(spark, {})).count() == 0
    bad = dict(TWO_HOURS, cloud_cover=[60])
    assert decode_weather(weather_payload(spark, bad)).count() == 0
    rej = weather_rejects(weather_payload(spark, bad)).collect()
    assert len(rej) == 1 and "cloud_cover" in rej[0].reason
    assert weather_rejects(weather_payload(spark, TWO_HOURS)).count() == 0


def test_weather_nulls_kept(spark):
    h = dict(TWO_HOURS, temperature_2m=[None, 3.5])
    rows = decode_weather(weather_payload(spark, h)).orderBy("timestamp").collect()
    assert rows[0].temperature_2m is None and rows[1].temperature_2m == 3.5


def test_stitch_archive_wins(spark):
    arch = dict(TWO_HOURS, temperature_2m=[None, 1.0])
    fc = dict(TWO_HOURS, temperature_2m=[5.0, 6.0], time=["2024-02-03T06:00", "2024-02-03T07:00"])
    fc.update({m: [1.0, 2.0] for m in WEATHER_MEASURES if m != "temperature_2m"})
    both = weather_payload(spark, arch, "archive", 1).unionByName(weather_payload(spark, fc, "forecast", 2))
    rows = stitch_weather(decode_weather(both)).orderBy("timestamp").collect()
    assert [(r.timestamp.hour, r.endpoint) for r in rows] == [(5, "archive"), (6, "archive"), (7, "forecast")]
    assert rows[0].temperature_2m is None


def test_demand_records(spark):
    """Numbers count as text does; the requested region counts, not the one in the record."""
    records = [{"period": f"2024-02-03T{h}", "value": v, "respondent": "X"} for h, v in (("22", "830.5"), ("23", 900))]
    out = decode_demand(eia_payloads(spark, [json.dumps({"response": {"data": records}})])).orderBy("timestamp").collect()
    assert [(r.timestamp, r.region, r.demand_mwh) for r in out] == [(datetime(2024, 2, 3, 22), "CAL", 830.5), (datetime(2024, 2, 3, 23), "CAL", 900.0)]


def test_demand_bad_values_dropped(spark):
    recs = [{"period": "2024-01-01T0%d" % i, "value": v} for i, v in enumerate(["abc", "NaN", None, "", "n/a", "7"])]
    recs.append({"period": "2024-01-01T09"})
    recs.append({"period": "garbage", "value": "5"})
    body = json.dumps({"response": {"data": recs}})
    rows = decode_demand(eia_payloads(spark, [body])).collect()
    assert [(r.timestamp.hour, r.demand_mwh) for r in rows] == [(5, 7.0)]


def test_empty_and_bad_bodies(spark):
    bodies = [json.dumps({"response": {"data": []}}), '{"response":{"data":[{"period":"2024-01-01T00"', None,
              json.dumps({"error": {"code": 500}})]
    p = eia_payloads(spark, bodies)
    assert decode_demand(p).count() == 0
    rej = {r.payload_id: r.reason for r in eia_rejects(p, "demand_payloads").collect()}
    assert set(rej) == {1, 2, 3}


def test_every_landing_is_decoded_or_quarantined(spark):
    """Bodies made up for the test: text around the JSON, another JSON value behind it, arrays as text."""
    good = '{"response":{"data":[{"period":"2024-02-03T04","value":"5"}]}}'
    bodies = [good, f" {good}\n", good + " x", good + "{}", good + "," + good, "x" + good,
              '{"response":{"data":"[]"}}', json.dumps({"response": {"data": good[20:-2]}}), "[]", "null"]
    p = eia_payloads(spark, bodies)
    assert {r.response_id for r in decode_demand(p).collect()} == {0, 1}
    assert {r.payload_id for r in eia_rejects(p, "demand_payloads").collect()} == set(range(2, len(bodies)))
    odd = weather_payload(spark, TWO_HOURS).withColumn("body", F.concat("body", F.lit("]")))
    text = weather_payload(spark, dict(TWO_HOURS, cloud_cover="[1, 2]"))
    for p in (odd, text):
        assert decode_weather(p).count() == 0 and weather_rejects(p).count() == 1


def test_documents_end_with_their_root(spark):
    good = xml_doc(period("PT60M", [(1, 5)]))
    docs = [good, good + "\n <!-- </a> -->\n<?pi x?> ", good.replace("</GL_MarketDocument>", "</GL_MarketDocument\n>"), "<a/>",
            good + " x", good + "<open>", good + "<!-- x -->y"]
    d = load_docs(spark, docs)
    assert {r.doc_id for r in decode_load_xml(d).collect()} == {0, 1, 2}
    assert {r.payload_id for r in xml_rejects(d).collect()} == {4, 5, 6}


def test_generation_keeps_landed_code(spark):
    body = json.dumps({"response": {"data": [
        {"period": "2024-01-01T00", "fueltype": " sun", "value": "10"},
        {"period": "2024-01-01T00", "fueltype": None, "value": "10"},
        {"period": "2024-01-01T00", "fueltype": "NG", "value": "-3.5"},
    ]}})
    rows = decode_generation(eia_payloads(spark, [body])).orderBy("fuel_type").collect()
    assert [(r.fuel_type, r.generation_mwh) for r in rows] == [(" sun", 10.0), ("NG", -3.5)]


NS = "urn:iec62325.351:tc57wg16:451-6:generationloaddocument:3:0"


def xml_doc(periods_xml, extra_series=""):
    return (
        f'<?xml version="1.0" encoding="utf-8"?><GL_MarketDocument xmlns="{NS}">'
        f"<TimeSeries>{periods_xml}</TimeSeries>{extra_series}</GL_MarketDocument>"
    )


def period(res, points, start="2024-01-02T00:00Z"):
    pts = "".join(
        f"<Point><position>{p}</position>{'' if q is None else f'<quantity>{q}</quantity>'}</Point>"
        for p, q in points
    )
    r = "" if res is None else f"<resolution>{res}</resolution>"
    return f"<Period><timeInterval><start>{start}</start></timeInterval>{r}{pts}</Period>"


def load_docs(spark, bodies):
    rows = [(i, "DE", "10Y", FETCHED, FETCHED, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "doc_id long, zone string, area_code string, fetched_at timestamp, period_start timestamp, body string"
    )


def test_load_xml_resolution_and_points(spark):
    docs = [
        xml_doc(period("PT15M", [(1, 100), (3, 300), (4, None)]) + period("PT15M", [(1, 999)]), "<TimeSeries/>"),
        xml_doc(period("PT1H", [(2, 50)])),
        xml_doc(period("P1D", [(2, 70)])),
        xml_doc(period(None, [(1, 1)])),
        "",
        "<GL_MarketDocument><TimeSeries>",
    ]
    rows = decode_load_xml(load_docs(spark, docs)).orderBy("doc_id", "timestamp").collect()
    got = [(r.doc_id, r.timestamp, r.load_mw) for r in rows]
    assert got == [
        (0, datetime(2024, 1, 2, 0, 0), 100.0),
        (0, datetime(2024, 1, 2, 0, 30), 300.0),
        (1, datetime(2024, 1, 2, 1, 0), 50.0),
        (2, datetime(2024, 1, 3, 0, 0), 70.0),
    ]
    rej = {r.payload_id for r in xml_rejects(load_docs(spark, docs)).collect()}
    assert rej == {4, 5}


def test_decoders_need_no_driver_collect(spark):
    plan = decode_demand(eia_payloads(spark, ["{}"]))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_zone_load_daily_and_forecast_skill(spark):
    from voltaic.operators.feeds import forecast_skill, zone_load_daily

    docs = [xml_doc(period("PT60M", [(1, 10), (2, 20), (3, 60)])), xml_doc(period("PT15M", [(1, 5)], "2024-01-03T00:00Z"))]
    rows = zone_load_daily(decode_load_xml(load_docs(spark, docs))).collect()
    assert [(str(r.date), r.points, r.mean_load_mw, r.peak_load_mw, r.min_load_mw) for r in rows] == [
        ("2024-01-02", 3, 30.0, 60.0, 10.0), ("2024-01-03", 1, 5.0, 5.0, 5.0)]
    arch = dict(TWO_HOURS, time=["2024-01-03T00:00", "2024-01-03T01:00"], temperature_2m=[1.0, 2.0])
    fc = dict(TWO_HOURS, time=["2024-01-03T00:00", "2024-01-03T01:00"], temperature_2m=[3.0, 1.0])
    both = weather_payload(spark, arch, "archive", 1, datetime(2024, 1, 5)).unionByName(
        weather_payload(spark, fc, "forecast", 2, datetime(2024, 1, 2, 12)))
    skill = forecast_skill(decode_weather(both)).collect()
    assert [(r.lead_day, r.pairs, r.mae, r.bias) for r in skill] == [(1, 2, 1.5, 0.5)]


def test_one_odd_element_loses_only_itself(spark):
    """A made-up response whose array also holds a number."""
    body = '{"response":{"data":[7,{"period":"2024-01-05T03","value":"12"},"x"]}}'
    p = spark.createDataFrame([(1, "CAL", datetime(2024, 1, 6), body)], "response_id long, region string, fetched_at timestamp, body string")
    assert [(r.region, r.demand_mwh) for r in decode_demand(p).collect()] == [("CAL", 12.0)]


def test_xml_elements_match_by_local_name(spark):
    """A made-up document whose elements carry a prefix."""
    body = (
        '<n:Doc xmlns:n="urn:x"><n:TimeSeries><n:Period><n:timeInterval><n:start>2024-01-05T00:00Z</n:start></n:timeInterval>'
        "<n:resolution>PT60M</n:resolution><n:Point><n:position>2</n:position><n:quantity>5</n:quantity></n:Point></n:Period></n:TimeSeries></n:Doc>"
    )
    d = spark.createDataFrame([(1, "FR", body)], "doc_id long, zone string, body string")
    assert [(r.timestamp, r.load_mw) for r in decode_load_xml(d).collect()] == [(datetime(2024, 1, 5, 1), 5.0)]
