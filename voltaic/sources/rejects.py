"""Quarantine of landings that cannot be decoded.

A rejected landing is listed with a reason; the decoders skip it, so the
rest of a load goes through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.schemas import WEATHER_MEASURES
from voltaic.sources.decoders import json_array, parse_xml_body, with_hourly, with_json, xml_is_bad
from voltaic.sources.tables import union_sources


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, reason in checks:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def eia_rejects(payloads: DataFrame, table: str) -> DataFrame:
    """Responses with a non-200 status, a null or invalid body, or no array at response.data."""
    body = F.col("body")
    value = F.col("_json")
    reason = _first_reason(
        [
            (F.col("http_status") != 200, "http status is not 200"),
            (body.isNull(), "body is null"),
            (value.isNull(), "body is not valid JSON"),
            (json_array(value, "$.response.data").isNull(), "response.data is not an array"),
        ]
    )
    return with_json(payloads).select(
        F.lit(table).alias("source_table"), F.col("response_id").alias("payload_id"),
        F.col("region").alias("area"), reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def weather_rejects(payloads: DataFrame, table: str = "weather_payloads") -> DataFrame:
    """Responses with a bad status or body, no hourly.time, or a measure array missing or of another length."""
    body, hourly = F.col("body"), F.col("_h")
    n_time = F.size(hourly["time"])
    checks = [
        (F.col("http_status") != 200, "http status is not 200"),
        (body.isNull(), "body is null"),
        (F.col("_json").isNull(), "body is not valid JSON"),
        (hourly["time"].isNull(), "hourly.time is absent"),
    ]
    for m in WEATHER_MEASURES:
        checks.append((hourly[m].isNull(), f"hourly.{m} is absent"))
        checks.append((F.size(hourly[m]) != n_time, f"hourly.{m} differs in length from hourly.time"))
    return with_hourly(payloads).select(
        F.lit(table).alias("source_table"), F.col("response_id").alias("payload_id"),
        F.col("region").alias("area"), _first_reason(checks).alias("reason"),
    ).where(F.col("reason").isNotNull())


def xml_rejects(documents: DataFrame, table: str = "load_documents") -> DataFrame:
    """Documents that are empty or not well-formed XML."""
    parsed = parse_xml_body(documents)
    bad = xml_is_bad(F.col("_x"), F.col("body"))
    return parsed.where(bad).select(
        F.lit(table).alias("source_table"), F.col("doc_id").alias("payload_id"),
        F.col("zone").alias("area"),
        F.when(F.col("body").isNull() | (F.trim("body") == ""), "document is empty")
        .otherwise("document is not well-formed XML").alias("reason"),
    )


def payload_rejects(demand: DataFrame, fuel: DataFrame, weather: DataFrame, load: DataFrame) -> DataFrame:
    return union_sources(
        [eia_rejects(demand, "demand_payloads"), eia_rejects(fuel, "fuel_payloads"),
         weather_rejects(weather), xml_rejects(load)]
    )
