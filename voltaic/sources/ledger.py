"""Loads that read each landing once, and the ledger that says which were read.

A load takes the landings that the ledger lacks, decodes them into a table of
their own, appends the rows with unseen keys to the bronze table, and only then
records the landings. Both appends are partitions named by the number of the
load. A load that stopped before its record has left no trace in the ledger, so
the next one has the same number, reads the same landings again, and replaces
what the stopped one wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.schemas import (
    BRONZE_DEMAND,
    BRONZE_GENERATION,
    BRONZE_LOAD,
    BRONZE_WEATHER,
    SOURCE_EIA,
    SOURCE_LOAD,
    SOURCE_WEATHER,
)
from voltaic.sources.bronze import time_bounded
from voltaic.sources.decoders import decode_demand, decode_generation, decode_load_xml, decode_weather, stamp_ingestion, stitch_weather
from voltaic.sources.rejects import eia_rejects, weather_rejects, xml_rejects
from voltaic.sources.tables import LOAD_COL, bronze_view, ensure_table, overwrite_table, read_appends, write_load

LEDGER = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_decoded", T.LongType()),
        T.StructField("rows_appended", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Feed:
    """How the landings of one table are told apart, checked, decoded and stored."""

    id_col: str
    rejects: Callable[[DataFrame], DataFrame]
    decode: Callable[[DataFrame], DataFrame]
    bronze: str
    readings: str | None
    schema: T.StructType
    keys: tuple[str, ...]
    source: str


FEEDS = {
    "demand_payloads": Feed(
        "response_id", lambda p: eia_rejects(p, "demand_payloads"), decode_demand,
        "eia_demand", "demand_readings", BRONZE_DEMAND, ("timestamp", "region"), SOURCE_EIA,
    ),
    "fuel_payloads": Feed(
        "response_id", lambda p: eia_rejects(p, "fuel_payloads"), decode_generation,
        "eia_generation", "generation_readings", BRONZE_GENERATION, ("timestamp", "region", "fuel_type"), SOURCE_EIA,
    ),
    "weather_payloads": Feed(
        "response_id", weather_rejects, lambda p: stitch_weather(decode_weather(p)),
        "weather", "weather_readings", BRONZE_WEATHER, ("timestamp", "region"), SOURCE_WEATHER,
    ),
    "load_documents": Feed(
        "doc_id", xml_rejects, decode_load_xml,
        "entso_load", None, BRONZE_LOAD, ("timestamp", "country"), SOURCE_LOAD,
    ),
}


class LandingLedger:
    """The loads of one feed into one bronze table."""

    def __init__(self, spark: SparkSession, feed: Feed, path: str, bronze_path: str):
        self.spark, self.feed, self.path, self.bronze_path = spark, feed, path, bronze_path
        ensure_table(spark, f"{path}/landings", LEDGER)
        ensure_table(spark, bronze_path, feed.schema)

    def read(self) -> DataFrame:
        """One row per landing read so far."""
        return read_appends(self.spark, f"{self.path}/landings", LEDGER).drop(LOAD_COL)

    def next_load(self) -> str:
        last = read_appends(self.spark, f"{self.path}/landings", LEDGER).agg(F.max(LOAD_COL)).first()[0]
        return f"{int(last or 0) + 1:08d}"

    def load(self, payloads: DataFrame, readings: DataFrame, day_by_day: bool = True) -> DataFrame:
        """Read the landings that the ledger lacks, then return the ledger.

        Landings are known by their id. ``day_by_day`` appends what one run per
        UTC date of ``fetched_at`` would, in date order: of the rows with an
        unseen key, those of the first date that has it. Otherwise all landings
        are one run, and all rows with an unseen key are appended.
        """
        feed = self.feed
        landed = payloads.withColumns({"payload_id": F.col(feed.id_col).cast("bigint"), "run_date": F.to_date("fetched_at")})
        pending = landed.join(self.read().select("payload_id"), "payload_id", "left_anti")
        if not pending.take(1):
            return self.read()
        load = self.next_load()
        decoded, appended = self._append(pending, readings, load, day_by_day)
        counts = decoded.groupBy("payload_id").agg(F.count("*").alias("rows_decoded"))
        counts = counts.join(appended.groupBy("payload_id").agg(F.count("*").alias("rows_appended")), "payload_id", "left")
        bad = feed.rejects(pending).select("payload_id", F.lit("rejected").alias("status"))
        entries = pending.select("payload_id", "run_date").join(bad, "payload_id", "left").join(counts, "payload_id", "left")
        filled = entries.fillna({"status": "loaded", "rows_decoded": 0, "rows_appended": 0})
        write_load(filled.select(LEDGER.fieldNames()), f"{self.path}/landings", load)
        return self.read()

    def decode_dated(self, pending: DataFrame) -> DataFrame:
        """The rows of all landings that can be decoded, with their landing's id and run date.

        Spark takes decoded rows for far smaller than they are. The outer join
        keeps it from broadcasting them: only the landings' dates can be.
        """
        feed = self.feed
        good = pending.join(feed.rejects(pending).select("payload_id"), "payload_id", "left_anti")
        rows = feed.decode(good).withColumn("payload_id", F.col(feed.id_col).cast("bigint")).where("payload_id is not null")
        return rows.join(pending.select("payload_id", "run_date"), "payload_id", "left")

    def _append(self, pending: DataFrame, readings: DataFrame, load: str, day_by_day: bool) -> tuple[DataFrame, DataFrame]:
        """Decode the landings once, append their new rows to bronze, and return both with their landing's id."""
        feed, keys = self.feed, list(self.feed.keys)
        dated = self.decode_dated(pending)
        stored = [f.name for f in feed.schema if f.name in dated.columns]
        decoded = overwrite_table(dated.select("payload_id", "run_date", *stored), f"{self.path}/decoded/{load}")
        target = bronze_view(readings, self.bronze_path, feed.schema, exclude_load=load)
        fresh = decoded.join(time_bounded(target, decoded).select(*keys).distinct(), keys, "left_anti")
        if day_by_day:
            first = F.min("run_date").over(Window.partitionBy(*keys))
            fresh = fresh.withColumn("_first", first).where("run_date = _first")
        appended = overwrite_table(stamp_ingestion(fresh.select("payload_id", *stored), feed.source), f"{self.path}/appended/{load}")
        write_load(appended.select(*[F.col(f.name).cast(f.dataType) for f in feed.schema]), self.bronze_path, load)
        return decoded, appended
