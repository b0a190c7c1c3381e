"""Decoders of landed API responses and XML documents into hourly rows.

Every decoder runs on the executors with built-in expressions (variants,
``from_xml``, ``inline``, ``try_to_timestamp``): a landed table of payload
strings is decoded where it lies, without a round trip through the driver.
Bad records drop out one by one; a bad body yields no rows and is listed by
``payload_rejects``, which tests bodies with the same functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.schemas import WEATHER_MEASURES

# Plain decimal text such as "40185", "-3.5" or "1.2e3"; anything else is unparsable.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

XML_POINT = T.StructType([T.StructField("position", T.StringType()), T.StructField("quantity", T.StringType())])
XML_PERIOD = T.StructType(
    [
        T.StructField("timeInterval", T.StructType([T.StructField("start", T.StringType())])),
        T.StructField("resolution", T.StringType()),
        T.StructField("Point", T.ArrayType(XML_POINT)),
    ]
)
XML_BODY = T.StructType(
    [
        T.StructField("TimeSeries", T.ArrayType(T.StructType([T.StructField("Period", T.ArrayType(XML_PERIOD))]))),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreNamespace": "true"}


def utc_hour(text: Column) -> Column:
    """'yyyy-MM-ddTHH' read as a UTC hour; null when malformed."""
    return F.try_to_timestamp(F.concat(text, F.lit(":00Z")), F.lit("yyyy-MM-dd'T'HH:mmXXX"))


def utc_minute(text: Column) -> Column:
    """'yyyy-MM-ddTHH:mm' read as a UTC time; null when malformed."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mmXXX"))


def decimal_value(text: Column) -> Column:
    """Decimal text as a double; null for anything else, NaN included."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))


def with_json(payloads: DataFrame) -> DataFrame:
    """Add ``_json``: the body as a variant if it is one JSON value; null for anything else, text after it included."""
    # The parser stops at the end of the first value. Inside this frame, text after the body either
    # breaks the frame, adds an element, or closes it before its last field.
    framed = F.try_parse_json(F.concat(F.lit('{"body":['), F.col("body"), F.lit('],"end":0}')))
    # A generator's output is computed once, however often later columns and filters refer to it.
    parsed = payloads.select("*", F.explode(F.array(framed)).alias("_framed"))
    alone = F.try_variant_get("_framed", "$.body[1]", "variant").isNull() & F.try_variant_get("_framed", "$.end", "int").isNotNull()
    return parsed.withColumn("_json", F.when(alone, F.try_variant_get("_framed", "$.body[0]", "variant"))).drop("_framed")


def json_array(value: Column, path: str) -> Column:
    """The elements of the array at ``path`` of a variant; null if there is no array."""
    return F.try_variant_get(value, path, "array<variant>")


def eia_records(payloads: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per element of ``response.data``, with its position in the body (from 0).

    An element that isn't an object has no fields and only loses itself.
    """
    extra = list(extra or [])
    data = json_array(F.col("_json"), "$.response.data")
    elements = with_json(payloads).select("response_id", "region", "fetched_at", *extra, F.posexplode(data).alias("element", "_e"))
    fields = {f: F.try_variant_get("_e", f"$.{f}", "string").alias(f) for f in ("period", "fueltype", "value")}
    return elements.withColumn("_r", F.struct(*fields.values())).drop("_e")


def decode_demand(payloads: DataFrame) -> DataFrame:
    """Demand rows from landed responses; the region is the requested one, not the respondent's."""
    recs = eia_records(payloads)
    out = recs.select(
        "response_id", "fetched_at", "element",
        utc_hour(F.col("_r.period")).alias("timestamp"),
        F.col("region"),
        decimal_value(F.col("_r.value")).alias("demand_mwh"),
    )
    return out.dropna(subset=["timestamp", "demand_mwh"])


def decode_generation(payloads: DataFrame) -> DataFrame:
    """Generation-by-fuel rows; the fuel code is kept exactly as landed."""
    recs = eia_records(payloads)
    out = recs.select(
        "response_id", "fetched_at", "element",
        utc_hour(F.col("_r.period")).alias("timestamp"),
        F.col("region"),
        F.col("_r.fueltype").alias("fuel_type"),
        decimal_value(F.col("_r.value")).alias("generation_mwh"),
    )
    return out.dropna(subset=["timestamp", "fuel_type", "generation_mwh"])


def with_hourly(payloads: DataFrame) -> DataFrame:
    """Add ``_json`` and ``_h``, the arrays of a weather body by name, each null if it is absent."""
    arrays = F.struct(*[json_array(F.col("_json"), f"$.hourly.{c}").alias(c) for c in ["time", *WEATHER_MEASURES]])
    return with_json(payloads).select("*", F.explode(F.array(arrays)).alias("_h"))


def weather_arrays_ok(hourly: Column) -> Column:
    """True when ``time`` and all 8 measure arrays are present and equally long."""
    n = F.size(hourly["time"])
    ok = hourly["time"].isNotNull()
    for m in WEATHER_MEASURES:
        ok = ok & hourly[m].isNotNull() & (F.size(hourly[m]) == n)
    return F.coalesce(ok, F.lit(False))


def decode_weather(payloads: DataFrame) -> DataFrame:
    """Zip the parallel hourly arrays into rows; JSON nulls and values that aren't numbers stay null.

    A response whose arrays differ in length is rejected whole, since zipping
    would pad the short ones.
    """
    keys = ["response_id", "region", "endpoint", "fetched_at"]
    parsed = with_hourly(payloads).where(weather_arrays_ok(F.col("_h")))
    zipped = F.arrays_zip(*[F.col("_h")[c].alias(c) for c in ["time"] + WEATHER_MEASURES])
    rows = parsed.select(*keys, F.inline(zipped))
    return rows.select(
        "response_id", "endpoint", "fetched_at",
        utc_minute(F.try_variant_get("time", "$", "string")).alias("timestamp"),
        "region",
        *[F.try_variant_get(m, "$", "double").alias(m) for m in WEATHER_MEASURES],
    ).where(F.col("timestamp").isNotNull())


def stitch_weather(decoded: DataFrame) -> DataFrame:
    """Within one fetch (region and UTC date of fetched_at), archive hours win over forecast hours.

    The archive row wins even when its values are null. Partitions of the
    window hold the few responses of one fetch and hour.
    """
    fetch = F.to_date("fetched_at")
    w = Window.partitionBy("region", "_fetch", "timestamp")
    is_archive = (F.col("endpoint") == "archive").cast("int")
    tagged = decoded.withColumn("_fetch", fetch).withColumn("_arch", F.max(is_archive).over(w))
    kept = tagged.where((F.col("endpoint") == "archive") | (F.col("_arch") == 0))
    return kept.drop("_fetch", "_arch")


def resolution_minutes(text: Column) -> Column:
    """ISO-8601 duration PTnM, PTnH or PnD as minutes; null otherwise."""
    t = F.trim(text)
    n_m = F.regexp_extract(t, r"^PT(\d+)M$", 1)
    n_h = F.regexp_extract(t, r"^PT(\d+)H$", 1)
    n_d = F.regexp_extract(t, r"^P(\d+)D$", 1)
    return (
        F.when(n_m != "", n_m.try_cast("long"))
        .when(n_h != "", n_h.try_cast("long") * 60)
        .when(n_d != "", n_d.try_cast("long") * 1440)
    )


def parse_xml_body(documents: DataFrame) -> DataFrame:
    return documents.withColumn("_x", F.from_xml("body", XML_BODY, XML_OPTIONS))


def ends_with_root(body: Column) -> Column:
    """True when nothing but comments, instructions and white space follows the end of the root element."""
    root = F.regexp_extract(body, r"<([^\s<>/!?]+)", 1)
    closing = F.concat(F.lit("</"), root, F.lit(">"))
    end = F.rtrim(F.regexp_replace(F.regexp_replace(body, r"\s+>", ">"), r"\s", " "))
    bare = F.rtrim(F.regexp_replace(end, r"<!--.*?-->|<\?.*?\?>", ""))
    return end.endswith(closing) | bare.endswith(closing) | bare.rlike(r"^\s*<[^<>]*/>$")


def xml_is_bad(x: Column, body: Column) -> Column:
    """Empty, blank or not well-formed XML."""
    return body.isNull() | (F.trim(body) == "") | x.isNull() | x["_corrupt_record"].isNotNull() | ~ends_with_root(body)


def decode_load_xml(documents: DataFrame) -> DataFrame:
    """Load points of each TimeSeries' first Period: start + resolution × (position − 1).

    Series whose first Period lacks a start or a usable resolution are
    skipped, as are points without a quantity.
    """
    parsed = parse_xml_body(documents).where(~xml_is_bad(F.col("_x"), F.col("body")))
    series = parsed.select("doc_id", "zone", F.explode("_x.TimeSeries").alias("_ts"))
    first = series.select("doc_id", "zone", F.get(F.col("_ts.Period"), 0).alias("_p"))
    first = first.select(
        "doc_id", "zone",
        F.try_to_timestamp(F.trim("_p.timeInterval.start"), F.lit("yyyy-MM-dd'T'HH:mm[:ss]XXX")).alias("_start"),
        resolution_minutes(F.col("_p.resolution")).alias("_step"),
        F.col("_p.Point").alias("_points"),
    ).where(F.col("_start").isNotNull() & F.col("_step").isNotNull())
    pts = first.select("doc_id", "zone", "_start", "_step", F.explode("_points").alias("_pt"))
    pos = F.trim("_pt.position").try_cast("long")
    qty = decimal_value(F.col("_pt.quantity"))
    return pts.select(
        "doc_id",
        F.timestamp_add("MINUTE", F.col("_step") * (pos - 1), F.col("_start")).alias("timestamp"),
        F.col("zone").alias("country"),
        qty.alias("load_mw"),
    ).where(F.col("load_mw").isNotNull() & pos.isNotNull())


def stamp_ingestion(df: DataFrame, source: str, at: Column | None = None) -> DataFrame:
    """Add the load time and the source tag."""
    return df.withColumns({"ingested_at": at if at is not None else F.current_timestamp(), "source": F.lit(source)})
