"""Hourly electricity and weather analytics on Spark.

The package turns landed grid feeds (demand, generation by fuel, weather and
zone load, plus their raw API payloads) into bronze, silver and gold tables,
reports and exploratory statistics over them, and trains, explains and serves
demand forecasting models on Spark.

Layout:
    functions/  column expressions (calendar parts, flags, weather features)
    sources/    decoders for raw payloads, bronze loads and table I/O
    operators/  DataFrame -> DataFrame cleaning, features, reports, statistics
    ml/         feature assembly, splits, metrics, boosted trees, SHAP, scoring
    streaming/  Structured Streaming versions of the incremental jobs
    plans/      end-to-end jobs that read a folder of landed tables
"""

__version__ = "0.1.0"
