"""Daily ingest jobs: landed payloads -> bronze tables, plus the full daily refresh."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators.cleaning import clean_demand, clean_generation, clean_weather
from voltaic.operators.features import build_gold
from voltaic.operators.reports import table_coverage
from voltaic.operators.requests import region_coordinates, weather_requests
from voltaic.schemas import BRONZE_DEMAND, BRONZE_GENERATION, BRONZE_LOAD, BRONZE_WEATHER
from voltaic.session import configure, lake_dir
from voltaic.sources import bronze
from voltaic.sources.landed import read_landed
from voltaic.sources.ledger import FEEDS, LandingLedger
from voltaic.sources.rejects import payload_rejects as find_rejects
from voltaic.sources.tables import bronze_view, load_id, overwrite_table, union_sources

DEFAULT_AS_OF = datetime(2024, 2, 1, 0, 0, tzinfo=timezone.utc)
DEFAULT_DAYS_BACK = 2


class BronzeLake:
    """The bronze tables of one job for one folder of landed tables."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self.root = lake_dir(spark, data_dir, job)

    def landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.data_dir, name)

    def path(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def load_of(self, kind: str, *params: object) -> str:
        return load_id(self.landed(kind), "doc_id" if kind == "load_documents" else "response_id", kind, *params)

    def ingest_demand(self) -> DataFrame:
        return bronze.load_demand(
            self.landed("demand_payloads"), self.landed("demand_readings"),
            self.path("eia_demand"), self.load_of("demand_payloads"),
        )

    def ingest_generation(self) -> DataFrame:
        return bronze.load_generation(
            self.landed("fuel_payloads"), self.landed("generation_readings"),
            self.path("eia_generation"), self.load_of("fuel_payloads"),
        )

    def ingest_weather(self) -> DataFrame:
        return bronze.load_weather(
            self.landed("weather_payloads"), self.landed("weather_readings"),
            self.path("weather"), self.load_of("weather_payloads"),
        )

    def ingest_load(self) -> DataFrame:
        return bronze.load_zone_load(
            self.landed("load_documents"), bronze.empty_landed(self.spark, BRONZE_LOAD),
            self.path("entso_load"), self.load_of("load_documents"),
        )

    def ingest_recent_demand(self, as_of: datetime, days_back: int) -> DataFrame:
        return bronze.load_recent_demand(
            self.landed("demand_payloads"), self.landed("demand_readings"),
            self.path("eia_demand"), self.load_of("demand_payloads", as_of.isoformat(), days_back),
            as_of, days_back,
        )

    def demand(self) -> DataFrame:
        return bronze_view(self.landed("demand_readings"), self.path("eia_demand"), BRONZE_DEMAND)

    def generation(self) -> DataFrame:
        return bronze_view(self.landed("generation_readings"), self.path("eia_generation"), BRONZE_GENERATION)

    def weather(self) -> DataFrame:
        return bronze_view(self.landed("weather_readings"), self.path("weather"), BRONZE_WEATHER)

    def zone_load(self) -> DataFrame:
        return bronze_view(bronze.empty_landed(self.spark, BRONZE_LOAD), self.path("entso_load"), BRONZE_LOAD)

    def rejects(self) -> DataFrame:
        return find_rejects(
            self.landed("demand_payloads"), self.landed("fuel_payloads"),
            self.landed("weather_payloads"), self.landed("load_documents"),
        )

    def load_pending(self, day_by_day: bool) -> DataFrame:
        """Read every landing that the ledger lacks into the bronze tables; returns the whole ledger."""
        parts = []
        for table, feed in FEEDS.items():
            landed = self.landed(feed.readings) if feed.readings else bronze.empty_landed(self.spark, feed.schema)
            ledger = LandingLedger(self.spark, feed, f"{self.root}/ledger/{table}", self.path(feed.bronze))
            parts.append(ledger.load(self.landed(table), landed, day_by_day).select(F.lit(table).alias("source_table"), "*"))
        return union_sources(parts)


def ingest_demand_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode landed demand responses and append unseen (timestamp, region) rows to bronze demand."""
    return BronzeLake(spark, data_dir, "ingest_demand_responses").ingest_demand()


def ingest_fuel_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode landed generation responses and append unseen (timestamp, region, fuel) rows."""
    return BronzeLake(spark, data_dir, "ingest_fuel_responses").ingest_generation()


def ingest_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and stitch weather responses and append unseen hours to bronze weather."""
    return BronzeLake(spark, data_dir, "ingest_weather_responses").ingest_weather()


def ingest_load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode XML load documents into the bronze load table."""
    return BronzeLake(spark, data_dir, "ingest_load_documents").ingest_load()


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landings that cannot be decoded to the quarantine table and return them."""
    lake = BronzeLake(spark, data_dir, "payload_rejects")
    return overwrite_table(lake.rejects(), f"{lake.root}/quarantine/payload_rejects")


def refresh_recent_demand(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          days_back: int = DEFAULT_DAYS_BACK) -> DataFrame:
    """Incremental demand load of the lookback window before ``as_of``, merged idempotently."""
    return BronzeLake(spark, data_dir, "refresh_recent_demand").ingest_recent_demand(as_of, days_back)


def bronze_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and time span of each bronze table after loading every feed."""
    lake = BronzeLake(spark, data_dir, "bronze_coverage")
    lake.ingest_demand()
    lake.ingest_generation()
    lake.ingest_weather()
    lake.ingest_load()
    return table_coverage(
        {
            "eia_demand": lake.demand(),
            "eia_generation": lake.generation(),
            "weather": lake.weather(),
            "entso_load": lake.zone_load(),
        }
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily batch: ingest every feed, rebuild the silver tables, rebuild gold.

    Each step writes a table; every write is an idempotent overwrite or a
    load-partition overwrite, so re-running or resuming yields the same tables.
    Only landings that no earlier run has read are decoded.
    """
    lake = BronzeLake(spark, data_dir, "daily_refresh")
    lake.load_pending(day_by_day=False)
    overwrite_table(lake.rejects(), f"{lake.root}/quarantine/payload_rejects")
    silver = f"{lake.root}/silver"
    demand = overwrite_table(clean_demand(lake.demand()), f"{silver}/eia_demand")
    generation = overwrite_table(clean_generation(lake.generation()), f"{silver}/eia_generation")
    weather = overwrite_table(clean_weather(lake.weather()), f"{silver}/weather")
    # Written weather is several times smaller than in memory, too little to tell that it can't be broadcast.
    return overwrite_table(build_gold(demand, generation, weather.hint("merge")), f"{lake.root}/gold/ml_features")


def landing_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every feed as one run per day would, each landing once, and list what each landing gave."""
    return BronzeLake(spark, data_dir, "landing_ledger").load_pending(day_by_day=True)


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every region seen in demand data; unknown regions are kept with found = false."""
    configure(spark)
    regions = read_landed(spark, data_dir, "demand_readings").select("region").where(
        F.col("region").isNotNull()
    ).distinct()
    grid = read_landed(spark, data_dir, "grid_regions").select("region", "latitude", "longitude")
    j = regions.join(grid, "region", "left")
    found = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return j.select(
        "region",
        F.when(found, F.col("latitude")).alias("latitude"),
        F.when(found, F.col("longitude")).alias("longitude"),
        found.alias("found"),
    )


#: Coordinates that a caller gives for regions of their own, or to correct the table's.
DEFAULT_COORDINATES = {"CAL": (36.7783, -119.4179), "NY": (42.9538, None), "SITE1": (42.3601, -71.0589)}


def weather_request_plan(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days_back: int = 30,
                         days_forward: int = 2, coordinates: dict[str, tuple[float | None, float | None]] = DEFAULT_COORDINATES
                         ) -> DataFrame:
    """The weather requests of a load; regions left out for lack of coordinates are written to a table of their own."""
    configure(spark)
    placed = region_coordinates(read_landed(spark, data_dir, "grid_regions"), coordinates)
    left_out = placed.where("latitude is null or longitude is null").select("region")
    overwrite_table(left_out, f"{lake_dir(spark, data_dir, 'weather_request_plan')}/regions_left_out")
    return weather_requests(placed, as_of, days_back, days_forward)


def zone_load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily point count, mean, peak and minimum load per zone from the landed XML documents."""
    from voltaic.operators.feeds import zone_load_daily as daily
    from voltaic.sources.decoders import decode_load_xml

    configure(spark)
    return daily(decode_load_xml(read_landed(spark, data_dir, "load_documents")))


def weather_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature forecast error against archive values per region and lead day."""
    from voltaic.operators.feeds import forecast_skill
    from voltaic.sources.decoders import decode_weather

    configure(spark)
    return forecast_skill(decode_weather(read_landed(spark, data_dir, "weather_payloads")))
