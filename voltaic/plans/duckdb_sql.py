"""Independent SQL statements of what several jobs return, for DuckDB over the landed tables.

Each statement reads the landed tables as views named after them
(``demand_readings``, ``generation_readings``, ``grid_regions``) and
restates a job's result in plain SQL, so a test can compare the Spark job
with a second engine. Rounding goes through a decimal cast of the shortest
decimal text of the double, which is how Spark rounds doubles.
"""

from __future__ import annotations


def _r(expr: str, places: int) -> str:
    """Round half away from zero on the decimal text of a double."""
    return f"round(({expr})::VARCHAR::DECIMAL(38,12), {places})::DOUBLE"


def _re(expr: str, places: int) -> str:
    """Round half to even on the decimal text of a double."""
    return f"round_even(({expr})::VARCHAR::DECIMAL(38,12), {places})::DOUBLE"


def _cal(ts: str) -> str:
    u = f"({ts} AT TIME ZONE 'UTC')"
    return (
        f"hour({u})::INT AS hour_of_day, (dayofweek({u}) + 1)::INT AS day_of_week, "
        f"month({u})::INT AS month_of_year"
    )


SILVER_DEMAND_CTE = f"""
silver_demand AS (
  SELECT "timestamp", region, demand_mwh, ingested_at, source, {_cal('"timestamp"')}
  FROM (
    SELECT *, row_number() OVER (PARTITION BY "timestamp", region ORDER BY ingested_at, demand_mwh, source) AS rn
    FROM (
      SELECT "timestamp", region, CASE WHEN isnan(demand_mwh) THEN NULL ELSE demand_mwh END AS demand_mwh,
             ingested_at, source
      FROM demand_readings
    ) t
    WHERE "timestamp" IS NOT NULL AND region IS NOT NULL AND demand_mwh IS NOT NULL AND demand_mwh > 0
  ) d
  WHERE rn = 1
)"""

SILVER_GENERATION_CTE = f"""
silver_generation AS (
  SELECT "timestamp", region, upper(trim(fuel_type, ' ')) AS fuel_type, generation_mwh, ingested_at, source,
         (CASE WHEN fuel_type IN ('SUN', 'WND', 'WAT', 'GEO') THEN 1 ELSE 0 END)::INT AS is_renewable,
         {_cal('"timestamp"')}
  FROM (
    SELECT *, row_number() OVER (PARTITION BY "timestamp", region, fuel_type
                                 ORDER BY ingested_at, generation_mwh, source) AS rn
    FROM (
      SELECT "timestamp", region, fuel_type,
             CASE WHEN isnan(generation_mwh) THEN NULL ELSE generation_mwh END AS generation_mwh,
             ingested_at, source
      FROM generation_readings
    ) t
    WHERE "timestamp" IS NOT NULL AND region IS NOT NULL AND fuel_type IS NOT NULL
      AND generation_mwh IS NOT NULL AND generation_mwh >= -100
  ) g
  WHERE rn = 1
)"""


def _frame(fn: str, rows: int) -> str:
    return (
        f"{fn} OVER (PARTITION BY region ORDER BY \"timestamp\" "
        f"ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)"
    )


DEMAND_WINDOWS_CTE = f"""
demand_windows_raw AS (
  SELECT "timestamp", region, demand_mwh,
         {_r('ln(1 + demand_mwh)', 4)} AS demand_log,
         lag(demand_mwh, 1) OVER (PARTITION BY region ORDER BY "timestamp") AS demand_lag_1h,
         lag(demand_mwh, 24) OVER (PARTITION BY region ORDER BY "timestamp") AS demand_lag_24h,
         lag(demand_mwh, 168) OVER (PARTITION BY region ORDER BY "timestamp") AS demand_lag_168h,
         {_r(_frame('avg(demand_mwh)', 6), 1)} AS demand_roll_mean_6h,
         {_r(_frame('avg(demand_mwh)', 24), 1)} AS demand_roll_mean_24h,
         {_r(_frame('avg(demand_mwh)', 168), 1)} AS demand_roll_mean_168h,
         {_r(_frame('stddev_samp(demand_mwh)', 6), 1)} AS demand_roll_std_6h,
         {_r(_frame('stddev_samp(demand_mwh)', 24), 1)} AS demand_roll_std_24h,
         {_r(_frame('max(demand_mwh)', 24), 1)} AS demand_roll_max_24h
  FROM silver_demand
),
demand_windows AS (
  SELECT "timestamp", region, demand_mwh, demand_log, demand_lag_1h, demand_lag_24h, demand_lag_168h,
         demand_roll_mean_6h, demand_roll_mean_24h, demand_roll_mean_168h,
         demand_roll_std_6h, demand_roll_std_24h, demand_roll_max_24h,
         CASE WHEN demand_roll_mean_24h > 0 THEN {_r('demand_mwh / demand_roll_mean_24h', 4)} ELSE 1.0 END
           AS demand_vs_roll_mean
  FROM demand_windows_raw
),
gold_demand AS (
  SELECT w.*, s.hour_of_day, s.day_of_week, s.month_of_year,
         (CASE WHEN s.day_of_week IN (1, 7) THEN 1 ELSE 0 END)::INT AS is_weekend,
         (CASE WHEN s.hour_of_day BETWEEN 7 AND 10 OR s.hour_of_day BETWEEN 17 AND 21 THEN 1 ELSE 0 END)::INT
           AS is_peak_hour
  FROM demand_windows w JOIN silver_demand s USING ("timestamp", region)
  WHERE demand_lag_1h IS NOT NULL AND demand_lag_24h IS NOT NULL AND demand_lag_168h IS NOT NULL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


SILVER_DEMAND_SQL = _with(SILVER_DEMAND_CTE) + "\nSELECT * FROM silver_demand"

SILVER_GENERATION_SQL = _with(SILVER_GENERATION_CTE) + "\nSELECT * FROM silver_generation"

HOURLY_FUEL_MIX_SQL = _with(SILVER_GENERATION_CTE) + f"""
, sums AS (
  SELECT "timestamp", region,
         {_r('sum(generation_mwh)', 2)} AS total_gen_mwh,
         {_r('sum(CASE WHEN is_renewable = 1 THEN generation_mwh ELSE 0 END)', 2)} AS renewable_gen_mwh,
         {_r("sum(CASE WHEN fuel_type = 'SUN' THEN generation_mwh ELSE 0 END)", 2)} AS solar_gen_mwh,
         {_r("sum(CASE WHEN fuel_type = 'WND' THEN generation_mwh ELSE 0 END)", 2)} AS wind_gen_mwh,
         {_r("sum(CASE WHEN fuel_type = 'NG' THEN generation_mwh ELSE 0 END)", 2)} AS gas_gen_mwh,
         {_r("sum(CASE WHEN fuel_type = 'COL' THEN generation_mwh ELSE 0 END)", 2)} AS coal_gen_mwh
  FROM silver_generation GROUP BY "timestamp", region
)
SELECT "timestamp", region, total_gen_mwh, renewable_gen_mwh,
       CASE WHEN total_gen_mwh > 0 THEN {_r('renewable_gen_mwh / total_gen_mwh * 100', 2)} ELSE 0.0 END
         AS renewable_pct,
       solar_gen_mwh, wind_gen_mwh, gas_gen_mwh, coal_gen_mwh
FROM sums"""

DEMAND_WINDOW_FEATURES_SQL = _with(SILVER_DEMAND_CTE, DEMAND_WINDOWS_CTE) + "\nSELECT * FROM demand_windows"

TOP_DEMAND_SPIKES_SQL = _with(SILVER_DEMAND_CTE, DEMAND_WINDOWS_CTE) + f"""
SELECT region, "timestamp", {_r('demand_mwh', 0)} AS demand_mwh,
       {_r('demand_roll_mean_24h', 0)} AS roll_mean_24h, {_r('demand_vs_roll_mean', 3)} AS anomaly_ratio
FROM gold_demand
WHERE demand_vs_roll_mean > 1.30
ORDER BY anomaly_ratio DESC, region, "timestamp"
LIMIT 20"""

DEMAND_BY_REGION_SQL = _with(SILVER_DEMAND_CTE) + f"""
SELECT region, count(*) AS total_rows, min("timestamp") AS earliest, max("timestamp") AS latest,
       {_r('avg(demand_mwh)', 0)} AS avg_demand_mwh, {_r('max(demand_mwh)', 0)} AS peak_demand_mwh
FROM silver_demand GROUP BY region ORDER BY avg_demand_mwh DESC, region"""

AVG_GENERATION_BY_FUEL_SQL = f"""
SELECT fuel_type, {_r('avg(CASE WHEN isnan(generation_mwh) THEN NULL ELSE generation_mwh END)', 0)} AS avg_mwh
FROM generation_readings GROUP BY fuel_type ORDER BY avg_mwh DESC NULLS LAST, fuel_type NULLS LAST"""

FUEL_SUMMARY_SQL = _with(SILVER_GENERATION_CTE) + f"""
SELECT fuel_type, is_renewable, {_r('avg(generation_mwh)', 1)} AS avg_mwh, count(*) AS row_count
FROM silver_generation GROUP BY fuel_type, is_renewable ORDER BY avg_mwh DESC, fuel_type, is_renewable"""

RENEWABLE_SHARE_BY_REGION_SQL = _with(SILVER_GENERATION_CTE) + f"""
SELECT region,
       CASE WHEN sum(generation_mwh) = 0 THEN NULL ELSE
         {_r('sum(CASE WHEN is_renewable = 1 THEN generation_mwh ELSE 0 END) / sum(generation_mwh) * 100', 1)}
       END AS renewable_pct
FROM silver_generation GROUP BY region ORDER BY renewable_pct DESC NULLS LAST, region"""

CHECK_INVARIANTS_SQL = _with(SILVER_DEMAND_CTE) + """
SELECT 'demand_readings' AS table_name, 'unique_keys' AS check_name,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT "timestamp", region FROM demand_readings)))::BIGINT
         AS violations
FROM demand_readings
UNION ALL SELECT 'demand_readings', 'non_negative', count(*) FILTER (WHERE demand_mwh < 0)::BIGINT FROM demand_readings
UNION ALL SELECT 'demand_readings', 'zone_aware', 0::BIGINT
UNION ALL
SELECT 'silver_demand', 'unique_keys',
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT "timestamp", region FROM silver_demand)))::BIGINT
FROM silver_demand
UNION ALL SELECT 'silver_demand', 'non_negative', count(*) FILTER (WHERE demand_mwh < 0)::BIGINT FROM silver_demand
UNION ALL SELECT 'silver_demand', 'zone_aware', 0::BIGINT"""

RESOLVE_LOCATIONS_SQL = """
SELECT r.region,
       CASE WHEN g.latitude IS NOT NULL AND g.longitude IS NOT NULL THEN g.latitude END AS latitude,
       CASE WHEN g.latitude IS NOT NULL AND g.longitude IS NOT NULL THEN g.longitude END AS longitude,
       coalesce(g.latitude IS NOT NULL AND g.longitude IS NOT NULL, false) AS found
FROM (SELECT DISTINCT region FROM demand_readings WHERE region IS NOT NULL) r
LEFT JOIN grid_regions g ON g.region = r.region"""

ANOMALY_RATE_SQL = _with(SILVER_DEMAND_CTE, DEMAND_WINDOWS_CTE) + f"""
, per AS (
  SELECT region, count(*) AS n, count(*) FILTER (WHERE demand_vs_roll_mean > 1.3) AS anomaly_count
  FROM gold_demand GROUP BY region
)
SELECT region, anomaly_count / n AS anomaly_rate, anomaly_count::BIGINT AS anomaly_count,
       {_re('anomaly_count / n * 100', 2)} AS anomaly_pct, NULL::DOUBLE AS mean_region_pct
FROM per
UNION ALL
SELECT NULL, sum(anomaly_count) / sum(n), sum(anomaly_count)::BIGINT,
       {_re('sum(anomaly_count) / sum(n) * 100', 2)}, {_re('avg(anomaly_count / n * 100)', 2)}
FROM per
ORDER BY anomaly_rate DESC, region NULLS LAST"""

REGION_DEMAND_STATS_SQL = _with(SILVER_DEMAND_CTE, DEMAND_WINDOWS_CTE) + f"""
SELECT region, {_re('avg(demand_mwh)', 0)} AS mean, {_re('quantile_cont(demand_mwh, 0.5)', 0)} AS median,
       count(*) AS count
FROM gold_demand GROUP BY region ORDER BY mean DESC, region"""

TIME_PROFILES_SQL = _with(SILVER_DEMAND_CTE, DEMAND_WINDOWS_CTE) + """
, hours AS (SELECT hour_of_day AS bucket, avg(demand_mwh) AS avg_demand FROM gold_demand GROUP BY hour_of_day)
SELECT 'hour' AS grain, bucket::INT AS bucket, bucket::VARCHAR AS label, avg_demand FROM hours
UNION ALL
SELECT 'weekday', day_of_week::INT,
       ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][day_of_week], avg(demand_mwh)
FROM gold_demand GROUP BY day_of_week
UNION ALL
SELECT 'month', month_of_year::INT,
       ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'][month_of_year],
       avg(demand_mwh)
FROM gold_demand GROUP BY month_of_year
UNION ALL
SELECT 'overall', NULL::INT, 'mean of hourly means', avg(avg_demand) FROM hours"""

PEAK_HOUR_PROFILE_SQL = _with(SILVER_DEMAND_CTE, DEMAND_WINDOWS_CTE) + """
SELECT h.hour_of_day::INT AS hour_of_day,
       (CASE WHEN h.hour_of_day BETWEEN 7 AND 10 OR h.hour_of_day BETWEEN 17 AND 21 THEN 1 ELSE 0 END)::INT
         AS is_peak_hour,
       coalesce(m.avg_demand, 0.0) AS avg_demand
FROM (SELECT range AS hour_of_day FROM range(24)) h
LEFT JOIN (SELECT hour_of_day, avg(demand_mwh) AS avg_demand FROM gold_demand GROUP BY hour_of_day) m
  ON m.hour_of_day = h.hour_of_day
ORDER BY hour_of_day"""

BOX_STATS_SQL = _with(SILVER_DEMAND_CTE, DEMAND_WINDOWS_CTE) + """
, q AS (
  SELECT quantile_cont(demand_mwh, 0.25) AS q1, quantile_cont(demand_mwh, 0.5) AS median,
         quantile_cont(demand_mwh, 0.75) AS q3
  FROM gold_demand
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.q1, f.median, f.q3,
       min(demand_mwh) FILTER (WHERE demand_mwh >= f.lo) AS whisker_low,
       max(demand_mwh) FILTER (WHERE demand_mwh <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE demand_mwh < f.lo OR demand_mwh > f.hi) AS flier_count
FROM gold_demand, f GROUP BY f.q1, f.median, f.q3"""

IQR_OUTLIERS_SQL = _with(SILVER_DEMAND_CTE, DEMAND_WINDOWS_CTE) + """
, q AS (
  SELECT quantile_cont(demand_mwh, 0.25) AS q1, quantile_cont(demand_mwh, 0.75) AS q3 FROM gold_demand
), f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q)
SELECT region, "timestamp", demand_mwh, lower_bound, upper_bound
FROM gold_demand, f
WHERE demand_mwh < lower_bound OR demand_mwh > upper_bound"""

CHRONOLOGICAL_SPLIT_SQL = _with(SILVER_DEMAND_CTE, DEMAND_WINDOWS_CTE) + """
, idx AS (
  SELECT "timestamp", region, (row_number() OVER (ORDER BY "timestamp", region) - 1)::BIGINT AS row_index,
         count(*) OVER () AS n
  FROM gold_demand
), t AS (SELECT *, (n * 4) // 5 AS n_train FROM idx),
b AS (SELECT *, n_train // 3 AS base, n_train % 3 AS extra FROM t)
SELECT "timestamp", region, row_index,
       CASE WHEN row_index < n_train THEN 'train' ELSE 'test' END AS split,
       (CASE WHEN row_index >= n_train THEN NULL
             WHEN row_index < base + (extra > 0)::INT THEN 0
             WHEN row_index < 2 * base + (extra > 0)::INT + (extra > 1)::INT THEN 1
             ELSE 2 END)::INT AS cv_fold
FROM b"""

MEAN_BASELINE_SQL = _with(SILVER_DEMAND_CTE, DEMAND_WINDOWS_CTE) + f"""
, idx AS (
  SELECT demand_mwh AS y, row_number() OVER (ORDER BY "timestamp", region) - 1 AS i, count(*) OVER () AS n
  FROM gold_demand
), s AS (SELECT y, CASE WHEN i < (n * 4) // 5 THEN 'train' ELSE 'test' END AS split FROM idx),
m AS (SELECT avg(y) AS p FROM s WHERE split = 'train')
SELECT split, count(*) AS n, {_re('avg(abs(y - p))', 2)} AS mae, {_re('sqrt(avg((y - p) * (y - p)))', 2)} AS rmse,
       CASE WHEN var_pop(y) > 0 THEN {_re('1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*))', 2)} END AS r2
FROM s, m GROUP BY split"""

FUEL_MIX_CTE = f"""
mix_sums AS (
  SELECT "timestamp", region,
         {_r('sum(generation_mwh)', 2)} AS total_gen_mwh,
         {_r('sum(CASE WHEN is_renewable = 1 THEN generation_mwh ELSE 0 END)', 2)} AS renewable_gen_mwh,
         {_r("sum(CASE WHEN fuel_type = 'SUN' THEN generation_mwh ELSE 0 END)", 2)} AS solar_gen_mwh,
         {_r("sum(CASE WHEN fuel_type = 'WND' THEN generation_mwh ELSE 0 END)", 2)} AS wind_gen_mwh,
         {_r("sum(CASE WHEN fuel_type = 'COL' THEN generation_mwh ELSE 0 END)", 2)} AS coal_gen_mwh
  FROM silver_generation GROUP BY "timestamp", region
),
gold_mix AS (
  SELECT g.*, m.solar_gen_mwh, m.wind_gen_mwh, m.coal_gen_mwh,
         CASE WHEN m.total_gen_mwh IS NULL THEN NULL
              WHEN m.total_gen_mwh > 0 THEN {_r('m.renewable_gen_mwh / m.total_gen_mwh * 100', 2)}
              ELSE 0.0 END AS renewable_pct
  FROM gold_demand g LEFT JOIN mix_sums m USING ("timestamp", region)
)"""

_GOLD_MIX = _with(SILVER_DEMAND_CTE, SILVER_GENERATION_CTE, DEMAND_WINDOWS_CTE, FUEL_MIX_CTE)

RENEWABLE_BY_HOUR_SQL = _GOLD_MIX + """
SELECT hour_of_day, avg(renewable_pct) AS avg_renewable_pct FROM gold_mix GROUP BY hour_of_day ORDER BY hour_of_day"""

DAY_TYPE_SUMMARY_SQL = _GOLD_MIX + f"""
SELECT region, CASE WHEN is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       {_r('avg(demand_mwh)', 0)} AS avg_demand_mwh, {_r('avg(renewable_pct)', 1)} AS avg_renewable_pct,
       count(*) AS rows
FROM gold_mix GROUP BY 1, 2 ORDER BY region, day_type"""

WEEKEND_PIVOT_SQL = _GOLD_MIX + """
SELECT region, 'demand_mwh' AS measure,
       avg(demand_mwh) FILTER (WHERE is_weekend = 0) AS weekday, avg(demand_mwh) FILTER (WHERE is_weekend = 1) AS weekend
FROM gold_mix GROUP BY region
UNION ALL
SELECT region, 'renewable_pct',
       avg(renewable_pct) FILTER (WHERE is_weekend = 0), avg(renewable_pct) FILTER (WHERE is_weekend = 1)
FROM gold_mix GROUP BY region
ORDER BY measure, weekday DESC NULLS LAST, region"""

RENEWABLE_MIX_BY_REGION_SQL = _GOLD_MIX + f"""
, per AS (
  SELECT region, avg(renewable_pct) AS p, avg(solar_gen_mwh) AS s, avg(wind_gen_mwh) AS w, avg(coal_gen_mwh) AS c
  FROM gold_mix GROUP BY region
), both_rows AS (
  SELECT * FROM per UNION ALL SELECT NULL, avg(p), avg(s), avg(w), avg(c) FROM per
)
SELECT region, {_re('p', 1)} AS avg_renewable_pct, {_re('s', 1)} AS avg_solar_mwh, {_re('w', 1)} AS avg_wind_mwh,
       {_re('c', 1)} AS avg_coal_mwh
FROM both_rows ORDER BY avg_renewable_pct DESC NULLS LAST, region NULLS LAST"""

PEAK_HISTOGRAM_SQL = _with(SILVER_DEMAND_CTE, DEMAND_WINDOWS_CTE) + """
, b AS (
  SELECT is_peak_hour, min(demand_mwh) AS mn, max(demand_mwh) AS mx FROM gold_demand GROUP BY is_peak_hour
), e AS (
  SELECT is_peak_hour,
         CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo0,
         CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi0
  FROM b
), w AS (SELECT *, (hi0 - lo0) / 40 AS width FROM e),
bins AS (
  SELECT w.is_peak_hour, k.range::INT AS bin,
         w.lo0 + (k.range - 1) * w.width AS lo,
         CASE WHEN k.range = 40 THEN w.hi0 ELSE w.lo0 + k.range * w.width END AS hi
  FROM w, range(1, 41) k
)
SELECT bins.is_peak_hour, bins.bin, bins.lo, bins.hi,
       (SELECT count(*) FROM gold_demand g
        WHERE g.is_peak_hour = bins.is_peak_hour AND g.demand_mwh >= bins.lo
          AND (g.demand_mwh < bins.hi OR (bins.bin = 40 AND g.demand_mwh <= bins.hi))) AS count
FROM bins"""

ORACLE_SQL = {
    "silver_demand": SILVER_DEMAND_SQL,
    "silver_generation": SILVER_GENERATION_SQL,
    "hourly_fuel_mix": HOURLY_FUEL_MIX_SQL,
    "demand_window_features": DEMAND_WINDOW_FEATURES_SQL,
    "top_demand_spikes": TOP_DEMAND_SPIKES_SQL,
    "demand_by_region": DEMAND_BY_REGION_SQL,
    "avg_generation_by_fuel": AVG_GENERATION_BY_FUEL_SQL,
    "fuel_summary": FUEL_SUMMARY_SQL,
    "renewable_share_by_region": RENEWABLE_SHARE_BY_REGION_SQL,
    "check_invariants": CHECK_INVARIANTS_SQL,
    "resolve_locations": RESOLVE_LOCATIONS_SQL,
    "anomaly_rate": ANOMALY_RATE_SQL,
    "region_demand_stats": REGION_DEMAND_STATS_SQL,
    "time_profiles": TIME_PROFILES_SQL,
    "peak_hour_profile": PEAK_HOUR_PROFILE_SQL,
    "box_stats": BOX_STATS_SQL,
    "iqr_outliers": IQR_OUTLIERS_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "mean_baseline": MEAN_BASELINE_SQL,
    "renewable_by_hour": RENEWABLE_BY_HOUR_SQL,
    "day_type_summary": DAY_TYPE_SUMMARY_SQL,
    "weekend_pivot": WEEKEND_PIVOT_SQL,
    "renewable_mix_by_region": RENEWABLE_MIX_BY_REGION_SQL,
    "peak_histogram": PEAK_HISTOGRAM_SQL,
}
