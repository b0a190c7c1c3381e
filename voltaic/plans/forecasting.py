"""Forecasting jobs: split, baselines, boosted-tree training and tuning, explanation, scoring.

Fitted models, grid results and the chosen winner are written under the
job's lake folder. Later jobs (explanation, residuals, scoring) load the
saved winner instead of retraining, and a finished search is not repeated:
its results are read back, so a resumed run does only the missing work.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.ml import explain, scoring, trees
from voltaic.ml.metrics import mean_baseline as baseline_metrics
from voltaic.ml.metrics import regression_metrics, untrained_metrics, with_baseline, with_gain
from voltaic.ml.split import assemble_features as assemble
from voltaic.ml.split import chronological_split as split_rows
from voltaic.ml.split import shuffled_split as split_at_random
from voltaic.operators.day_ahead import DAY_AHEAD_FEATURES, day_ahead_features, fit_green_model, following_day, forecast_green_hours
from voltaic.operators.day_ahead import carbon_intensity as intensity_of
from voltaic.operators.known_ahead import day_ahead_training_set as known_day_ahead
from voltaic.operators.stats import histogram
from voltaic.plans.layers import Layers
from voltaic.schemas import KEY, LABEL, LEAK_FREE_FEATURES, MODEL_FEATURES
from voltaic.session import lake_dir, materialize
from voltaic.sources.landed import read_landed
from voltaic.sources.tables import overwrite_table, path_exists, union_sources

RESIDUAL_BINS = 50

GRID_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("extra_param", T.IntegerType()),
        T.StructField("cv_mae", T.DoubleType()),
        T.StructField("is_best", T.BooleanType()),
    ]
)


def search_key(features: list[str]) -> str:
    """Short hash of what a saved search depends on: features, grids, sampling and seed.

    Saved models and results are reused only by a job with the same settings.
    """
    parts = [features, [[str(c.shape()) for c in trees.grid(f)] for f in trees.FAMILIES], trees.SEED]
    return hashlib.sha1(json.dumps(parts).encode()).hexdigest()[:10]


def fingerprint(rows: DataFrame) -> str:
    """Short text that tells the contents of a table, whatever the order of its rows."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return hashlib.sha1(str(tuple(rows.agg(F.count(F.lit(1)), total).first())).encode()).hexdigest()[:10]


class ForecastStore:
    """Split, models and results of one forecasting run over one folder of landed tables."""

    def __init__(self, spark: SparkSession, data_dir: str, run: str = "all_features",
                 features: list[str] = MODEL_FEATURES):
        self.spark = spark
        self.layers = Layers(spark, data_dir)
        self.data_dir = data_dir
        self.run = run
        self.features = list(features)
        self.base = lake_dir(spark, data_dir, "forecasting")
        self._split: DataFrame | None = None

    @cached_property
    def root(self) -> str:
        """Folder of the models and results for these settings and exactly these rows; changed data gets a new one."""
        return f"{self.base}/{self.run}-{search_key(self.features)}-{fingerprint(self.split())}"

    # -- data -------------------------------------------------------------
    def split(self) -> DataFrame:
        """Gold rows with features, label, row index, split and fold (all 30 features kept).

        Written once per job to the store, which cuts the lineage: training,
        baselines and evaluation all read the same materialised rows.
        """
        if self._split is None:
            rows = split_rows(assemble(self.layers.gold, MODEL_FEATURES))
            self._split = overwrite_table(rows, f"{self.base}/split_{uuid.uuid4().hex[:8]}")
        return self._split

    def rows(self, which: str) -> DataFrame:
        return self.split().where(F.col("split") == which)

    # -- single fits ------------------------------------------------------
    def single_model(self, family: str) -> trees.Forest:
        path = f"{self.root}/single/{family}"
        if not path_exists(self.spark, f"{path}/about/_SUCCESS"):
            trees.fit(self.rows("train"), self.features, [trees.first_candidate(family)], path)
        return trees.load_forest(self.spark, path)

    # -- grid search ------------------------------------------------------
    def best_model(self, family: str) -> trees.Forest:
        """The family's best candidate, fitted on all training rows."""
        self.grid()
        return trees.load_forest(self.spark, f"{self.root}/best/{family}")

    def grid(self) -> DataFrame:
        """The 32 candidate rows; each family's best is refit and saved, and a finished search isn't repeated."""
        path = f"{self.root}/grid"
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.read.parquet(path)
        # Together, so that one family's refit, which keeps a single task busy, leaves no core idle.
        with ThreadPoolExecutor(len(trees.FAMILIES)) as pool:
            tuned = [pool.submit(inheritable_thread_target(self.spark)(self._tune), family) for family in trees.FAMILIES]
            found = [t.result() for t in tuned]
        rows = [dict(c.as_row(), cv_mae=mae, is_best=c == best) for scores, best, _ in found for c, mae in scores.items()]
        self._append_history([(best.family, best, scores[best], seconds) for scores, best, seconds in found])
        return overwrite_table(self.spark.createDataFrame(rows, GRID_SCHEMA), path)

    def _tune(self, family: str) -> tuple[dict[trees.Candidate, float], trees.Candidate, float]:
        """Score a family's candidates, fit the best one on all training rows and save it; also the seconds it took."""
        start = time.time()
        scores = trees.search(self.rows("train"), self.features, trees.grid(family))
        best = min(scores, key=scores.get)
        trees.fit(self.rows("train"), self.features, [best], f"{self.root}/best/{family}")
        return scores, best, time.time() - start

    def _append_history(self, entries) -> None:
        if not entries:
            return
        run_id = uuid.uuid4().hex[:12]
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        data = [
            (run_id, self.run, fam, json.dumps(c.as_row()), float(cv), float(sec), now, json.dumps(self.features))
            for fam, c, cv, sec in entries
        ]
        schema = "run_id string, run string, family string, params string, cv_mae double, train_seconds double, trained_at timestamp, features string"
        (
            self.spark.createDataFrame(data, schema)
            .write.mode("append")
            .partitionBy("run_id")
            .parquet(f"{self.base}/run_history")
        )

    # -- comparison and winner -------------------------------------------
    def tuned_forecasts(self) -> DataFrame:
        """Label and forecast of every row by the mean baseline and by each family's best model."""
        split = self.split()
        parts = [with_baseline(split).withColumn("model", F.lit("baseline"))]
        parts += [
            self.best_model(family).transform(split).withColumn("model", F.lit(trees.MODEL_NAMES[family]))
            for family in trees.FAMILIES
        ]
        return union_sources([p.select("model", "split", "label", "prediction") for p in parts])

    def tuned_metrics(self) -> DataFrame:
        """Unrounded metrics by model and split, written once."""
        path = f"{self.root}/tuned_metrics"
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.read.parquet(path)
        return overwrite_table(regression_metrics(self.tuned_forecasts(), ["model", "split"]), path)

    def winning_family(self) -> str:
        """The family with the lower mean absolute error on test rows; a tie goes to the depthwise one."""
        test = {r["model"]: r["mae"] for r in self.tuned_metrics().where("split = 'test'").collect()}
        return min(trees.FAMILIES, key=lambda f: test.get(trees.MODEL_NAMES[f], float("inf")))

    def leaderboard(self) -> DataFrame:
        path = f"{self.root}/leaderboard"
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.read.parquet(path)
        winner = trees.MODEL_NAMES[self.winning_family()]
        rounded = [F.bround(c, 2).alias(c) for c in ["mae", "rmse", "r2"]]
        board = self.tuned_metrics().select("model", "split", "n", *rounded, (F.col("model") == F.lit(winner)).alias("is_winner"))
        (
            board.withColumns({"run": F.lit(self.run), "run_id": F.lit(uuid.uuid4().hex[:12]), "recorded_at": F.current_timestamp()})
            .write.mode("append")
            .partitionBy("run_id")
            .parquet(f"{self.base}/run_metrics")
        )
        return overwrite_table(board, path)

    def winner(self) -> tuple[trees.Forest, str]:
        """The saved winning model, which holds its feature order, and its name."""
        family = self.winning_family()
        return self.best_model(family), trees.MODEL_NAMES[family]


def _predict_test(store: ForecastStore, model: trees.Forest) -> DataFrame:
    return model.transform(store.rows("test")).select(
        "timestamp", "region", F.col("label").alias("actual"), "prediction"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 model features in model order and the label, per gold row."""
    return assemble(Layers(spark, data_dir).gold)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row index, train/test split (80/20 by time) and contiguous CV folds of the gold rows."""
    keys = Layers(spark, data_dir).gold.select("timestamp", "region")
    return split_rows(keys).select("timestamp", "region", "row_index", "split", "cv_fold")


def shuffled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable random 80/20 split of the gold rows, for models that ignore time."""
    return split_at_random(Layers(spark, data_dir).gold_columns("timestamp", "region"))


def day_ahead_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each demand hour with what was known a day before it, free of later corrections and observed weather."""
    layers = Layers(spark, data_dir)
    return known_day_ahead(layers.landed("demand_readings"), layers.landed("weather_readings"))


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand forecast a day ahead by both tree families and their mean, for the test rows and each region's next day.

    Each forecast uses demand of at least 24 hours before, the calendar and the weather of its hour.
    """
    layers = Layers(spark, data_dir)
    rows = split_rows(layers.gold_columns(*KEY, LABEL)).withColumnRenamed(LABEL, "label")
    latest = layers.silver_demand.groupBy("region").agg(F.max("timestamp").alias("latest"))
    ahead = following_day(latest.join(rows.select("region").distinct(), "region", "left_semi"))
    targets = rows.unionByName(ahead.withColumn("split", F.lit("next_day")), allowMissingColumns=True)
    known = materialize(day_ahead_features(targets, layers.silver_demand, LABEL, layers.silver_weather))
    path = f"{lake_dir(spark, data_dir, 'forecasting')}/day_ahead"
    trees.fit(known.where("split = 'train'"), DAY_AHEAD_FEATURES, [trees.first_candidate(f) for f in trees.FAMILIES], path)
    forecast = known.where("split != 'train'").withColumnRenamed("label", "actual")
    for number, family in enumerate(trees.FAMILIES):
        forecast = trees.load_forest(spark, path, number).transform(forecast).withColumnRenamed("prediction", family)
    both = (F.col("depthwise") + F.col("leafcapped")) / 2
    return forecast.select(*KEY, "split", "actual", "depthwise", "leafcapped", both.alias("prediction"))


def carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carbon intensity of generation per region and hour."""
    return intensity_of(Layers(spark, data_dir).silver_generation)


def green_window_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carbon intensity of each region's next day, with the best three hours in a row to use power; the model is saved."""
    layers = Layers(spark, data_dir)
    intensity, weather = materialize(intensity_of(layers.silver_generation)), materialize(layers.silver_weather)
    model = fit_green_model(intensity, weather)
    model.write().overwrite().save(f"{lake_dir(spark, data_dir, 'forecasting')}/green_window")
    return forecast_green_hours(model, intensity, weather, layers.landed("grid_regions"))


def split_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split with demand and the demand of a day before alone, which needs no generation or weather."""
    rows = Layers(spark, data_dir).gold_columns("timestamp", "region", "demand_lag_24h", LABEL)
    return split_rows(rows.withColumnRenamed(LABEL, "label"))


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of predicting the training mean demand for every hour."""
    return baseline_metrics(split_demand(spark, data_dir))


def regression_metrics_untrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and gain over the baseline of the training-mean and day-ago forecasts."""
    return untrained_metrics(split_demand(spark, data_dir))


def train_gbt_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the depth-limited boosted trees (first grid candidate), save the model, predict test rows."""
    store = ForecastStore(spark, data_dir)
    return _predict_test(store, store.single_model("depthwise"))


def train_gbt_leafcapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the leaf-capped boosted trees (first grid candidate), save the model, predict test rows."""
    store = ForecastStore(spark, data_dir)
    return _predict_test(store, store.single_model("leafcapped"))


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold search over both 16-candidate grids; each family's best is refit."""
    return ForecastStore(spark, data_dir).grid()


def train_demand_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune both families, compare them with the mean baseline, save the winner."""
    return ForecastStore(spark, data_dir).leaderboard()


def tuned_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded metrics of each family's best model by split, its search score and its gain over the mean baseline."""
    store = ForecastStore(spark, data_dir)
    found = store.grid().where("is_best").select("family", "cv_mae")
    name = F.create_map(*[F.lit(x) for pair in trees.MODEL_NAMES.items() for x in pair])
    metrics = store.tuned_metrics()
    baseline = metrics.where("model = 'baseline'").select("split", F.col("mae").alias("baseline_mae"))
    return (
        with_gain(metrics)
        .join(found.select(name[F.col("family")].alias("model"), "cv_mae"), "model")
        .join(baseline, "split")
        .select("model", "split", "n", "mae", "rmse", "r2", "cv_mae", "baseline_mae", "gain_pct")
    )


def train_leak_free_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasting job on the 25 features that do not restate the label."""
    return ForecastStore(spark, data_dir, "leak_free", LEAK_FREE_FEATURES).leaderboard()


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature TreeSHAP contributions of the winner's test forecasts."""
    store = ForecastStore(spark, data_dir)
    return explain.shap_values(store.winner()[0], store.rows("test"))


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features ranked by mean absolute contribution to test forecasts."""
    return explain.shap_importance(shap_values(spark, data_dir))


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner residuals on test rows; 50-bin histograms of predictions and actuals are written beside."""
    store = ForecastStore(spark, data_dir)
    model, _ = store.winner()
    pred = _predict_test(store, model).select(
        "timestamp", "region", "actual", F.col("prediction").alias("predicted"),
        (F.col("actual") - F.col("prediction")).alias("residual"),
    )
    out = overwrite_table(pred, f"{store.root}/residuals")
    long = out.select(
        F.inline(
            F.array(
                F.struct(F.lit("predicted").alias("series"), F.col("predicted").alias("v")),
                F.struct(F.lit("actual").alias("series"), F.col("actual").alias("v")),
            )
        )
    )
    overwrite_table(histogram(long, "v", RESIDUAL_BINS, ["series"]), f"{store.root}/residual_histograms")
    return out


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid landed requests with the saved winner; invalid ones go to a quarantine table."""
    store = ForecastStore(spark, data_dir)
    model, name = store.winner()
    requests = read_landed(spark, data_dir, "forecast_requests")
    checked = scoring.validate_requests(requests)
    overwrite_table(checked.where(~F.col("valid")), f"{store.root}/request_rejects")
    return scoring.score_requests(model, name, requests)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed request against the 30 model features."""
    return scoring.validate_requests(read_landed(spark, data_dir, "forecast_requests"))
