"""Forecasting jobs: training and scoring, baselines, leaderboard, importance,
model bundles, batch forecasts and city reports.

The prepared series and the fitted models are checkpointed once per training
(several forecasts read them), which also cuts the long lineage back to the raw
readings.  Training publishes a bundle; the serving jobs load the newest one of
their data folder and train only where there is none.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions import levels
from airshed.operators import forecast, merge, requests, rolling, series, spatial, stations, weather
from airshed.plans import merged as merged_jobs
from airshed.session import checkpoint_dir, cut_lineage, use_utc
from airshed.sources import tables

TARGET = "aqi"
HORIZON = 1
CONTEXT_DAYS = forecast.LAGS
FEATURES = series.MODEL_FEATURES


def prepared(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Training frame with hold-out marks, checkpointed."""
    return marked(station_days(spark, data_dir), target)


def station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table with one row per station and day, sub-indices included, so that any of its indices can be a target."""
    columns = merge.DEDUPED_COLUMNS + schemas.SUB_INDEX_COLUMNS
    return merge.dedupe_most_complete(merged_jobs.merged_from(spark, data_dir), columns=columns)


def marked(days: DataFrame, target: str) -> DataFrame:
    return cut_lineage(forecast.mark_holdout(forecast.training_frame(days, target), HORIZON))


def train(frame: DataFrame, ridge: float = forecast.RIDGE, max_order: int = forecast.LAGS) -> dict[str, DataFrame]:
    """Fit the tabular, AR and ensemble models and score them on each station's last day.

    ``tabular``, ``blend`` and ``stations`` are the models; ``predictions`` and
    ``scores`` are those of the hold-out.
    """
    held_out, valid = frame.filter("is_holdout AND n_item >= 2"), frame.filter("is_valid")
    tabular = cut_lineage(forecast.fit_tabular(frame, FEATURES, ridge))
    _, ar_valid = forecast.fit_arima(frame, valid, max_order)
    blend = cut_lineage(forecast.blend_sums(forecast.predict_tabular(tabular, valid, FEATURES), ar_valid, valid))
    by_table = forecast.predict_tabular(tabular, held_out, FEATURES).filter("prediction IS NOT NULL")
    _, by_station = forecast.fit_arima(frame, held_out, max_order)
    by_model = {"tabular": by_table, "arima": by_station, "ensemble": forecast.blend(by_table, by_station, blend)}
    predictions = None
    for name, p in by_model.items():
        weight = F.col("weight") if name == "ensemble" else F.lit(None).cast("double")
        p = p.select(F.lit(name).alias("model"), "item_id", "timestamp", "prediction", weight.alias("weight"))
        predictions = p if predictions is None else predictions.unionByName(p)
    predictions = cut_lineage(predictions)
    return {
        "tabular": tabular,
        "blend": blend,
        "stations": forecast.fit_ar_groups(frame, max_order),
        "predictions": predictions,
        "scores": cut_lineage(forecast.leaderboard(forecast.scores(predictions, held_out))),
    }


def aqi_forecast_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train next-day AQI models, score them on each station's last day, rank and publish them."""
    _, result = train_and_publish(spark, data_dir)
    return result["scores"].select("model", "n", "rmse", "mae", "mse", "rank", "is_best")


def tabular_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out next-day forecasts of the cross-station regression model."""
    frame = prepared(spark, data_dir)
    pred = forecast.predict_tabular(forecast.fit_tabular(frame, FEATURES), frame.filter("is_holdout"), FEATURES)
    return pred.filter(F.col("prediction").isNotNull())


def station_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station AR(p) forecasts of each station's held-out day, with the chosen order."""
    frame = prepared(spark, data_dir)
    coefs, pred = forecast.fit_arima(frame, frame.filter("is_holdout"))
    return pred.join(coefs.select("item_id", "p", "n_obs"), "item_id", "left")


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend of the tabular and AR forecasts with weights fitted on earlier validation days."""
    pred = train(prepared(spark, data_dir))["predictions"].filter("model = 'ensemble'")
    return pred.select("item_id", "timestamp", "prediction", F.col("weight").alias("weight_tabular"), (1 - F.col("weight")).alias("weight_arima"))


def baseline_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's AQI and the seasonal weather formula, scored against observed AQI."""
    use_utc(spark)
    d = merged_jobs.merged_dedupe(spark, data_dir).filter(F.col("aqi").isNotNull())
    truth = d.select(F.col("station_id").alias("item_id"), F.col("date").alias("timestamp"), F.col("aqi").cast("double").alias("target"))
    prev = truth.select("item_id", F.date_add("timestamp", 1).alias("timestamp"), F.col("target").alias("prediction"))
    persistence = prev.withColumn("model", F.lit("persistence"))
    heur = d.select(
        F.col("station_id").alias("item_id"), F.col("date").alias("timestamp"),
        weather.heuristic_aqi(F.col("temp"), F.col("wdsp"), F.col("date")).alias("prediction"),
    ).withColumn("model", F.lit("heuristic"))
    return forecast.scores(persistence.unionByName(heur), truth)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored baselines ranked by rmse per target, naming the best."""
    s = baseline_forecast_scores(spark, data_dir).withColumn("target", F.lit(TARGET))
    board = forecast.leaderboard(s, ["target"])
    return board.select("target", "model", "rmse", "rank", "is_best", "best_model")


def feature_importance(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Rise in hold-out RMSE when one feature is shuffled across rows (fixed seed)."""
    frame = prepared(spark, data_dir)
    held_out = frame.filter("is_holdout")
    models = cut_lineage(forecast.fit_tabular(frame, FEATURES))
    tried = forecast.predict_tabular(models, held_out, FEATURES).withColumn("model", F.lit(""))
    for i, feature in enumerate(forecast.usable_features(held_out, FEATURES)):
        shuffled = forecast.predict_tabular(models, forecast.permuted(held_out, feature, seed + i), FEATURES)
        tried = tried.unionByName(shuffled.withColumn("model", F.lit(feature)))
    rmse = cut_lineage(forecast.scores(tried.filter("prediction IS NOT NULL"), held_out))
    base = rmse.filter("model = ''").select(F.col("rmse").alias("_base"))
    rise = rmse.crossJoin(base).select(F.col("model").alias("feature"), (F.col("rmse") - F.col("_base")).alias("importance"))
    names = spark.createDataFrame([(f,) for f in FEATURES], "feature string")
    return names.join(rise, "feature", "left").select("feature", F.coalesce("importance", F.lit(0.0)).alias("importance"))


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each model's one-day-ahead forecast for every station and day but a station's first.

    All forecasts use only days before the one forecast, of any station; so do the weights of the blend.
    """
    frame = prepared(spark, data_dir)
    models = cut_lineage(forecast.fit_tabular(frame, FEATURES))
    by_station = cut_lineage(rolling.station_forecasts(frame))
    asked = frame.join(by_station.select("item_id", "timestamp"), ["item_id", "timestamp"], "left_semi")
    by_table = cut_lineage(forecast.predict_tabular(models, asked, FEATURES))
    blended = forecast.blend(by_table, by_station, forecast.blend_sums(by_table, by_station, frame))
    found = rolling.residuals({"tabular": by_table, "arima": by_station, "ensemble": blended}, frame)
    return found.select(
        F.col("item_id").alias("station_id"), F.col("timestamp").alias("date"), "model", F.col("target").cast("int").alias("observed"),
        F.col("prediction").alias("forecast"), "residual", F.col("item_mae").alias("station_mae"),
    )


# Settings of ``train`` by target, where they differ from the default. Ozone follows the season more than its last days.
TARGET_SETTINGS = {"o3_aqi": {"max_order": 7}}


def pollutant_forecast_training(spark: SparkSession, data_dir: str, targets: list[str] = schemas.SUB_INDEX_COLUMNS) -> DataFrame:
    """Train, score and publish next-day models of each pollutant's own index.

    The merged table is built once; each target then has its own rows, models and bundle.
    """
    use_utc(spark)
    days = cut_lineage(station_days(spark, data_dir))
    boards = None
    for target in targets:
        result = train(marked(days, target), **TARGET_SETTINGS.get(target, {}))
        publish(spark, result, data_dir, model_root(spark), target)
        board = result["scores"].select(F.lit(target).alias("target"), "model", "n", "rmse", "mae", "mse", "rank", "is_best")
        boards = board if boards is None else boards.unionByName(board)
    return boards


# ------------------------------------------------------------ bundles ----

BUNDLE_TABLES = ("tabular", "blend", "stations", "scores")
CATALOGUE = "version string, target string, source string, horizon int, features array<string>, best string, folder string"


def model_root(spark: SparkSession) -> str:
    """Folder for model bundles: ``airshed.model.dir`` if set, else under the checkpoint folder."""
    return spark.conf.get("airshed.model.dir", None) or os.path.join(checkpoint_dir(spark), "airshed-models")


def publish(spark: SparkSession, result: dict[str, DataFrame], source: str, root: str, target: str = TARGET) -> str:
    """Write the models and scores as tables to a new folder, then enter it in the catalogue.

    A bundle counts only once it is in the catalogue, so a broken-off one is never served.
    """
    version = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d%H%M%S")
    folder = f"{root}/bundles/{version}-{uuid.uuid4().hex}"
    for name in BUNDLE_TABLES:
        result[name].write.parquet(f"{folder}/{name}")
    best = result["scores"].filter("is_best").first()
    row = (version, target, source, HORIZON, FEATURES, best["model"] if best else "tabular", folder)
    spark.createDataFrame([row], CATALOGUE).coalesce(1).write.mode("append").parquet(f"{root}/catalogue")
    return folder


def newest_bundle(spark: SparkSession, source: str, root: str, target: str = TARGET) -> dict | None:
    """The newest bundle trained on ``source``: its catalogue entry and tables; None where there is none."""
    try:
        entries = spark.read.schema(CATALOGUE).parquet(f"{root}/catalogue")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    entry = entries.filter((F.col("source") == source) & (F.col("target") == target)).orderBy(F.desc("version"), F.desc("folder")).first()
    return entry and entry.asDict() | {name: spark.read.parquet(f"{entry['folder']}/{name}") for name in BUNDLE_TABLES}


def train_and_publish(spark: SparkSession, data_dir: str, root: str | None = None, target: str = TARGET, **settings) -> tuple[str, dict]:
    """Train on any numeric column of the merged table, with its own settings of ``train``, and publish."""
    result = train(prepared(spark, data_dir, target), **settings)
    return publish(spark, result, data_dir, root or model_root(spark), target), result


def served_bundle(spark: SparkSession, data_dir: str) -> dict:
    """The newest published bundle of this data; trained now if none is published."""
    root = model_root(spark)
    found = newest_bundle(spark, data_dir, root)
    if found is None:
        train_and_publish(spark, data_dir, root)
        found = newest_bundle(spark, data_dir, root)
    return found


def model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a bundle, load the newest and report what it holds."""
    train_and_publish(spark, data_dir)
    bundle = newest_bundle(spark, data_dir, model_root(spark))
    about = [F.lit(bundle[c]).alias(c) for c in ("version", "target", "horizon")]
    return bundle["scores"].select(*about, F.lit(len(bundle["features"])).alias("n_features"), "model", "n", "rmse", "mae", "rank", "is_best")


# ---------------------------------------------------------------- serving ----

def serving_frame(deduped: DataFrame, origins: DataFrame, days: int = CONTEXT_DAYS) -> DataFrame:
    """Model input rows for (station_id, origin) requests from the ``days`` days before each origin.

    Absent days are added, gaps filled forward then backward inside the window,
    and the position comes from the first non-null values in the window.  The
    forecast row's dynamic features are the last window day's values
    (yesterday's, as in training).
    """
    p = series.panel(deduped).withColumnRenamed("item_id", "station_id").withColumnRenamed("timestamp", "date")
    win = series.context_windows_for(p, origins, days)
    filled = series.fill_forward_backward(win, series.DYNAMIC_FEATURES + ["target"], "station_id", "date", ["origin"])
    last = filled.filter(F.col("date") == F.date_sub("origin", 1))
    recent = filled.groupBy("station_id", "origin").agg(
        F.sort_array(F.collect_list(F.struct("date", "target"))).alias("_hist")
    )
    rows = last.join(recent, ["station_id", "origin"], "left").select(
        F.col("station_id").alias("item_id"),
        F.col("origin").alias("timestamp"),
        *series.STATIC_FEATURES,
        *series.DYNAMIC_FEATURES,
        F.filter(F.transform("_hist", lambda s: s["target"]), lambda v: v.isNotNull()).alias("recent_targets"),
    )
    return rows


def score_serving(bundle: dict, rows: DataFrame) -> DataFrame:
    """``item_id, timestamp, mean, status`` from the bundle's best model.

    Each day is served by models that have seen only days before it.  Where the
    best model has no forecast, the tabular one's counts; ``status`` is ``ok``,
    or ``no_history`` (with a null ``mean``) where no training day came before.
    """
    tab = forecast.predict_tabular(bundle["tabular"], rows, bundle["features"])
    fits = bundle["stations"].select("item_id", "intercept", "coefs", "trained_until")
    ar = rows.select("item_id", "timestamp", "recent_targets").join(fits, "item_id").filter("trained_until < timestamp")
    ar = ar.select("item_id", "timestamp", forecast.ar_forecast("recent_targets").alias("prediction"))
    if bundle["best"] == "ensemble":
        best = forecast.blend(tab, ar, bundle["blend"]).withColumnRenamed("prediction", "mean")
    elif bundle["best"] == "arima":
        best = tab.join(ar.withColumnRenamed("prediction", "_ar"), ["item_id", "timestamp"], "left").withColumn("mean", F.coalesce("_ar", "prediction"))
    else:
        best = tab.withColumnRenamed("prediction", "mean")
    return best.select("item_id", "timestamp", "mean", F.when(F.col("mean").isNull(), "no_history").otherwise("ok").alias("status"))


def batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day forecast for every station with recent data, from the newest bundle."""
    use_utc(spark)
    bundle = served_bundle(spark, data_dir)
    deduped = cut_lineage(merged_jobs.merged_dedupe(spark, data_dir))
    scored = deduped.filter(F.col("aqi").isNotNull())
    origin = series.forecast_origin(scored).select(F.col("forecast_date").alias("origin"))
    recent = scored.crossJoin(F.broadcast(origin)).filter(
        (F.col("date") >= F.date_sub("origin", CONTEXT_DAYS)) & (F.col("date") < F.col("origin"))
    ).select("station_id", "origin").distinct()
    return score_serving(bundle, serving_frame(deduped, recent)).select("item_id", "timestamp", "mean")


def city_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and date request: status, nearest station, forecast AQI, level and
    placeholder pollutant levels."""
    use_utc(spark)
    checked = requests.check_forecast_requests(tables.forecast_requests(spark, data_dir), tables.cities(spark, data_dir))
    w = tables.weather(spark, data_dir)
    pos = stations.station_positions(w)
    cities = tables.cities(spark, data_dir).select(F.col("id").alias("city_key"), "latitude", "longitude")
    near = spatial.nearest(cities, pos, "city_key", "station_id", 16100.0)
    j = checked.join(near.withColumnRenamed("city_key", "_ck"), F.col("_city_key") == F.col("_ck"), "left")
    status = F.when(F.col("status") != "ok", F.col("status")).when(F.col("station_id").isNull(), F.lit("no_station")).otherwise(F.lit("ok"))
    j = j.withColumn("status", status)

    bundle = served_bundle(spark, data_dir)
    deduped = cut_lineage(merged_jobs.merged_dedupe(spark, data_dir))
    ok = j.filter(F.col("status") == "ok").select("station_id", F.col("date_parsed").alias("origin")).distinct()
    fc = score_serving(bundle, serving_frame(deduped, ok)).select(
        F.col("item_id").alias("station_id"), F.col("timestamp").alias("date_parsed"), "mean"
    )
    out = j.join(fc, ["station_id", "date_parsed"], "left")
    aqi = F.when(F.col("status") == "ok", F.rint("mean").try_cast("int"))
    out = out.withColumn("aqi", aqi).withColumn("station_id", F.when(F.col("status") == "ok", F.col("station_id")))
    return out.select(
        "request_id", "city_id", F.col("date_parsed").alias("date"), "status", "station_id", "aqi",
        levels.health_level(F.col("aqi")).alias("level"), *requests.placeholder_levels(F.col("aqi")),
    )

