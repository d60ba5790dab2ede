"""Jobs over a fleet folder: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds one Parquet table per name (``fuel_entries``,
``fuel_uploads``, ``trip_requests``, ``city_states``).  Jobs that fit a model
or write a report keep it below the session's shared folder, keyed by the
input's fingerprint, so the dashboard's many views reuse one fit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelgauge.functions.formatting import format_compact, format_inr, format_measure
from fuelgauge.functions.scalars import clean_double, safe_ratio
from fuelgauge.operators import aggregates as agg
from fuelgauge.operators import (cleaning, features, forecaster, fraud, fuel_model, injection, lookups, metrics, ranking,
                                 spelling, trends)
from fuelgauge.plans.loading import append_new_uploads, committed_rows, replace_corrected_uploads, show_reports
from fuelgauge.plans.store import job_key, last_saved, materialize, output_path
from fuelgauge.schema import ENTRY_COLUMNS, LOG_COLUMNS
from fuelgauge.sources import tables
from fuelgauge.sources.reports import finished_folders, is_complete, write_report
from fuelgauge.sources.uploads import PARSED_SCHEMA, checked_lines, parsed_rows, rejected_lines, spread

FRAUD_PARAMS = {"n_trees": 200, "sample_size": 256, "seed": 42, "contamination": 0.05}
FUEL_PARAMS = {"trees": 300, "depth": 6, "rate": 0.05, "subsample": 0.8, "colsample": 0.8, "seed": 42}
FORECAST_DAYS = 360
FORECAST_MONTHS = 12
DASHBOARD_FILTER = {"years": [2024, 2025], "cities": None, "fuel_types": ["Diesel", "Petrol"]}
EXAMPLE_FILTER = {"years": [2025], "cities": ["Kavrin", "Harnet"], "fuel_types": None}


def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.fuel_entries(spark, base_dir)


def _entries_path(base_dir: str) -> str:
    return tables.table_path(base_dir, "fuel_entries")


# ---------------------------------------------------------------- row filters and features

def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with no missing value among the sixteen log columns."""
    return cleaning.drop_incomplete(_entries(spark, base_dir))


def keep_positive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with positive mileage, distance and litres."""
    return cleaning.keep_positive(_entries(spark, base_dir))


def drop_duplicate_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of each set of identical entries."""
    return cleaning.drop_duplicate_entries(_entries(spark, base_dir))


def filter_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's example selection: 2025 entries in Kavrin and Harnet."""
    return cleaning.filter_entries(_entries(spark, base_dir), **EXAMPLE_FILTER)


def clean_fuel_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned fuel log, written once as a table and read back."""
    key = job_key(spark, [_entries_path(base_dir)], step="clean")
    path = output_path(spark, "tables", "clean_fuel_log", key)
    return materialize(spark, path, lambda: cleaning.clean_fuel_log(_entries(spark, base_dir)))


def normalize_fuel_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with one spelling for each known city and fuel type, and missing states filled in."""
    return spelling.normalize_names(_entries(spark, base_dir), tables.city_states(spark, base_dir))


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with month, weekday (Monday 0), quarter and year."""
    return features.calendar_features(_entries(spark, base_dir))


def consumption_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with cost per km, litres per km, expected litres and excess litres."""
    return features.consumption_features(_entries(spark, base_dir))


def price_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with price minus the mean price of their fuel type."""
    return features.price_deviation(_entries(spark, base_dir))


def anomaly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with the eight fraud-detector features as an array."""
    return features.anomaly_features(_entries(spark, base_dir))


def standardize_anomaly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with the eight features standardized; the scaler is saved for later batches."""
    fe = _entries(spark, base_dir)
    # Mean prices and feature moments come from one grouped pass over the log.
    means, moments, _ = fraud.fit_statistics(fe)
    means_df = spark.createDataFrame(means, "Fuel_Type string, Mean_Price double")
    out, moments = features.standardize(features.anomaly_features(fe, means_df), "features", "scaled", moments)
    key = job_key(spark, [_entries_path(base_dir)], step="scaler")
    path = output_path(spark, "models", "anomaly_scaler", key)
    if not is_complete(spark, path):
        rows = [(i, name, float(m), float(s)) for i, (name, (m, s)) in enumerate(zip(features.ANOMALY_FEATURES, moments))]
        spark.createDataFrame(rows, "position int, feature string, mean double, std double").coalesce(1).write.mode(
            "overwrite").parquet(path)
    return out.drop("features")


def encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer codes of the six categorical columns, as the fuel model uses them; the table is saved."""
    path = output_path(spark, "models", "category_codes", job_key(spark, [_entries_path(base_dir)]))
    return materialize(spark, path, lambda: features.encode_categories(_entries(spark, base_dir)))


def prediction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with known litres plus the 13-input array and the litres label."""
    fe = _entries(spark, base_dir)
    return features.prediction_features(fe, encode_categories(spark, base_dir))


def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with a seeded, repeatable 80/20 train/test label."""
    return features.split_train_test(_entries(spark, base_dir), 0.2, 42)


def attach_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with the state looked up from the city table."""
    return lookups.attach_state(_entries(spark, base_dir), tables.city_states(spark, base_dir))


def complete_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """State and department for each trip request, from the fuel log."""
    return lookups.complete_trips(tables.trip_requests(spark, base_dir), _entries(spark, base_dir))


def trip_cost_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected litres and cost of each requested trip from distance, mileage and price."""
    trips = tables.trip_requests(spark, base_dir)
    litres = safe_ratio("Distance_KM", "Mileage_KMPL")
    return trips.select(
        "request_id", litres.alias("Expected_Fuel_L"),
        (litres * clean_double("Fuel_Price_Per_Liter_INR")).alias("Expected_Cost_INR"))


# ---------------------------------------------------------------- descriptive reports

def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the fuel log."""
    return agg.null_profile(_entries(spark, base_dir))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date range, entry count and exact distinct vehicles."""
    return agg.dataset_summary(_entries(spark, base_dir))


def approx_dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date range, entry count and approximate (HyperLogLog++) distinct vehicles."""
    return agg.dataset_summary(_entries(spark, base_dir), approximate=True)


def fleet_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline indicators over the whole log."""
    return agg.fleet_kpis(_entries(spark, base_dir))


def dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline indicators of the dashboard's default selection (2024-2025, Diesel and Petrol)."""
    return agg.dashboard_kpis(_entries(spark, base_dir), **DASHBOARD_FILTER)


def kpi_card_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline indicators as card texts in rupee, litre and kilometre notation."""
    k = agg.fleet_kpis(_entries(spark, base_dir))
    return k.select(
        format_inr("Total_Fuel_Cost_INR").alias("Cost_Text"),
        format_measure("Total_Fuel_Liters", 0, "L").alias("Fuel_Text"),
        format_measure("Total_Distance_KM", 0, "KM").alias("Distance_Text"),
        format_measure("Avg_Mileage_KMPL", 2, "KMPL", separators=False).alias("Mileage_Text"),
        format_inr("Total_Maint_Cost_INR").alias("Maint_Text"),
        F.coalesce(F.col("Labelled_Fraud").cast("string"), F.lit("N/A")).alias("Fraud_Text"),
    )


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted filter options for years, cities, fuel, vehicle and route types."""
    return agg.distinct_values(_entries(spark, base_dir))


def monthly_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost per calendar month, empty months as 0."""
    return agg.monthly_cost(_entries(spark, base_dir))


def monthly_cost_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cost with compact rupee labels for chart axes."""
    return agg.monthly_cost(_entries(spark, base_dir)).withColumn("Label", format_compact("Total_Fuel_Cost_INR"))


def monthly_cost_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost per city and month, each city's gaps filled with 0."""
    return agg.monthly_cost(_entries(spark, base_dir), keys=["City"])


def spend_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuel spend per state, largest first."""
    return agg.spend_by_state(_entries(spark, base_dir))


def spend_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuel spend per city in millions, largest first."""
    return agg.spend_by_city(_entries(spark, base_dir))


def fuel_by_vehicle_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Litres per vehicle type and share of all litres."""
    return agg.fuel_by_vehicle_type(_entries(spark, base_dir))


def avg_fuel_by_vehicle_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean litres per entry per vehicle type."""
    return agg.avg_fuel_by_vehicle_type(_entries(spark, base_dir))


def fuel_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries and percentage per fuel type."""
    return agg.fuel_type_mix(_entries(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of the six measures in long form."""
    return agg.correlation_matrix(_entries(spark, base_dir))


def mileage_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mileage in 40 equal-width bins."""
    return agg.histogram(_entries(spark, base_dir), "Mileage_KMPL", 40)


def daily_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet cost per observed day."""
    return agg.daily_cost(_entries(spark, base_dir))


def daily_cost_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost per city and observed day."""
    return agg.daily_cost(_entries(spark, base_dir), keys=["City"])


# ---------------------------------------------------------------- ranking

def vehicle_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-vehicle totals."""
    return ranking.vehicle_totals(_entries(spark, base_dir))


def vehicle_type_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vehicle and type totals with labelled fraud counts."""
    return ranking.vehicle_type_totals(_entries(spark, base_dir))


def _ranking_path(spark: SparkSession, base_dir: str, name: str) -> str:
    return output_path(spark, "reports", name, job_key(spark, [_entries_path(base_dir)], report=name))


def rank_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle ranking; the report is written as CSV ordered by rank."""
    ranked = ranking.rank_vehicles(_entries(spark, base_dir))
    path = _ranking_path(spark, base_dir, "vehicle_ranking")
    if not is_complete(spark, path):
        write_report(ranked, path, ["Rank"])
    return ranked


def rank_vehicles_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle and type ranking; the report is written as CSV ordered by rank."""
    ranked = ranking.rank_vehicles_by_type(_entries(spark, base_dir))
    path = _ranking_path(spark, base_dir, "vehicle_type_ranking")
    if not is_complete(spark, path):
        write_report(ranked, path, ["Rank"])
    return ranked


def top_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most efficient vehicles."""
    return ranking.top_ranks(ranking.rank_vehicles(_entries(spark, base_dir)), 10)


def bottom_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten least efficient vehicles, unscored ones first."""
    return ranking.bottom_ranks(ranking.rank_vehicles(_entries(spark, base_dir)), 10)


def vehicle_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30 best vehicle and type pairs; the full ranking is offered as a CSV download."""
    ranked = rank_vehicles_by_type(spark, base_dir)
    return ranking.leaderboard(ranked, 30)


# ---------------------------------------------------------------- fraud

def scoring_detector(spark: SparkSession, base_dir: str, source: DataFrame | None = None,
                     source_key: str | None = None) -> tuple[fraud.FraudDetector, str]:
    """The detector fitted on the fuel log (or ``source``), with the scored rows saved beside it; its threshold may be unset."""
    key = source_key or job_key(spark, [_entries_path(base_dir)], **FRAUD_PARAMS)
    root = output_path(spark, "models", "fraud", key)
    if is_complete(spark, root + "/meta"):
        return fraud.FraudDetector.load(spark, root), root
    df = source if source is not None else _entries(spark, base_dir)
    det = fraud.fit_detector(df, FRAUD_PARAMS["n_trees"], FRAUD_PARAMS["sample_size"], FRAUD_PARAMS["seed"],
                             FRAUD_PARAMS["contamination"])
    materialize(spark, root + "/scores", lambda: fraud.score_entries(df, det))
    det.save(spark, root)
    return det, root


def fitted_fraud_detector(spark: SparkSession, base_dir: str, source: DataFrame | None = None,
                          source_key: str | None = None) -> tuple[fraud.FraudDetector, str]:
    """The detector with its exact alert threshold, which is found once and saved."""
    det, root = scoring_detector(spark, base_dir, source, source_key)
    if det.threshold is None:
        fraud.set_threshold(det, spark.read.parquet(root + "/scores"))
        det.save(spark, root)
    return det, root


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    det, root = fitted_fraud_detector(spark, base_dir)
    return fraud.flag(spark.read.parquet(root + "/scores"), det.threshold)


def anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entry with its anomaly score and flag."""
    return _scored(spark, base_dir).select(*ENTRY_COLUMNS, "Anomaly_Score", "Anomaly")


def detect_fraud(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud alerts: flagged entries, most anomalous first.

    Saves the detector, writes the alert report ordered by score and, when the
    log carries labels, the precision and recall of the flags.
    """
    det, root = fitted_fraud_detector(spark, base_dir)
    scored = fraud.flag(spark.read.parquet(root + "/scores"), det.threshold)
    alerts = fraud.alert_report(scored)
    if not is_complete(spark, root + "/alerts"):
        write_report(alerts, root + "/alerts", [F.desc("Anomaly_Score"), "Date", "Vehicle_ID"])
    labelled = scored.filter(F.col("Is_Fraud").isNotNull()).limit(1).count() > 0
    if labelled and not is_complete(spark, root + "/precision_recall"):
        metrics.precision_recall(scored).write.mode("overwrite").parquet(root + "/precision_recall")
    return alerts


def alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows scored, alerts raised and the lowest flagged score."""
    return fraud.alert_summary(_scored(spark, base_dir))


def top_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most suspicious entries for the dashboard."""
    return fraud.top_alerts(_scored(spark, base_dir), 20)


def fraud_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flags against fraud labels: per-class precision, recall, F1, support and averages."""
    return metrics.classification_report(_scored(spark, base_dir), "Is_Fraud", "Anomaly")


def approx_alert_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts above an approximate 95th percentile of scores; the exact one is not computed."""
    det, root = scoring_detector(spark, base_dir)
    scores = spark.read.parquet(root + "/scores")
    approx = scores.agg(F.percentile_approx("Anomaly_Score", 1.0 - det.contamination, 10000).alias("t")).first()["t"]
    return scores.agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("Anomaly_Score") > F.lit(approx)).alias("alerts"),
    ).select("scored", "alerts", F.lit(approx).cast("double").alias("threshold"))


def anomaly_score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score histogram (60 bins) and kernel density (200 points), with the alert threshold."""
    det, root = fitted_fraud_detector(spark, base_dir)
    scores = spark.read.parquet(root + "/scores").select("Anomaly_Score")
    hist = agg.histogram(scores, "Anomaly_Score", 60).select(
        F.lit("histogram").alias("series"), F.col("bin").alias("position"),
        F.col("bin_low").alias("x_low"), F.col("bin_high").alias("x_high"),
        F.col("entries").cast("double").alias("value"))
    dens = agg.density_curve(scores, "Anomaly_Score", 200).select(
        F.lit("density").alias("series"), "position", F.col("x").alias("x_low"), F.col("x").alias("x_high"),
        F.col("density").alias("value"))
    return hist.unionByName(dens).withColumn("threshold", F.lit(det.threshold).cast("double"))


def inject_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned log with about 5% of rows turned into labelled fraud of three kinds."""
    return injection.inject_anomalies(clean_fuel_log(spark, base_dir), 0.05, 42)


def detector_on_injected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recall of the detector per planted kind, and its precision over all planted rows."""
    key = job_key(spark, [_entries_path(base_dir)], injected=True, **FRAUD_PARAMS)
    path = output_path(spark, "tables", "injected_log", key)
    injected = materialize(spark, path, lambda: inject_anomalies(spark, base_dir))
    det, root = fitted_fraud_detector(spark, base_dir, source=injected, source_key="injected-" + key)
    scored = fraud.flag(spark.read.parquet(root + "/scores"), det.threshold)
    kinds = scored.groupBy(F.coalesce("Injected_Kind", F.lit("none")).alias("kind")).agg(
        F.count(F.lit(1)).alias("injected"), F.count_if(F.col("Anomaly") == 1).alias("flagged"))
    per_kind = (
        spark.createDataFrame([(k,) for k in injection.KINDS], "kind string")
        .join(kinds, "kind", "left")
        .select("kind", F.coalesce("injected", F.lit(0)).alias("injected"),
                F.coalesce("flagged", F.lit(0)).alias("flagged"))
    )
    total = scored.agg(
        F.count_if(F.col("Injected_Kind").isNotNull()).alias("injected"),
        F.count_if(F.col("Injected_Kind").isNotNull() & (F.col("Anomaly") == 1)).alias("flagged"),
        F.count_if(F.col("Anomaly") == 1).alias("all_flagged"),
    )
    recall = F.coalesce(F.try_divide(F.col("flagged").cast("double"), F.col("injected").cast("double")), F.lit(0.0))
    rows = per_kind.select("kind", "injected", "flagged", recall.alias("recall"),
                           F.lit(None).cast("double").alias("precision"))
    all_row = total.select(F.lit("all").alias("kind"), "injected", "flagged", recall.alias("recall"),
                           F.coalesce(F.try_divide(F.col("flagged").cast("double"), F.col("all_flagged").cast("double")),
                                      F.lit(0.0)).alias("precision"))
    return rows.unionByName(all_row).select(
        "kind", F.col("injected").cast("bigint").alias("injected"), F.col("flagged").cast("bigint").alias("flagged"),
        "recall", "precision")


# ---------------------------------------------------------------- fuel model

def fitted_fuel_model(spark: SparkSession, base_dir: str) -> tuple[fuel_model.FuelModel, str]:
    """The fuel model trained on the log, its codes, holdout evaluation and importances saved together."""
    key = job_key(spark, [_entries_path(base_dir)], **FUEL_PARAMS)
    root = output_path(spark, "models", "fuel_trees", key)
    if is_complete(spark, root + "/evaluation"):
        return fuel_model.FuelModel.load(spark, root), root
    fe = _entries(spark, base_dir)
    params = {k: v for k, v in FUEL_PARAMS.items() if k != "seed"}
    model, train_df, test_df = fuel_model.train(fe, 0.2, FUEL_PARAMS["seed"], stage_path=root + "/training_rows",
                                                **params)
    model.save(root)
    model = fuel_model.FuelModel.load(spark, root)
    fuel_model.top_importances(model, spark, 10).coalesce(1).write.mode("overwrite").parquet(root + "/importances")
    train_mean = train_df.agg(F.avg("label")).first()[0]
    held = model.pipeline.transform(test_df).select("label", "prediction")
    m = metrics.regression_metrics(held, "label", "prediction")
    mean_rmse = held.agg(F.sqrt(F.avg((F.col("label") - F.lit(train_mean)) ** 2)).alias("mean_rmse"))
    mr = mean_rmse.first()["mean_rmse"]
    n_train = train_df.count()
    evaluation = m.select(
        F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").cast("bigint").alias("n_test"),
        "rmse", "mae", "r2", F.lit(mr).cast("double").alias("mean_rmse"))
    evaluation.coalesce(1).write.mode("overwrite").parquet(root + "/evaluation")
    return model, root


def train_fuel_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train (or reuse) the fuel model; one row of holdout figures."""
    _, root = fitted_fuel_model(spark, base_dir)
    return spark.read.parquet(root + "/evaluation")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most important of the fuel model's 13 inputs."""
    _, root = fitted_fuel_model(spark, base_dir)
    return spark.read.parquet(root + "/importances")


def predict_fuel_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entry with the fuel model's predicted litres."""
    model, _ = fitted_fuel_model(spark, base_dir)
    fe = _entries(spark, base_dir)
    return fuel_model.predict(model, fe).select(*ENTRY_COLUMNS, "Predicted_Fuel_L")


def quote_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each requested trip with predicted litres, expected litres and estimated cost."""
    model, _ = fitted_fuel_model(spark, base_dir)
    trips = lookups.fill_trip_attributes(tables.trip_requests(spark, base_dir), _entries(spark, base_dir),
                                         known_only=True)
    framed = fuel_model.model_frame(trips.withColumn("Date", F.col("Trip_Date")), model.codes)
    # Without a trip date the calendar inputs default to 1.
    framed = framed.withColumns({c: F.coalesce(F.col(c), F.lit(1.0)) for c in ("x_Month", "x_Day_Of_Week", "x_Quarter")})
    scored = model.pipeline.transform(framed)
    # A quote needs every input: the trip's own fields, the looked-up state and
    # department, and a code the model knows for each category.
    complete = F.lit(True)
    for c in fuel_model.X_COLS:
        complete = complete & F.col(c).isNotNull()
    for c in ["Vehicle_Type", "Fuel_Type", "City", "State", "Department", "Route_Type"]:
        complete = complete & F.col(c).isNotNull()
    predicted = F.when(complete, F.col("prediction"))
    expected = safe_ratio("Distance_KM", "Mileage_KMPL")
    return scored.select(
        "request_id", predicted.alias("Predicted_Fuel_L"), expected.alias("Expected_Fuel_L"),
        (predicted * clean_double("Fuel_Price_Per_Liter_INR")).alias("Estimated_Cost_INR"))


def expected_fuel_baseline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of litres = km / mileage against recorded litres."""
    fe = _entries(spark, base_dir)
    y, km, mil = clean_double("Fuel_Quantity_Liters"), clean_double("Distance_KM"), clean_double("Mileage_KMPL")
    rows = fe.filter(y.isNotNull() & km.isNotNull() & mil.isNotNull() & (mil != 0)).select(
        y.alias("label"), (km / mil).alias("prediction"))
    return metrics.regression_metrics(rows, "label", "prediction")


# ---------------------------------------------------------------- forecasting

def _forecast_params(spark: SparkSession, base_dir: str, keys: tuple[str, ...] = ()) -> DataFrame:
    key = job_key(spark, [_entries_path(base_dir)], forecast=list(keys))
    path = output_path(spark, "models", "forecast_" + ("_".join(keys) or "fleet"), key)
    daily = agg.daily_cost(_entries(spark, base_dir), keys=list(keys))
    return materialize(spark, path, lambda: forecaster.fit_forecast(daily, keys=list(keys)))


def fit_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit (or reuse) the fleet cost forecaster; its parameter row."""
    return _forecast_params(spark, base_dir)


def seasonal_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourier seasonality terms of every observed day."""
    days = _entries(spark, base_dir).select(F.col("Date").alias("ds")).distinct()
    return forecaster.seasonal_features(days)


def future_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed days plus the 360 days after the last one."""
    return forecaster.future_dates(agg.daily_cost(_entries(spark, base_dir)), FORECAST_DAYS)


def forecast_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend and weekly, 30.5-day and yearly effects of the daily forecast."""
    dates = future_dates(spark, base_dir).select("ds")
    pred = forecaster.predict(_forecast_params(spark, base_dir), dates)
    return pred.select("ds", "trend", "weekly", "monthly", "yearly", "yhat")


def forecast_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted and forecast daily cost with its band beside the actual cost."""
    daily = agg.daily_cost(_entries(spark, base_dir))
    dates = forecaster.future_dates(daily, FORECAST_DAYS)
    pred = forecaster.predict(_forecast_params(spark, base_dir), dates)
    return pred.join(daily, "ds", "left").select("ds", "yhat", "yhat_lower", "yhat_upper", "y", "is_future")


def forecast_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cost forecast with 80% bounds for the 12 months after the last observed month."""
    params = _forecast_params(spark, base_dir)
    monthly = forecaster.forecast_months(params, FORECAST_MONTHS).orderBy("Month")
    path = output_path(spark, "reports", "monthly_forecast", job_key(spark, [_entries_path(base_dir)], months=12))
    if not is_complete(spark, path):
        write_report(monthly, path, ["Month"])
    return monthly


def forecast_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first three months of the monthly forecast."""
    return forecaster.forecast_horizon(forecast_cost(spark, base_dir), 3)


def forecast_cost_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly forecast per city, one model per city, fitted in parallel."""
    params = _forecast_params(spark, base_dir, ("City",))
    return forecaster.forecast_months(params, FORECAST_MONTHS, ["City"])


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit before the last three full months and compare the forecast with their actual cost."""
    daily = agg.daily_cost(_entries(spark, base_dir))
    last = daily.agg(F.max("ds")).first()[0]
    if last is None:
        return spark.createDataFrame([], "Month string, Forecasted_Cost_INR double, Lower_Bound_INR double, "
                                         "Upper_Bound_INR double, Actual_Cost_INR double, Abs_Pct_Error double")
    import datetime as _dt

    month_start = last.replace(day=1)
    next_month = (month_start + _dt.timedelta(days=32)).replace(day=1)
    last_full_end = last if last == next_month - _dt.timedelta(days=1) else month_start - _dt.timedelta(days=1)
    hold_end = last_full_end
    hold_start = last_full_end.replace(day=1)
    for _ in range(2):
        hold_start = (hold_start - _dt.timedelta(days=1)).replace(day=1)
    train = daily.filter(F.col("ds") < F.lit(hold_start))
    params = forecaster.fit_forecast(train)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(hold_start), F.lit(hold_end))).alias("ds"))
    monthly = forecaster.monthly_forecast(forecaster.predict(params, days))
    actual = daily.filter((F.col("ds") >= F.lit(hold_start)) & (F.col("ds") <= F.lit(hold_end))).groupBy(
        F.date_format("ds", "yyyy-MM").alias("Month")).agg(F.sum("y").alias("Actual_Cost_INR"))
    out = monthly.join(actual, "Month", "left").withColumn("Actual_Cost_INR", F.coalesce("Actual_Cost_INR", F.lit(0.0)))
    err = F.when(F.col("Actual_Cost_INR") != 0,
                 F.abs(F.col("Forecasted_Cost_INR") - F.col("Actual_Cost_INR")) / F.col("Actual_Cost_INR"))
    return out.select("Month", "Forecasted_Cost_INR", "Lower_Bound_INR", "Upper_Bound_INR", "Actual_Cost_INR",
                      err.alias("Abs_Pct_Error"))


# ---------------------------------------------------------------- uploads

def ingest_fuel_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every uploaded file; valid rows and quarantined lines are written as tables."""
    src = tables.table_path(base_dir, "fuel_uploads")
    root = output_path(spark, "tables", "ingested_uploads", job_key(spark, [src]))
    uploads = tables.fuel_uploads(spark, base_dir)
    if not is_complete(spark, root + "/parsed"):
        # Parse once; the rejected lines and the rows are two filters of the same checked lines.
        checked = checked_lines(spread(uploads)).persist(StorageLevel.MEMORY_AND_DISK)
        rejected_lines(checked).write.mode("overwrite").parquet(root + "/quarantine")
        parsed_rows(checked).write.mode("overwrite").parquet(root + "/parsed")
        checked.unpersist()
    return spark.read.schema(PARSED_SCHEMA).parquet(root + "/parsed")


def _loads_root(spark: SparkSession, base_dir: str) -> str:
    return output_path(spark, "tables", "fuel_log", job_key(spark, [_entries_path(base_dir)]))


def load_new_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fuel log after appending the valid rows of uploads it does not yet hold."""
    return append_new_uploads(spark, _entries(spark, base_dir), tables.fuel_uploads(spark, base_dir),
                              _loads_root(spark, base_dir))


def apply_corrected_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fuel log after files that were sent again under their old upload id have replaced their entries."""
    root = output_path(spark, "tables", "corrected_log", job_key(spark, [_entries_path(base_dir)]))
    return replace_corrected_uploads(spark, _entries(spark, base_dir), tables.fuel_uploads(spark, base_dir), root)


def refresh_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load new uploads, write the vehicle ranking of the grown log and show how each vehicle moved."""
    log = load_new_uploads(spark, base_dir)
    root = _loads_root(spark, base_dir)
    added = committed_rows(spark, root)
    new = (log.limit(0) if added is None else added).groupBy("Vehicle_ID").agg(F.count(F.lit(1)).alias("New_Entries"))
    # Each load leaves a batch in the ledger, so a ranking is kept for every state of the log.
    path = f"{root}/rankings/{len(finished_folders(spark, root + '/ledger'))}"
    if not is_complete(spark, path):
        write_report(ranking.rank_vehicles(log), path, ["Rank"], fmt="parquet")
    after = spark.read.parquet(path).select("Vehicle_ID", F.col("Rank").alias("Rank_After"),
                                            F.col("Efficiency_Score").alias("Score_After"))
    before = rank_vehicles(spark, base_dir).select("Vehicle_ID", F.col("Rank").alias("Rank_Before"),
                                                   F.col("Efficiency_Score").alias("Score_Before"))
    return after.join(before, "Vehicle_ID", "left").join(new, "Vehicle_ID", "left").select(
        "Vehicle_ID", "Rank_Before", "Rank_After", "Score_Before", "Score_After",
        F.coalesce("New_Entries", F.lit(0)).cast("bigint").alias("New_Entries"))


# ---------------------------------------------------------------- batch reports

def build_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Materialize model, alerts, forecast and ranking; existing outputs are kept, so a rerun resumes.

    One row per output: its folder and whether it is complete.  The fuel model
    counts as complete once its holdout evaluation, written last, exists.
    """
    out = []
    _, fuel_root = fitted_fuel_model(spark, base_dir)
    out.append(("fuel_model", fuel_root, fuel_root + "/evaluation"))
    _, fraud_root = fitted_fraud_detector(spark, base_dir)
    detect_fraud(spark, base_dir)
    out.append(("fraud_alerts", fraud_root + "/alerts", fraud_root + "/alerts"))
    forecast_cost(spark, base_dir)
    forecast_path = output_path(spark, "reports", "monthly_forecast", job_key(spark, [_entries_path(base_dir)], months=12))
    out.append(("monthly_forecast", forecast_path, forecast_path))
    rank_vehicles(spark, base_dir)
    ranking_path = _ranking_path(spark, base_dir, "vehicle_ranking")
    out.append(("vehicle_ranking", ranking_path, ranking_path))
    rows = [(name, path, bool(is_complete(spark, marker))) for name, path, marker in out]
    return spark.createDataFrame(rows, "report string, path string, complete boolean")


def reload_saved_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of the alert, forecast and ranking reports last saved for this log, in display order.

    Nothing is computed again: after a change to the log the old reports show until their jobs have run.
    """
    log = [_entries_path(base_dir)]
    return show_reports(spark, {
        "alerts": last_saved(spark, "models", "fraud", log, "/alerts"),
        "forecast": last_saved(spark, "reports", "monthly_forecast", log),
        "ranking": (last_saved(spark, "reports", "vehicle_type_ranking", log)
                    + last_saved(spark, "reports", "vehicle_ranking", log)),
    })


def vehicle_type_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles logged under more than one vehicle type, with the entries under each."""
    pairs = (_entries(spark, base_dir).filter(F.col("Vehicle_Type").isNotNull())
             .groupBy("Vehicle_ID", "Vehicle_Type").agg(F.count(F.lit(1)).alias("Entries")))
    # One row per pair is left, so the window holds a vehicle's few types.
    types = F.count(F.lit(1)).over(Window.partitionBy("Vehicle_ID"))
    return pairs.withColumn("types", types).filter(F.col("types") > 1).drop("types")


def driver_fraud_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver: entries, fraud alerts, their share, and litres beyond what the distance explains."""
    litres, km, mileage = (clean_double(c) for c in ("Fuel_Quantity_Liters", "Distance_KM", "Mileage_KMPL"))
    excess = litres - km / F.when(mileage != 0, mileage)
    return (_scored(spark, base_dir).filter(F.col("Driver_ID").isNotNull()).groupBy("Driver_ID").agg(
        F.count(F.lit(1)).alias("Entries"), F.count_if(F.col("Anomaly") == 1).alias("Alerts"),
        F.coalesce(F.sum(excess), F.lit(0.0)).alias("Fuel_Excess_L"))
        .select("Driver_ID", "Entries", "Alerts", (F.col("Alerts") / F.col("Entries")).alias("Alert_Share"), "Fuel_Excess_L"))


def find_duplicate_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bills that the log holds more than once after loading new uploads, and what they overcharge."""
    bill = [c for c in LOG_COLUMNS if c != "Is_Fraud"]
    # Copies meet in one shuffle, which serves both the count of rows and that of uploads.
    log = load_new_uploads(spark, base_dir).select(*bill, "upload_id")
    return (cleaning.gather_equal(log, bill).groupBy(*bill)
            .agg(F.count(F.lit(1)).alias("Copies"), F.countDistinct("upload_id").alias("Uploads")).filter(F.col("Copies") > 1)
            .withColumn("Overbilled_INR", (F.col("Copies") - 1) * F.col("Total_Fuel_Cost_INR")))


# ---------------------------------------------------------------- model quality views

def fraud_precision_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud-class precision and recall of the detector's flags against the labels."""
    scored = _scored(spark, base_dir)
    pr = metrics.precision_recall(scored, "Is_Fraud", "Anomaly")
    counts = scored.filter(F.col("Is_Fraud").isNotNull()).agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("Anomaly") == 1).alias("flagged"))
    p, c = pr.first(), counts.first()
    return spark.createDataFrame(
        [(p["precision"], p["recall"], c["labelled"], c["flagged"])],
        "precision double, recall double, labelled bigint, flagged bigint")


def fuel_model_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-split entries with the model's litres and the km / mileage baseline beside the recorded litres."""
    model, _ = fitted_fuel_model(spark, base_dir)
    fe = _entries(spark, base_dir).filter(clean_double("Fuel_Quantity_Liters").isNotNull())
    test = features.split_train_test(fe, 0.2, FUEL_PARAMS["seed"]).filter(F.col("split") == "test").drop("split")
    return fuel_model.predict(model, test).withColumn(
        "Expected_Fuel_L", safe_ratio("Distance_KM", "Mileage_KMPL")).select(
        *ENTRY_COLUMNS, "Predicted_Fuel_L", "Expected_Fuel_L")


# ---------------------------------------------------------------- corrections, trends and suggestions

def repair_litres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entry, with litres that were entered a hundred times too large put right by the bill."""
    return cleaning.repair_litres(_entries(spark, base_dir)).select(*ENTRY_COLUMNS, "Litres_Repaired")


def late_cost_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's cost grew as late entries were loaded."""
    return trends.late_cost_by_month(_entries(spark, base_dir))


def mileage_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles by how their mileage changes over the months, worst first."""
    return trends.mileage_trends(_entries(spark, base_dir))


def explain_cost_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cost per fuel type against the year before: effects of distance, consumption and price."""
    log = spelling.normalize_names(cleaning.repair_litres(_entries(spark, base_dir)), tables.city_states(spark, base_dir))
    return trends.explain_cost_change(log)


def explain_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fraud alert with its most unusual feature and what would be usual."""
    det, _ = fitted_fraud_detector(spark, base_dir)
    return fraud.explain_alerts(_scored(spark, base_dir), det)


def suggest_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most efficient vehicles that suit each requested trip, with the litres each would need."""
    log = _entries(spark, base_dir)
    return ranking.suggest_vehicles(tables.trip_requests(spark, base_dir), log, ranking.rank_vehicles_by_type(log))
