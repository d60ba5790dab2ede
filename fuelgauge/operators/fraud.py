"""Fraud detection: features, scale, forest, threshold and alert reports.

A fitted detector is everything needed to score a new batch the same way: the
fuel-type mean prices, the per-feature mean and deviation, the forest and the
alert threshold.  ``save``/``load`` keep them as small Parquet tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgauge.functions.scalars import clean_double
from fuelgauge.operators.features import ANOMALY_FEATURES, anomaly_feature_columns, consumption_features, \
    standardize_column
from fuelgauge.operators.isolation_forest import IsolationForest, fit_isolation_forest, forest_from_nodes, \
    score_column
from fuelgauge.operators.selection import exact_percentile
from fuelgauge.schema import ALERT_COLUMNS
from fuelgauge.session import spread_rows

FEATURES = [f"f{i}" for i in range(len(ANOMALY_FEATURES))]
SCALED = [f"z{i}" for i in range(len(ANOMALY_FEATURES))]


@dataclass
class FraudDetector:
    """Fitted detector parameters."""

    means: pd.DataFrame            # Fuel_Type, Mean_Price
    moments: list[tuple[float, float]]
    forest: IsolationForest
    threshold: float | None
    contamination: float

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.forest.nodes.astype({"threshold": float})).coalesce(1).write.mode(
            "overwrite").parquet(f"{path}/nodes")
        means = self.means if len(self.means) else pd.DataFrame({"Fuel_Type": pd.Series([], dtype=str),
                                                                 "Mean_Price": pd.Series([], dtype=float)})
        spark.createDataFrame(means, "Fuel_Type string, Mean_Price double").coalesce(1).write.mode(
            "overwrite").parquet(f"{path}/fuel_type_means")
        params = pd.DataFrame({
            "position": list(range(len(self.moments))),
            "feature": ANOMALY_FEATURES[: len(self.moments)],
            "mean": [m for m, _ in self.moments],
            "std": [s for _, s in self.moments],
        })
        spark.createDataFrame(params, "position int, feature string, mean double, std double").coalesce(
            1).write.mode("overwrite").parquet(f"{path}/scaler")
        meta = pd.DataFrame({"threshold": [self.threshold], "contamination": [self.contamination],
                             "sample_size": [self.forest.sample_size], "n_features": [self.forest.n_features]})
        spark.createDataFrame(meta, "threshold double, contamination double, sample_size int, n_features int"
                              ).coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FraudDetector":
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
        means = spark.read.parquet(f"{path}/fuel_type_means").toPandas()
        scaler = spark.read.parquet(f"{path}/scaler").orderBy("position").toPandas()
        meta = spark.read.parquet(f"{path}/meta").first()
        forest = forest_from_nodes(nodes, meta["sample_size"], meta["n_features"])
        moments = list(zip(scaler["mean"].tolist(), scaler["std"].tolist()))
        return FraudDetector(means, moments, forest, meta["threshold"], meta["contamination"])


def _means_frame(spark: SparkSession, det: FraudDetector) -> DataFrame:
    return spark.createDataFrame(det.means, "Fuel_Type string, Mean_Price double")


def scaled_features(df: DataFrame, det: FraudDetector) -> DataFrame:
    """Input columns plus standardized features ``z0..z7``."""
    spark = df.sparkSession
    feats = anomaly_feature_columns(df, _means_frame(spark, det))
    scaled = {z: standardize_column(f, m, s) for z, f, (m, s) in zip(SCALED, FEATURES, det.moments)}
    return feats.withColumns(scaled).drop(*FEATURES)


def score_entries(df: DataFrame, det: FraudDetector) -> DataFrame:
    """Input columns plus ``Anomaly_Score``, and ``Anomaly`` when a threshold is known."""
    spark = df.sparkSession
    scored = scaled_features(spread_rows(df), det).withColumn(
        "Anomaly_Score", score_column(spark, det.forest, SCALED)
    ).drop(*SCALED)
    if det.threshold is not None:
        scored = scored.withColumn("Anomaly", (F.col("Anomaly_Score") > F.lit(det.threshold)).cast("int"))
    return scored


def fit_statistics(df: DataFrame) -> tuple[pd.DataFrame, list[tuple[float, float]], int]:
    """Fuel-type mean prices, per-feature (mean, population std) and the row count, in one pass.

    One aggregate per stored fuel type gives each feature's count, mean and
    population variance; the driver pools the (few) type rows with the parallel
    variance formula.  The price deviation needs no second pass: within each
    type the deviations of the known prices sum to zero and every other row
    counts as 0, so its mean is 0 and its variance is the pooled within-type
    price variance.
    """
    price = clean_double("Fuel_Price_Per_Liter_INR")
    direct = {f"f{i}": F.coalesce(clean_double(c), F.lit(0.0))
              for i, c in enumerate(ANOMALY_FEATURES) if c != "Price_Deviation"}
    rows = (
        consumption_features(df).withColumns(direct).groupBy("Fuel_Type").agg(
            F.count(F.lit(1)).alias("n"), F.count(price).alias("np"),
            F.avg(price).alias("mp"), F.var_pop(price).alias("vp"),
            F.min(price).alias("lp"), F.max(price).alias("hp"),
            *[a for f in direct for a in (F.avg(f).alias(f"m_{f}"), F.var_pop(f).alias(f"v_{f}"),
                                          F.min(f).alias(f"l_{f}"), F.max(f).alias(f"h_{f}"))],
        ).collect()
    )
    total = sum(r["n"] for r in rows)
    moments = []
    for i, name in enumerate(ANOMALY_FEATURES):
        f = f"f{i}"
        if name == "Price_Deviation":
            within = sum(r["np"] * r["vp"] for r in rows if r["Fuel_Type"] is not None and r["np"] and r["lp"] != r["hp"])
            moments.append((0.0, math.sqrt(within / total) if total else 0.0))
            continue
        if rows and min(r[f"l_{f}"] for r in rows) == max(r[f"h_{f}"] for r in rows):
            moments.append((rows[0][f"l_{f}"], 0.0))  # a constant, which pooled means would miss by rounding
            continue
        mean = sum(r["n"] * r[f"m_{f}"] for r in rows) / total if total else 0.0
        m2 = sum(r["n"] * (r[f"v_{f}"] + (r[f"m_{f}"] - mean) ** 2) for r in rows)
        moments.append((mean, math.sqrt(m2 / total) if total else 0.0))
    means = pd.DataFrame(
        [(r["Fuel_Type"], r["mp"]) for r in rows if r["Fuel_Type"] is not None],
        columns=["Fuel_Type", "Mean_Price"])
    return means, moments, total


def fit_detector(df: DataFrame, n_trees: int = 200, sample_size: int = 256, seed: int = 42,
                 contamination: float = 0.05) -> FraudDetector:
    """Fit fuel-type means, scaler and forest on ``df``; the threshold is set by ``set_threshold``."""
    means, moments, n_rows = fit_statistics(df)
    det = FraudDetector(means, moments, None, None, contamination)
    feats = anomaly_feature_columns(df, _means_frame(df.sparkSession, det))
    raw = [c for c in df.columns]
    scaled = feats.select(*raw, *[standardize_column(f, m, s).alias(z)
                                  for z, f, (m, s) in zip(SCALED, FEATURES, det.moments)])
    det.forest = fit_isolation_forest(scaled, SCALED, n_trees=n_trees, sample_size=sample_size, seed=seed,
                                      hash_cols=raw, n_rows=n_rows)
    return det


def set_threshold(det: FraudDetector, scored: DataFrame) -> FraudDetector:
    """Alert threshold: the exact, linearly interpolated ``1 - contamination`` percentile of scores."""
    det.threshold = exact_percentile(scored, "Anomaly_Score", 1.0 - det.contamination)
    return det


def flag(scored: DataFrame, threshold: float | None) -> DataFrame:
    """``Anomaly`` = 1 when the score is strictly above the threshold."""
    if threshold is None:
        return scored.withColumn("Anomaly", F.lit(0))
    return scored.withColumn("Anomaly", (F.col("Anomaly_Score") > F.lit(float(threshold))).cast("int"))


def split_anomalies(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(flagged rows, normal rows); rows without a flag are in neither."""
    return scored.filter(F.col("Anomaly") == 1), scored.filter(F.col("Anomaly") != 1)


def alert_report(scored: DataFrame) -> DataFrame:
    """Flagged rows with the alert columns, most anomalous first (ties by date and vehicle)."""
    alerts, _ = split_anomalies(scored)
    return alerts.select(*ALERT_COLUMNS).orderBy(F.desc("Anomaly_Score"), "Date", "Vehicle_ID")


def top_alerts(scored: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most suspicious flagged rows with their position (a top-k, not a full sort)."""
    from pyspark.sql import Window

    top = alert_report(scored).limit(k)
    w = Window.orderBy(F.desc("Anomaly_Score"), "Date", "Vehicle_ID")
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def alert_summary(scored: DataFrame) -> DataFrame:
    """Rows scored, alerts raised and the lowest flagged score."""
    return scored.agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(F.col("Anomaly") == 1).alias("alerts"),
        F.min(F.when(F.col("Anomaly") == 1, F.col("Anomaly_Score"))).alias("min_alert_score"),
    )


def explain_alerts(scored: DataFrame, det: FraudDetector) -> DataFrame:
    """The alerts with the feature that lies furthest from its mean over all entries, in standard deviations."""
    alerts, _ = split_anomalies(scored)
    feats = anomaly_feature_columns(alerts, _means_frame(scored.sparkSession, det))
    # Of equally unusual features the first counts.
    found = [F.struct(F.abs(standardize_column(f, m, s)).alias("size"), F.lit(-i).alias("nth"), F.lit(name).alias("Reason"),
                      F.col(f).alias("Feature_Value"), F.lit(float(m)).alias("Usual_Value"), standardize_column(f, m, s).alias("Deviation"))
             for i, (f, name, (m, s)) in enumerate(zip(FEATURES, ANOMALY_FEATURES, det.moments))]
    return feats.withColumn("most", F.array_max(F.array(*found))).select(
        *ALERT_COLUMNS, "most.Reason", "most.Feature_Value", "most.Usual_Value", "most.Deviation")
