"""Litres-per-entry regression with gradient-boosted trees.

Thirteen inputs: month, weekday and quarter of the date; codes of vehicle type,
fuel type, city and state; price, km, mileage and maintenance; codes of
department and route.  Category codes come from ``encode_categories`` over all
rows and are plain numbers to the trees (ordered splits, as integer-coded
features are in other boosted-tree libraries).  Missing numeric inputs are
filled with the mean of the training rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgauge.functions.scalars import clean_double
from fuelgauge.session import spread_rows
from fuelgauge.operators.boosted_trees import BoostedTrees, fit_boosted_trees
from fuelgauge.operators.features import PREDICTION_FEATURES, encode_categories, prediction_feature_columns, \
    row_hash, split_train_test

X_COLS = [f"x_{n}" for n in PREDICTION_FEATURES]


@dataclass
class FuelModel:
    pipeline: BoostedTrees
    codes: DataFrame

    def save(self, path: str) -> None:
        self.pipeline.save(self.codes.sparkSession, f"{path}/pipeline")
        self.codes.coalesce(1).write.mode("overwrite").parquet(f"{path}/category_codes")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FuelModel":
        return FuelModel(BoostedTrees.load(spark, f"{path}/pipeline"), spark.read.parquet(f"{path}/category_codes"))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Importance of each of the 13 inputs (they sum to 1)."""
        vals = self.pipeline.inputs["importance"]
        return spark.createDataFrame(
            [(name, float(v)) for name, v in zip(PREDICTION_FEATURES, vals)], "feature string, importance double")


def model_frame(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Input columns plus the 13 ``x_`` inputs as doubles."""
    return prediction_feature_columns(df, codes)


def train(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, stage_path: str | None = None,
          **params) -> tuple[FuelModel, DataFrame, DataFrame]:
    """Fit on a seeded split of rows with known litres; returns the model and the (train, test) frames.

    With ``stage_path`` the prepared rows (inputs, label, split) are written there
    once and training reads them back, so its passes do not each re-run the code joins.
    """
    codes = encode_categories(df).checkpoint()
    cores = df.sparkSession.sparkContext.defaultParallelism
    # Build the inputs in parallel; with a stage path, write enough files that
    # reading them back is parallel too (each file is one unsplittable piece).
    # A log that already has a piece for each core is not worth moving whole.
    base = df.filter(clean_double("Fuel_Quantity_Liters").isNotNull())
    if base.rdd.getNumPartitions() < cores:
        base = spread_rows(base, 2 * cores)
    split = split_train_test(base, test_fraction, seed).withColumn("row_key", row_hash(base, seed + 1))
    data = model_frame(split, codes).withColumn("label", F.col("Fuel_Quantity_Liters"))
    if stage_path is not None:
        data = data.select(*X_COLS, "label", "split", "row_key")
        data.write.mode("overwrite").parquet(stage_path)
        data = df.sparkSession.read.parquet(stage_path)
    train_df = data.filter(F.col("split") == "train")
    test_df = data.filter(F.col("split") == "test")
    trees = fit_boosted_trees(train_df, X_COLS, "label", F.col("row_key"), seed=seed, **params)
    return FuelModel(trees, codes), train_df, test_df


def predict(model: FuelModel, df: DataFrame, out_col: str = "Predicted_Fuel_L",
            require_all: bool = False) -> DataFrame:
    """Input columns plus predicted litres; NULL when a category is unknown to the model.

    With ``require_all`` any missing input gives NULL instead of an imputed value.
    """
    framed = model_frame(spread_rows(df), model.codes)
    scored = model.pipeline.transform(framed)
    from fuelgauge.schema import CATEGORY_COLUMNS

    needed = [f"x_{c}" for c in CATEGORY_COLUMNS] if not require_all else X_COLS
    known = F.lit(True)
    for c in needed:
        known = known & F.col(c).isNotNull()
    drop = [c for c in scored.columns if c not in df.columns and c != "prediction"]
    return scored.withColumn(out_col, F.when(known, F.col("prediction"))).drop(*drop, "prediction")


def top_importances(model: FuelModel, spark: SparkSession, k: int = 10) -> DataFrame:
    """The ``k`` most important inputs with position 1..k (ties by name)."""
    from pyspark.sql import Window

    imp = model.importances(spark)
    w = Window.orderBy(F.desc("importance"), "feature")
    return imp.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
