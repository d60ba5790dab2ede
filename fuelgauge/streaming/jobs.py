"""Streaming jobs over a fleet folder.

Each job reads a table as a file stream (new files are new micro-batches, taken
oldest first), keeps its checkpoint below the session's shared folder and runs
with an ``availableNow`` trigger: it processes whatever has arrived and stops.
Run again later, it resumes from the checkpoint and processes only new files,
so a stop at any point neither loses nor repeats rows.

Sinks are idempotent per micro-batch: ``foreachBatch`` writes batch ``N`` to
its own folder with overwrite, so a batch replayed after a failure replaces
its earlier output; the Parquet file sink used for alerts is exactly-once by
its own commit log.  Aggregating jobs keep running totals in the state store
(one entry per day or vehicle, never per row) and publish the full result of
each batch as a snapshot; readers take the newest finished snapshot.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgauge.functions.scalars import clean_double, sum_or_zero
from fuelgauge.operators import fraud
from fuelgauge.plans.store import output_path
from fuelgauge.schema import ALERT_COLUMNS, ENTRY_SCHEMA, UPLOAD_SCHEMA
from fuelgauge.sources import tables
from fuelgauge.sources.reports import is_complete, path_exists, remove_folder
from fuelgauge.sources.uploads import PARSED_SCHEMA, checked_lines, parsed_rows, rejected_lines


FILES_PER_BATCH = 1000


def stream_source(spark: SparkSession, base_dir: str, name: str, schema,
                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over table ``name``: its folder, or its single file matched by a glob."""
    path = tables.table_path(base_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        path = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def stream_folder(spark: SparkSession, base_dir: str, name: str, table: str) -> str:
    """A stream's folder: keyed by its source path only, so later runs resume its checkpoint."""
    source = tables.table_path(base_dir, table)
    return output_path(spark, "streams", name, hashlib.sha1(source.encode()).hexdigest()[:16])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _snapshot_writer(out_dir: str):
    """Write each batch's totals; of the snapshots that this run made, only the newest two stay."""
    made: list[str] = []

    def write(batch: DataFrame, epoch: int) -> None:
        path = f"{out_dir}/epoch={epoch:012d}"
        batch.write.mode("overwrite").parquet(path)
        made.append(path)
        if len(made) > 2:
            remove_folder(batch.sparkSession, made.pop(0))
    return write


def latest_snapshot(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The newest finished snapshot below ``out_dir``."""
    if path_exists(spark, out_dir):
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(out_dir)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.getPath().getName().startswith("epoch="))
        for name in reversed(names):
            if is_complete(spark, f"{out_dir}/{name}"):
                return spark.read.parquet(f"{out_dir}/{name}")
    return spark.createDataFrame([], schema)


def _aggregate_stream(spark: SparkSession, base_dir: str, name: str, aggregate, schema: str) -> DataFrame:
    root = stream_folder(spark, base_dir, name, "fuel_entries")
    src = stream_source(spark, base_dir, "fuel_entries", ENTRY_SCHEMA)
    query = (
        aggregate(src).writeStream.outputMode("complete")
        .option("checkpointLocation", root + "/checkpoint")
        .foreachBatch(_snapshot_writer(root + "/snapshots"))
        .trigger(availableNow=True).start()
    )
    _run(query)
    return latest_snapshot(spark, root + "/snapshots", schema)


def stream_daily_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cost kept current as entries stream in; late rows update their day's total."""
    def aggregate(src: DataFrame) -> DataFrame:
        return src.groupBy(F.col("Date").alias("ds")).agg(sum_or_zero("Total_Fuel_Cost_INR").alias("y"))
    return _aggregate_stream(spark, base_dir, "daily_cost", aggregate, "ds date, y double")


def stream_vehicle_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-vehicle totals kept current as entries stream in."""
    def aggregate(src: DataFrame) -> DataFrame:
        return src.groupBy("Vehicle_ID").agg(
            sum_or_zero("Distance_KM").alias("Total_Distance_KM"),
            sum_or_zero("Fuel_Quantity_Liters").alias("Total_Fuel_Liters"),
            sum_or_zero("Total_Fuel_Cost_INR").alias("Total_Fuel_Cost_INR"),
            sum_or_zero("Maintenance_Cost_INR").alias("Total_Maint_Cost_INR"),
            F.avg(clean_double("Mileage_KMPL")).alias("Avg_Mileage_KMPL"),
            F.count(clean_double("Distance_KM")).alias("Num_Trips"),
        )
    schema = ("Vehicle_ID string, Total_Distance_KM double, Total_Fuel_Liters double, Total_Fuel_Cost_INR double, "
              "Total_Maint_Cost_INR double, Avg_Mileage_KMPL double, Num_Trips bigint")
    return _aggregate_stream(spark, base_dir, "vehicle_totals", aggregate, schema)


def stream_ingest_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse uploaded files as they arrive; valid rows and quarantined lines go to two tables."""
    root = stream_folder(spark, base_dir, "ingest_uploads", "fuel_uploads")
    src = stream_source(spark, base_dir, "fuel_uploads", UPLOAD_SCHEMA)

    def write(batch: DataFrame, epoch: int) -> None:
        checked = checked_lines(batch).persist()
        rejected_lines(checked).write.mode("overwrite").parquet(f"{root}/quarantine/epoch={epoch:012d}")
        parsed_rows(checked).write.mode("overwrite").parquet(f"{root}/parsed/epoch={epoch:012d}")
        checked.unpersist()

    query = (src.writeStream.option("checkpointLocation", root + "/checkpoint").foreachBatch(write)
             .trigger(availableNow=True).start())
    _run(query)
    if path_exists(spark, root + "/parsed"):
        return spark.read.schema(PARSED_SCHEMA).parquet(root + "/parsed").drop("epoch")
    return parsed_rows(checked_lines(spark.createDataFrame([], UPLOAD_SCHEMA)))


def stream_score_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score arriving entries with the saved detector and append the alerts as they come."""
    from fuelgauge.plans.jobs import fitted_fraud_detector

    _, model_root = fitted_fraud_detector(spark, base_dir)
    det = fraud.FraudDetector.load(spark, model_root)
    root = stream_folder(spark, base_dir, "score_entries", "fuel_entries") + "-" + model_root.rsplit("/", 1)[-1]
    src = stream_source(spark, base_dir, "fuel_entries", ENTRY_SCHEMA)
    alerts = fraud.score_entries(src, det).filter(F.col("Anomaly") == 1).select(*ALERT_COLUMNS, "loaded_at")
    query = (alerts.writeStream.format("parquet").option("checkpointLocation", root + "/checkpoint")
             .option("path", root + "/alerts").outputMode("append").trigger(availableNow=True).start())
    _run(query)
    return spark.read.schema(alerts.schema).parquet(root + "/alerts")
