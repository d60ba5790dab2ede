"""Known names in one spelling, rankings after a load, and saved reports after the log has changed."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fuelgauge.operators.spelling import normalize_names
from fuelgauge.plans import jobs
from tests.edge import edge_log


def test_known_names_get_their_listed_spelling(spark):
    cities = spark.createDataFrame([("Évora", "Alentejo"), ("PUNE", "A"), ("Pune", "B"), ("Delhi", None)], "City string, State string")
    # Names made up for the test: decomposed accent, outer blanks, other case, unknown and missing.
    names = [("ÉVORA ", " diesel", None), ("pune", "cng", None), ("Pune", "Petrol", None), ("Delhi", "PETROL ", None),
             ("Pune\t", "LPG", None), (None, None, None), ("Évora", "CNG", "Kept")]
    log = edge_log(spark).limit(1).drop("City", "Fuel_Type", "State").crossJoin(
        spark.createDataFrame([(i, *n) for i, n in enumerate(names)], "nth int, City string, Fuel_Type string, State string"))
    once = normalize_names(log, cities)
    assert once.columns == log.columns
    got = [(r.City, r.Fuel_Type, r.State) for r in once.orderBy("nth").collect()]
    assert got == [("Évora", "Diesel", "Alentejo"), ("PUNE", "CNG", "A"), ("Pune", "Petrol", "B"), ("Delhi", "Petrol", None),
                   ("Pune\t", "LPG", None), (None, None, None), ("Évora", "CNG", "Kept")]
    assert normalize_names(once, cities).exceptAll(once).count() == 0


def test_refreshed_ranking_covers_the_grown_log(spark, small_dir):
    moved = jobs.refresh_ranking(spark, small_dir).collect()
    before = {r.Vehicle_ID: (r.Rank, r.Efficiency_Score) for r in jobs.rank_vehicles(spark, small_dir).collect()}
    assert sorted(r.Rank_After for r in moved) == list(range(1, len(moved) + 1))
    assert {r.Vehicle_ID: (r.Rank_Before, r.Score_Before) for r in moved if r.Rank_Before} == before
    loaded = jobs.load_new_uploads(spark, small_dir).count() - spark.read.parquet(small_dir + "/fuel_entries.parquet").count()
    assert sum(r.New_Entries for r in moved) == loaded > 0
    assert sorted(jobs.refresh_ranking(spark, small_dir).collect()) == sorted(moved)


def test_saved_reports_outlast_a_change_to_the_log(spark, small_dir):
    base = tempfile.mkdtemp(prefix="fleet-")
    entries = spark.read.parquet(small_dir + "/fuel_entries.parquet")
    entries.write.parquet(base + "/fuel_entries.parquet")
    assert jobs.reload_saved_reports(spark, base).count() == 0
    figures = lambda rows: {r.Vehicle_ID: (r.Rank, r.Efficiency_Score) for r in rows.collect()}
    saved = figures(jobs.rank_vehicles(spark, base))
    assert figures(jobs.reload_saved_reports(spark, base)) == saved
    entries.where(F.year("Date") == 2024).write.mode("overwrite").parquet(base + "/fuel_entries.parquet")
    assert figures(jobs.reload_saved_reports(spark, base)) == saved
    assert figures(jobs.rank_vehicles(spark, base)) == figures(jobs.reload_saved_reports(spark, base)) != saved
