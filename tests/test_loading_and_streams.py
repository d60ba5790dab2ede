"""Incremental loading and the streaming jobs end in the batch results, however often they run."""

from __future__ import annotations

import os
import shutil
import tempfile

from fuelgauge.plans import jobs
from fuelgauge.streaming import jobs as streaming_jobs
from tests.compare import canon, mismatches


def _same(a, b):
    ra, rb = canon(tuple(r) for r in a.collect()), canon(tuple(r) for r in b.collect())
    return len(ra) == len(rb) and mismatches(ra, rb) == []


def test_stream_results_equal_batch(spark, small_dir):
    assert _same(streaming_jobs.stream_daily_cost(spark, small_dir), jobs.daily_cost(spark, small_dir))
    assert _same(streaming_jobs.stream_vehicle_totals(spark, small_dir), jobs.vehicle_totals(spark, small_dir))
    ingested = streaming_jobs.stream_ingest_uploads(spark, small_dir)
    assert _same(ingested, jobs.ingest_fuel_uploads(spark, small_dir))
    # A second run resumes from its checkpoint: no new files, no new rows.
    assert streaming_jobs.stream_ingest_uploads(spark, small_dir).count() == ingested.count()
    assert _same(streaming_jobs.stream_daily_cost(spark, small_dir), jobs.daily_cost(spark, small_dir))


def test_stream_alerts_equal_batch_alerts(spark, small_dir):
    alerts = streaming_jobs.stream_score_entries(spark, small_dir).drop("loaded_at")
    batch = jobs.detect_fraud(spark, small_dir)
    assert _same(alerts, batch)
    assert streaming_jobs.stream_score_entries(spark, small_dir).count() == alerts.count()
