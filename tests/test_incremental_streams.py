"""Streams over a folder that grows between runs: each run picks up only the new files."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from fuelgauge.plans import jobs
from fuelgauge.streaming import jobs as streaming_jobs
from tests.compare import canon, mismatches


def _same(a, b):
    ra, rb = canon(tuple(r) for r in a.collect()), canon(tuple(r) for r in b.collect())
    return len(ra) == len(rb) and mismatches(ra, rb) == []


def _split_table(src: str, dst_dir: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files (in row order) and return their paths, not yet in ``dst_dir``."""
    table = pq.read_table(src)
    staging = tempfile.mkdtemp(prefix="staging-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    os.makedirs(dst_dir, exist_ok=True)
    return files


def test_daily_cost_and_uploads_grow_by_batches(spark, small_dir):
    base = tempfile.mkdtemp(prefix="fleet-")
    entries = _split_table(os.path.join(small_dir, "fuel_entries.parquet"), os.path.join(base, "fuel_entries.parquet"), 3)
    uploads = _split_table(os.path.join(small_dir, "fuel_uploads.parquet"), os.path.join(base, "fuel_uploads.parquet"), 2)
    shutil.copy(entries[0], os.path.join(base, "fuel_entries.parquet"))
    shutil.copy(uploads[0], os.path.join(base, "fuel_uploads.parquet"))
    first = streaming_jobs.stream_daily_cost(spark, base).count()
    assert first > 0
    streaming_jobs.stream_ingest_uploads(spark, base)
    for path in entries[1:]:
        shutil.copy(path, os.path.join(base, "fuel_entries.parquet"))
    shutil.copy(uploads[1], os.path.join(base, "fuel_uploads.parquet"))
    daily = streaming_jobs.stream_daily_cost(spark, base)
    assert _same(daily, jobs.daily_cost(spark, small_dir))
    # The second run resumed after the first run's batch and took both new files in one.
    root = streaming_jobs.stream_folder(spark, base, "daily_cost", "fuel_entries")
    assert sorted(os.listdir(os.path.join(root, "checkpoint", "commits")))[-1] == "1"
    assert _same(streaming_jobs.stream_ingest_uploads(spark, base), jobs.ingest_fuel_uploads(spark, small_dir))
