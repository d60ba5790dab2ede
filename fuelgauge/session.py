"""Session helpers: a local session for scripts and tests, and the shared work folder."""

from __future__ import annotations

import logging
import os
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster profile: AQE on, UTC, no UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("fuelgauge")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("FUELGAUGE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can read and write, taken from ``spark.checkpoint.dir``.

    Models, reports, stream checkpoints and lineage cuts all live below it.  On a
    cluster this setting names shared storage and is required.  Only a local
    session without it (a test run, a laptop) gets a fresh local folder, made
    once per Spark context.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_DIRS.get(id(sc))
    if not base and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage; executors write models, "
                           "reports and checkpoints below it")
    if not base:
        base = tempfile.mkdtemp(prefix="fuelgauge-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", base)
        _LOCAL_DIRS[id(sc)] = base
    base = base.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base + "/lineage")
    return base


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), "fuelgauge", *parts])


def mounted_dir(spark: SparkSession) -> str | None:
    """The shared folder as a path for plain file access, or None if it lies in storage that isn't mounted."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(shared_dir(spark))
    uri = path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def task_slots(spark: SparkSession) -> int:
    """How many tasks can run at the same time."""
    sc = spark.sparkContext._jsc.sc()
    return sc.maxNumConcurrentTasks(sc.resourceProfileManager().defaultResourceProfile())


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fuelgauge`` importable in Python workers (once per Spark context).

    Pandas UDFs and grouped-map functions defined in this package are pickled
    by reference, so every executor needs the package.  When it is not
    installed there, the package is zipped on the driver and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import fuelgauge
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(fuelgauge.__file__))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="fuelgauge-py-"), "fuelgauge.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _SHIPPED.add(id(sc))


def spread_rows(df, min_partitions: int | None = None):
    """Spread a batch frame over at least ``min_partitions`` tasks (default: the cores).

    For CPU-heavy per-row work (model training, Python scoring) a table stored as
    one large file would otherwise be processed by a single task.  Frames that
    already have enough partitions, and streaming frames, pass unchanged.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        # Hash of the whole row: deterministic on retry and, unlike round-robin,
        # needs no sort of the rows before the shuffle.
        from pyspark.sql import functions as F

        return df.repartition(target, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    return df
