"""Session helpers: a tuned local builder and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "tabwright", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution, UTC time and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    On a cluster ``spark.checkpoint.dir`` names a shared file system folder and is
    used as given. Only when it is unset (a local session) a fresh scratch folder is
    created and recorded in the session, so later calls reuse it.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="tabwright-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def committed_versions(spark: SparkSession, folder: str, key: str) -> list[int]:
    """Sorted numbers N of the ``<key>=N`` subfolders of ``folder`` that hold committed
    Parquet files.

    The files are listed by Spark's own file index, so the folder may be on any file
    system Spark reads (HDFS, object stores, local disk); files of a write that has not
    committed yet are still under a hidden temporary folder and are not listed.
    """
    try:
        files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                 .parquet(folder).inputFiles())
    except AnalysisException:
        return []
    pattern = re.compile(rf"/{re.escape(key)}=(\d+)/")
    return sorted({int(m.group(1)) for f in files for m in [pattern.search(f)] if m})


def holds_files(spark: SparkSession, folder: str) -> bool:
    """Whether a folder on any file system that Spark reads holds committed Parquet files."""
    try:
        return bool(spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder).inputFiles())
    except AnalysisException:
        return False


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint folder for a job's own intermediate table."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.getpid()}-{next(_counter)}")


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()
