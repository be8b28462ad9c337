"""Spark session helpers and the shared work folder.

Jobs that cut lineage or write tables need a folder every executor can reach. That folder
is the one the cluster names in ``spark.checkpoint.dir``. Only a local-mode session may
fall back to a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "funnelstar") -> SparkSession:
    """A local session configured like the cluster one: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _checkpoint_setting(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs in local mode,
    a fresh folder is made and registered as the checkpoint folder; on a cluster an unset
    setting is an error, since a machine-local folder would not be seen by executors.
    """
    root = _checkpoint_setting(spark)
    sc = spark.sparkContext
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        key = sc.applicationId
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="funnelstar-")
        root = _LOCAL_FALLBACK[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder below the work root, unique to this call."""
    return f"{work_root(spark)}/funnelstar/{label}-{uuid.uuid4().hex}"


def in_few_files(df, rows: int = 0, per_file: int = 1_000_000):
    """``df`` in at most as many partitions as there are cores, or one for each ``per_file`` of ``rows`` if that is more.

    For small tables that are computed in many partitions. Each written file costs several calls to the
    file system, and on a local one several processes that executors start.
    """
    return df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // per_file)))


def materialize(df, label: str = "stage"):
    """Compute ``df`` once into a parquet table under the shared work folder and read it back.

    Used where one intermediate feeds several consumers or where a computed order must not be
    recomputed differently: the written table cuts the lineage and survives a lost executor,
    unlike a cache. The folder is fresh for every call.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
