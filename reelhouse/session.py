"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime join choice, partition
# coalescing, skew splitting) and UTC as the session time zone, so calendar parts of
# timestamps mean the same on every cluster. The web UI is off unless asked for.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "reelhouse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; explicit `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: spark.checkpoint.dir, else the warehouse dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return _strip_slash(root)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() usable and return its folder.

    Keeps a folder the context already has; otherwise uses spark.checkpoint.dir, and only
    when that is unset a folder under the warehouse dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(root)
    return root


def source_key(source: str) -> str:
    """A short stable name for an input location, to keep outputs of different inputs apart."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def warehouse_root(spark: SparkSession, source: str) -> str:
    """Where the warehouse built from `source` is stored: under spark.sql.warehouse.dir."""
    base = _strip_slash(spark.conf.get("spark.sql.warehouse.dir"))
    return f"{base}/reelhouse_catalogue_{source_key(source)}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run's files (streams, scratch output)."""
    return f"{shared_root(spark)}/reelhouse_runs/{purpose}/{uuid.uuid4().hex}"
