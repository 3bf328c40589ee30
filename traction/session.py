"""Spark session settings and shared output locations.

Every job in this library is a lazy DataFrame plan; the session only needs a
few settings to run it well at scale: adaptive execution (runtime coalescing,
skew-join splitting and broadcast conversion under a size check), UTC as the
session time zone for display, and a shared folder for checkpoints and
written tables.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "traction",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and streaming checkpoints go below it so that they survive
    the loss of any executor. On a cluster the setting must be present: a job
    never falls back to a machine-local folder there. A local-mode session
    (one machine, as in tests) without the setting gets a fresh scratch
    folder, which is then also its checkpoint folder.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext rely on the setting alone.
        context = None
    if not value and context is not None:
        value = context.getCheckpointDir()
        if not value and context.master.startswith("local"):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="traction-"))
            value = context.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder "
            "before running jobs that write tables or checkpoints")
    return value.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below the shared folder for one job run.

    Each run writes to its own folder, so no run ever has to delete or
    overwrite what another run wrote.
    """
    return f"{shared_dir(spark)}/traction/{name}-{uuid.uuid4().hex}"
