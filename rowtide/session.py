"""Session settings and the shared work folder.

Jobs that materialise intermediate results (checkpoints, landed logs, target
tables) write below the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir`` setting.  Only a local-mode session
without that setting falls back to a temporary folder; on a cluster the
folder must be named and shared.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every rowtide job relies on: UTC session time, adaptive execution
# (runtime partition coalescing and skew-join splitting) and no ANSI surprises
# in the try_* conversions, which are explicit about failures anyway.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
}


def build_session(app_name: str = "rowtide", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings rowtide expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def stream_session(spark: SparkSession, partitions: int) -> SparkSession:
    """A session with the settings of ``spark`` whose shuffles have ``partitions`` parts, to start streams in.

    A stream keeps one state store for each part and commits all of them with
    every micro-batch, so their number should suit a micro-batch and not the
    whole log.  It stays as it is when the stream is restarted.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    return session


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    return str(root).rstrip("/") if root else None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session that names none gets a fresh temporary folder (one
    machine is all there is).  On a cluster the setting is required: set it
    with ``--conf spark.checkpoint.dir=<shared path>`` or ``setCheckpointDir``.
    """
    root = _configured_root(spark)
    if root:
        return root
    if _is_local(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-checkpoints-"))
        return _configured_root(spark)
    raise RuntimeError("spark.checkpoint.dir is not set; rowtide needs a shared folder for its work files")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/rowtide/{name}-{uuid.uuid4().hex[:12]}"
