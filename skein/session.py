"""Session-level helpers: where a job may write intermediate and result tables.

Jobs that write tables, cut lineage or keep resumable state need a folder every
executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session and never invented.  Only
a local-mode session without that setting (tests, a laptop) gets a private
scratch folder, created once per session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_SCRATCH: dict[str, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def _is_local(spark: SparkSession) -> bool:
    master = _conf(spark, "spark.master") or ""
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a private folder is created under the system temp folder and
    registered as the checkpoint folder.  On a cluster without the setting this
    raises, because a machine-local folder would not survive a lost executor.
    """
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        _register_checkpoint_dir(spark, configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    app = _conf(spark, "spark.app.id") or "local"
    if app not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[app] = tempfile.mkdtemp(prefix="skein-")
    path = _LOCAL_SCRATCH[app]
    _register_checkpoint_dir(spark, path)
    return path


def _register_checkpoint_dir(spark: SparkSession, path: str) -> None:
    try:
        sc = spark.sparkContext
    except Exception:
        return  # a remote session manages checkpoints on the server side
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(path, "checkpoints"))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` inside :func:`shared_dir`."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint so later stages do not
    recompute (or lose) its lineage when executors disappear."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
