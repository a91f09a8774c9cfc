"""Spark session settings and shared storage locations.

Every job in this package runs on a plain ``SparkSession``.  ``build_session``
pins the settings the jobs rely on (UTC wall time, ANSI arithmetic, adaptive
execution) and keeps the web UI off.  ``checkpoint_root`` returns the shared
folder used for lineage cuts and streaming checkpoints: it is read from the
session (``spark.checkpoint.dir``) and only chosen here for local runs and
tests that name none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes.  Timestamps are UTC wall time without zone.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # grouped pandas functions fit many small models at once, one per worker
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "pricewise",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, written tables and stream state.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, and it is
    an error when the session names none.  For a local run a private folder is
    created once and registered with the session so that later calls agree.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="pricewise-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise ``df`` reliably in the checkpoint folder and return it.

    Used between iterations of fixed-point jobs so that plans do not grow and a
    lost executor does not force recomputation from the start.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for grouped pandas functions).

    On a cluster the package is installed on the executors or passed with
    ``--py-files``, and nothing happens here.  In local mode, where workers start
    in the driver's working directory and may not see the package, it is zipped
    once per application and added with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_pricewise_shipped", False) or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    folder = local if "://" not in local else tempfile.mkdtemp(prefix="pricewise-pylib-")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"pricewise-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.join("pricewise", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(target)
    sc._pricewise_shipped = True
