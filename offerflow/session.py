"""Spark session defaults and the shared work folder for written tables."""

from __future__ import annotations

import hashlib
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "offerflow",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE, UTC time and dynamic partition overwrite."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Written tables and checkpoints go below it, so they survive the loss of an executor. On
    a cluster the setting is required. A local-mode session without it (a notebook or a
    test on one machine) gets a fresh folder of its own, since there every task shares
    the one disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="offerflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for the outputs of one job run below the shared root."""
    return f"{shared_root(spark)}/offerflow/{job}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, base_dir: str, name: str) -> str:
    """The folder below the shared root where later runs over the same input folder continue."""
    return f"{shared_root(spark)}/offerflow/tables/{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:12]}/{name}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, as ``--py-files`` would.

    Operators that run NumPy inside tasks (per-offer solves, posterior draws) pickle
    functions of this package by reference, so the workers must be able to import it. The
    package is zipped once per application on the driver and handed to ``addPyFile``, which
    serves it to every executor, including ones that join later.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    fd, path = tempfile.mkstemp(prefix="offerflow-", suffix=".zip")
    with os.fdopen(fd, "wb") as out:
        out.write(buf.getvalue())
    sc.addPyFile(path)
    _SHIPPED.add(app)
