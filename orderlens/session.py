"""Session settings and shared storage locations.

Jobs read the cluster's own settings and only fill in what is missing, so the same
code runs in a unit test on one machine and on a large cluster.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "orderlens",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the library expects (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Dates are computed in UTC whatever the cluster default is."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Partitions a shuffle starts with at least, the bytes to which adaptive execution joins small ones, and the most bytes of a file for one task.
SHUFFLE_PIECES, PIECE_BYTES, INPUT_BYTES = 1024, 16 << 20, 16 << 20


def bound_task_size(spark: SparkSession) -> None:
    """Lets the number of tasks, not their size, grow with the tables, unless the cluster sets these itself.

    A shuffle with a fixed number of partitions gives every task more rows, and more memory to sort
    and join them in, as tables grow.  Adaptive execution joins the pieces again where they are small.
    Tasks that read files hold their rows in memory for the next shuffle: a packed file of 128 MB has tens of millions.
    """
    pieces = max(SHUFFLE_PIECES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for key, value in (("adaptive.coalescePartitions.initialPartitionNum", pieces), ("adaptive.advisoryPartitionSizeInBytes", PIECE_BYTES),
                       ("files.maxPartitionBytes", INPUT_BYTES)):
        if spark.conf.get(f"spark.sql.{key}", None) is None:
            spark.conf.set(f"spark.sql.{key}", str(value))


def _shared_root(spark: SparkSession) -> str:
    """A folder every executor can reach: the warehouse location of the session."""
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by the cluster in spark.checkpoint.dir.

    When the setting is absent (a local test session) a folder under the shared
    warehouse location is registered instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    path = configured or f"{_shared_root(spark)}/_checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def artifact_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run's saved models, reports and quarantine tables (Spark's writers make it).

    `base` wins when given; otherwise the setting `spark.orderlens.artifacts`, and
    failing that the shared warehouse location.
    """
    root = base or spark.conf.get("spark.orderlens.artifacts", None) or f"{_shared_root(spark)}/orderlens_artifacts"
    return f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers (once per session).

    Arrow-batched functions defined here are pickled by reference, so executors need
    the package; it is zipped on the driver and distributed with `addPyFile`.
    """
    sc = spark.sparkContext
    if getattr(sc, "_orderlens_shipped", False):
        return
    import tempfile
    import zipfile

    import orderlens

    root = os.path.dirname(os.path.abspath(orderlens.__file__))
    parent = os.path.dirname(root)
    path = os.path.join(tempfile.mkdtemp(prefix="orderlens-pkg-"), "orderlens.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    sc._orderlens_shipped = True
