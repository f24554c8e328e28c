"""Session settings and shared working folders.

Jobs that materialise intermediate results (checkpoints, sink folders, stream
checkpoints) put them under the folder named by ``spark.checkpoint.dir``: on a
cluster that is a shared file system, so the work survives the loss of an
executor. The setting is read from the running session; ``ensure_checkpoint_dir``
only fills it in when nothing is configured (local runs and tests).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "larkspur",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, RocksDB state."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if found:
        return found
    for getter in (lambda: sc.getConf().get("spark.checkpoint.dir"),
                   lambda: spark.conf.get("spark.checkpoint.dir", None)):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set."""
    found = checkpoint_dir(spark)
    if found:
        spark.sparkContext.setCheckpointDir(found)
        return found
    spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark) or fallback


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from the warehouse folder
    (where the catalog keeps its tables, shared on a cluster) when unset."""
    base = checkpoint_dir(spark)
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = ensure_checkpoint_dir(spark, warehouse.rstrip("/") + "/_checkpoints")
    return base


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    base = shared_folder(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
        while base.startswith("//"):
            base = base[1:]
    return f"{base}/larkspur/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path


_SHIPPED_FLAG = "spark.larkspur.package.shipped"


def add_package(spark: SparkSession) -> None:
    """Send this package to the session's executors, once per session.

    Spark copies the archive from the driver to every executor, so workers do
    not need the package installed and no shared folder is involved.
    """
    import tempfile
    import zipfile

    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="larkspur-package-"), "larkspur.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")


def ship_package(spark: SparkSession) -> None:
    """``add_package``, and pickle this package's functions by value from now on,
    for Python runners that do not see files added with ``addPyFile``
    (stateful stream operators, the offset source)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
    add_package(spark)
