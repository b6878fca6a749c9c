"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE coalesces the many small shuffle
# partitions of small inputs and splits skewed join partitions at scale.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def _package_root() -> str:
    return os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def build_session(master: str = "local[*]", app: str = "plotspark", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries win.

    Python workers import this package (data sources, Arrow batch
    functions), so its folder is put on their ``PYTHONPATH``; on a cluster
    ship the package with ``--py-files`` or install it on the executors.
    """
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _package_root() not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([_package_root(), *paths])
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ensure_importable(spark: SparkSession) -> None:
    """Make this package importable in Python workers of ``spark``'s application.

    Data sources and Arrow batch functions of this package run in Python
    workers.  In local mode the package is zipped once and added with
    ``addPyFile``; on a cluster it is expected to be installed or shipped
    with ``--py-files``, and nothing is done.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not _is_local(spark):
        return
    import shutil
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="plotspark-py-"), "plotspark"),
                                  "zip", _package_root(), "plotspark")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach.  In
    local mode, where it is often unset, a fresh temporary folder becomes the
    checkpoint folder of the session so later calls agree.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="plotspark-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def local_path(uri: str) -> str:
    """The local file-system path of a ``file:`` URI (other paths are returned unchanged)."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    return uri


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder for one run."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")
