"""Session settings and the shared working folder.

Jobs that persist intermediate tables write them below the folder that the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by every
executor, so stages written there survive the loss of any executor.  Only when
the setting is absent (a bare local session, as in tests) is a private folder
created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def builder(master: str | None = None, app_name: str = "hybridrank") -> SparkSession.Builder:
    """A session builder with the settings the jobs are designed for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stage tables and stream progress.

    Read from the session.  Only a local session that names none gets a
    private folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="hybridrank-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="hybridrank-package-")) / "hybridrank.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _shipped.add(sc.applicationId)


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job; nothing is created yet."""
    return f"{checkpoint_root(spark)}/hybridrank/{name}-{uuid.uuid4().hex[:12]}"


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished stages.

    It does so once the plans they belong to are collected as garbage, which a driver with free memory puts off while disks fill up.
    """
    spark.sparkContext._jvm.System.gc()


RUN_KEY = "spark.hybridrank.run"


def named_run_folder(spark: SparkSession, name: str) -> str:
    """The folder of the run that the session names in ``spark.hybridrank.run``, or else a fresh one.

    A job that was stopped and is called again under the same run name finds what it had finished.
    """
    run = spark.conf.get(RUN_KEY, None)
    return f"{checkpoint_root(spark)}/hybridrank/runs/{run}/{name}" if run else new_run_folder(spark, name)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used by the local file system."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system.  A path without a scheme belongs to the cluster's default one."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any Hadoop file system."""
    p, files = _hadoop_path(spark, path)
    return files.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, on any Hadoop file system."""
    p, files = _hadoop_path(spark, path)
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file (used to record finished stages)."""
    p, files = _hadoop_path(spark, path)
    out = files.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``; none if it does not exist."""
    p, files = _hadoop_path(spark, path)
    return [f.getPath().getName() for f in files.listStatus(p)] if files.exists(p) else []


def publish_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file that readers see in full or not at all."""
    draft = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
    write_marker(spark, draft, text)
    source, files = _hadoop_path(spark, draft)
    if not files.rename(source, _hadoop_path(spark, path)[0]):
        raise OSError(f"could not publish {path}")
