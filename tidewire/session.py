"""Session-level helpers: where intermediate tables and outputs go.

Jobs cut long lineages with ``DataFrame.checkpoint()`` into the folder named
by the session's ``spark.checkpoint.dir``; on a cluster that setting must name
a shared file system.  Only a local session may fall back to a fresh folder of
its own, since its executors share the driver's disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewire-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "tidewire", f"{purpose}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    The pane walks run pandas functions on the executors.  When the package
    is not installed there, it is zipped once per SparkContext and handed to
    ``addPyFile``, which serves it to every executor.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    _SHIPPED.add(id(sc))
    pkg = os.path.dirname(os.path.abspath(__file__))
    if not os.path.isdir(pkg):
        return
    root = os.path.dirname(pkg)
    folder = tempfile.mkdtemp(prefix="tidewire-pkg-")
    archive = os.path.join(folder, "tidewire.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for here, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(here, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
