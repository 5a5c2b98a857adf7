"""Where jobs keep their durable working data.

Jobs that write tables, ledgers or streaming checkpoints take their folder
from the session's ``spark.checkpoint.dir`` (a shared folder on a cluster).
Only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder of its own, which
    is then also set as the checkpoint folder.  A cluster session without it
    is an error: machine-local folders do not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for durable job output")
    root = tempfile.mkdtemp(prefix="borehole-work-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, name: str, run: str | None = None) -> str:
    """A folder for one job under the work root; a new one per run unless ``run`` is given."""
    return os.path.join(work_root(spark), name, run or uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the work root and continue from the stored copy.

    Used where one expensive result (such as the session replay) feeds
    several parts of a job; it also cuts the lineage, so a lost executor
    does not force the replay to run again.
    """
    path = job_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Jobs that run Python on executors (the session replay, LAS decoding)
    need the package there.  It is zipped once per application and added
    with ``addPyFile``, as ``--py-files`` would do.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    import borehole
    pkg = os.path.dirname(os.path.abspath(borehole.__file__))
    fd, path = tempfile.mkstemp(prefix="borehole-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for folder, _, names in os.walk(pkg):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
