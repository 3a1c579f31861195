"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

#: Settings the library is tuned for.  Callers own the session; these are
#: applied only by :func:`build_session`, which tests and scripts use.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "marketlens") -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by every executor, used for checkpoints and job outputs.

    It is the folder named by ``spark.checkpoint.dir``.  When the session has
    none, the SQL warehouse folder is used instead and registered as the
    checkpoint folder, so ``DataFrame.checkpoint()`` works either way.  On a
    cluster that folder must not be on one machine's disk.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share; "
                               f"the warehouse {warehouse} is on a local disk")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_marketlens"
        sc.setCheckpointDir(configured + "/checkpoints")
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A new output folder of a job, under the shared folder.

    With ``source`` (the input folder) the path is the same in every run and
    carries a digest of the source, for incremental jobs that resume from their
    own progress.
    """
    base = f"{shared_dir(spark)}/marketlens-output/{job}"
    if source is None:
        return f"{base}/run-{run_id()}"
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}/src-{digest}"


def run_id() -> str:
    """A fresh identifier for staging folders of one run."""
    return uuid.uuid4().hex[:12]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Grouped pandas jobs and pandas UDFs run functions of this package on the
    executors; the package is zipped once per session on the driver and
    handed to ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_marketlens_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="marketlens-py-"), "marketlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._marketlens_shipped = True
