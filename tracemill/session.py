"""Spark session helpers shared by every job.

The library never builds a cluster session for the caller; it only reads the
settings it needs (session time zone, checkpoint folder) and fills in a local
default where a setting is missing and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (used by tests and scripts)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tracemill")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: every timestamp in an event log is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or an already set checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder; on a cluster a
    machine-local folder would not survive executor loss, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracemill-ckpt-"))
        return sc.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir to a shared folder for iterative jobs")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables, under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    import uuid

    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Tables that a job writes for itself, in a new folder under the session's shared checkpoint folder.

    A written table ends its lineage, survives the loss of executors and, unlike a checkpoint, starts with
    fresh size estimates, which a loop needs: Spark multiplies the estimates of joined inputs.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._base = scratch_dir(spark, name)
        self._made: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        path = f"{self._base}/{len(self._made)}"
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._made[len(self._made)] = path
        return table

    def keep_last(self, n: int) -> None:
        """Delete the tables of this job but the last ``n``."""
        jvm = self._spark._jvm
        for number, path in list(self._made.items())[: -n or None]:
            if path:
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
                self._made[number] = ""


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tracemill`` importable by the Python workers of the session's executors.

    Jobs that run Python on executors (``applyInPandas``, ``mapInPandas``,
    stateful stream functions) refer to functions of this package. The
    package's source files are zipped once per application and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import os
    import zipfile

    import tracemill

    package_dir = os.path.dirname(os.path.abspath(tracemill.__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tracemill-py-"), "tracemill.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
