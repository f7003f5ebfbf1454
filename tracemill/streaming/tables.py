"""Result tables that a stream keeps up to date.

:class:`UpsertTable` is for small results: a new version per micro-batch.
:class:`LatestRows` is for results that grow with the data: each micro-batch
only adds the rows that changed.

Each micro-batch writes a complete new version of the (small, key-bounded)
result table into ``v_<batch id>_<attempt>`` and the newest committed version
is the table. A batch whose id is not newer than the latest version was
applied before (a replay after a restart) and is skipped, so replays neither
lose nor double count. Every attempt writes a new folder; nothing is deleted
or replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v_"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append((int(name.split("_")[1]), st.getPath().toString()))
    return sorted(out)


class UpsertTable:
    """A result table keyed by ``keys`` at ``path`` with the given DDL schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys

    def latest(self) -> tuple[int, str] | None:
        v = _versions(self.spark, self.path)
        return v[-1] if v else None

    def read(self) -> DataFrame:
        last = self.latest()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(last[1])

    def _write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(f"{self.path}/v_{batch_id:012d}_{uuid.uuid4().hex[:8]}")

    def applied(self, batch_id: int) -> bool:
        last = self.latest()
        return last is not None and last[0] >= batch_id

    def replace_rows(self, updates: DataFrame, batch_id: int) -> None:
        """Rows of ``updates`` replace the rows with the same key."""
        if self.applied(batch_id):
            return
        cols = [c.split()[0] for c in self.schema.split(", ")]
        kept = self.read().join(updates.select(*self.keys), self.keys, "left_anti")
        self._write(kept.unionByName(updates.select(*cols)), batch_id)

    def add_counts(self, deltas: DataFrame, value: str, batch_id: int) -> None:
        """Add ``deltas`` (keys, ``delta``) to the ``value`` column; rows reaching zero disappear."""
        if self.applied(batch_id):
            return
        d = deltas.groupBy(*self.keys).agg(F.sum("delta").alias("delta"))
        merged = self.read().join(d, self.keys, "full_outer").select(
            *self.keys, (F.coalesce(F.col(value), F.lit(0)) + F.coalesce(F.col("delta"), F.lit(0))).alias(value)
        )
        self._write(merged.where(F.col(value) != 0), batch_id)


class LatestRows:
    """A result table of which each micro-batch writes only the changed rows; the latest row of a key counts.

    A batch that was written before a restart is recognised by its number and not written again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the changed rows of a micro-batch, one for each key."""
        if all(number < batch_id for number, _ in _versions(self.spark, self.path)):
            rows.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(f"{self.path}/v_{batch_id:012d}_{uuid.uuid4().hex[:8]}")

    def read(self) -> DataFrame:
        """The latest row of each key."""
        folders = dict(reversed(_versions(self.spark, self.path)))
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        changes = self.spark.read.schema(f"{self.schema}, batch long").parquet(*folders.values())
        values = F.struct(*[c for c in changes.columns if c != "batch"])
        return changes.groupBy(self.key).agg(F.max_by(values, "batch").alias("row")).select("row.*")
