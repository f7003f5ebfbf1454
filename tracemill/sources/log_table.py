"""An event-log table fed by batches, merged on the event key, safe to rerun.

Layout under the table folder:

* ``data/b_<batch>_<attempt>/`` - the rows a batch added (Parquet);
* ``ledger/b_<batch>_<attempt>/`` - a row for each part of the batch, with the rows read and added.

A batch is any set of rows with an id, or with the ids of its parts. Merging
keeps its valid rows (no null role), drops keys repeated inside it and keys already stored (an anti-join on the key), writes the rest
into a fresh folder, then records the batch in the ledger. A batch already in
the ledger is skipped, so rerunning a batch adds nothing. A run stopped
between the two writes is repaired on restart: the anti-join finds the rows
already stored and the batch is only recorded. A failed write leaves no
committed files, and every attempt writes a new folder, so nothing is ever
deleted or replaced.

The anti-join reads the stored keys once per batch. With many batches over a
large table, partitioning the stored rows by a hash of the key (so a batch
only probes the buckets it touches) is the next step.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_SCHEMA = "batch_id string, rows_in bigint, rows_added bigint, merged_at timestamp"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class LogTable:
    """A keyed event-log table at ``path`` with the given schema and key column."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/ledger"

    def _ensure(self) -> None:
        if not _fs_exists(self.spark, self.data_path):
            self.spark.createDataFrame([], self.schema).write.mode("errorifexists").parquet(f"{self.data_path}/b_init")
        if not _fs_exists(self.spark, self.ledger_path):
            self.spark.createDataFrame([], LEDGER_SCHEMA).write.mode("errorifexists").parquet(f"{self.ledger_path}/b_init")

    def read(self) -> DataFrame:
        self._ensure()
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(self.data_path)

    def ledger(self) -> DataFrame:
        self._ensure()
        return self.spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", True).parquet(self.ledger_path)

    def unmerged(self, batch_ids: list[str]) -> list[str]:
        """Those of the batch ids that the ledger does not hold."""
        asked = self.spark.createDataFrame([(b,) for b in batch_ids], "batch_id string")
        return sorted(r[0] for r in asked.join(self.ledger(), "batch_id", "left_anti").distinct().collect())

    def merge(self, batch: DataFrame, *batch_ids: str) -> bool:
        """Upsert one batch; returns False when all parts of the batch were merged before."""
        new_ids = self.unmerged(list(batch_ids))
        if not new_ids:
            return False
        rows = batch.select(*self.schema.fieldNames())
        n_in = rows.count()
        new = rows.dropDuplicates([self.key]).join(self.read().select(self.key), self.key, "left_anti")
        name = f"b_{new_ids[0]}_{uuid.uuid4().hex[:8]}"
        target = f"{self.data_path}/{name}"
        new.write.mode("errorifexists").parquet(target)
        added = self.spark.read.schema(self.schema).parquet(target).count()
        entry = self.spark.createDataFrame(
            [(b, n_in, added, datetime.now(timezone.utc)) for b in new_ids], LEDGER_SCHEMA
        )
        entry.write.mode("errorifexists").parquet(f"{self.ledger_path}/{name}")
        return True
