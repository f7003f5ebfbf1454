"""Small DataFrame helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.session import checkpoint_dir, ship_package

#: Slots of the filter that ``key_filter`` builds: 2^25 bits, 4 MB, whatever the number of keys.
FILTER_SLOTS = 1 << 25


def map_columns(
    df: DataFrame,
    inputs: list[str],
    outputs: dict[str, T.DataType],
    compute: Callable[..., Iterator[tuple[slice, list[pa.Array]]]],
) -> DataFrame:
    """Add columns that a function computes from Arrow columns.

    ``compute`` gets the input columns of a batch and yields ``(rows, arrays)`` for one slice of it after
    the other. All other columns pass unchanged; those named like an output are replaced.
    """
    ship_package(df.sparkSession)
    kept = [c for c in df.columns if c not in outputs]
    source = df.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"`{c}`").alias(f"__in_{i}") for i, c in enumerate(inputs)])
    schema = T.StructType([*df.select(*[F.col(f"`{c}`") for c in kept]).schema.fields, *[T.StructField(n, t) for n, t in outputs.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for rows, arrays in compute(*batch.columns[len(kept) :]):
                old = [c.slice(rows.start, rows.stop - rows.start) for c in batch.columns[: len(kept)]]
                yield pa.RecordBatch.from_arrays([*old, *arrays], names=schema.names)

    return source.mapInArrow(run, schema)


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns, and all others in one struct ``rest``, so that no operator meets their names."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in columns]
    return docs.select(*columns, F.struct(*(rest or [F.lit(None).alias("none")])).alias("rest"))


def unpacked(rows: DataFrame, like: DataFrame, *columns: str) -> DataFrame:
    """The columns of ``like`` in their order, from rows made by ``packed``."""
    return rows.select(*[F.col(f"`{c}`") if c in columns else F.col(f"rest.`{c}`") for c in like.columns])


def text_key(text: str) -> Column:
    """A digest that stands for a text in joins; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))


def stored(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and read it from there: lineage ends here."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit map of fixed size that holds every key of a long column; it lets few others pass.

    It thins out a large side before a join. Executors gather the bits in words of 64, so the driver gets
    half a million rows at most, however many keys there are; when most bits are set, more rows pass and the
    join does the work.
    """
    slot = F.expr(f"pmod({keys.columns[0]}, {FILTER_SLOTS})")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))
    words = keys.groupBy(F.floor(slot / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    taken = np.zeros(FILTER_SLOTS // 64, np.int64)
    taken[words["word"].to_numpy()] = words["bits"].to_numpy()
    return taken


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the (64-bit) keys may be in the filter."""
    slot = keys.view(np.int64) & (FILTER_SLOTS - 1)
    return bits[slot >> 6] >> (slot & 63) & 1 > 0
