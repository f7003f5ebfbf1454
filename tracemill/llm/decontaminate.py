"""Passages of benchmark items in documents, found by winnowing.

A window is a run of words. Each window keeps one fingerprint: the least hash of the shorter word runs
inside it. Equal windows keep equal fingerprints, so a document's windows need a closer look only where
their fingerprint is one of the benchmark's, and no shared passage of a window's length can be missed. What
is left is joined with the benchmark by fingerprint and words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.llm.blocks import PrefixHash, mix, text_blocks, window_minimum
from tracemill.llm.frames import in_filter, key_filter, map_columns, stored, text_key

WINDOW_WORDS = 10

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_WORD = np.zeros(256, bool)
_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

_FOUND = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("words", T.IntegerType()), T.StructField("mark", T.LongType()), T.StructField("passage", T.StringType())]))


class Words:
    """The words of a block of texts: digits, a-z and all characters outside ASCII, in lower case."""

    def __init__(self, data: np.ndarray, at: np.ndarray) -> None:
        data = _LOWER[data]
        inside = np.append(_WORD[data], False)
        edge = np.zeros(len(inside), bool)
        edge[at] = True
        first = inside & (edge | ~np.append(False, inside[:-1]))
        last = inside[:-1] & (edge[1:] | ~inside[1:])
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.of_text = np.searchsorted(self.starts, at)
        self.bytes = data.tobytes()
        self.hashes = PrefixHash(11).read(data).of(self.starts, self.ends)

    def marks(self, words: int) -> np.ndarray:
        """The fingerprint of every window of so many words, by its first word, wherever texts end."""
        run = (words + 1) // 2
        n = len(self.hashes) - run + 1
        if n <= 0:
            return self.hashes[:0]
        runs = np.full(n, words, np.uint64)
        for i in range(run):
            runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + self.hashes[i : i + n])
        return window_minimum(runs, words - run + 1)

    def passage(self, first: int, words: int) -> str:
        spans = zip(self.starts[first : first + words], self.ends[first : first + words], strict=True)
        return b" ".join(self.bytes[a:b] for a, b in spans).decode()


def benchmark_windows(items: DataFrame, words: int = WINDOW_WORDS, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Every window ``(item_id, words, mark, passage)`` of the items; one of fewer words is a window itself."""

    def windows(column: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        for rows, data, at in text_blocks(column):
            found = Words(data, at)
            marks: dict[int, np.ndarray] = {}
            out = []
            for a, b in zip(found.of_text, found.of_text[1:], strict=False):
                size = int(min(words, b - a))
                if size and size not in marks:
                    marks[size] = found.marks(size).view(np.int64)
                out.append([{"start": int(i - a), "words": size, "mark": int(marks[size][i]), "passage": found.passage(i, size)} for i in range(a, b - size + 1)] if size else [])
            yield rows, [pa.array(out, _ARROW_FOUND)]

    rows = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    return map_columns(rows, ["text"], {"found": _FOUND}, windows).select("item_id", F.inline("found")).drop("start").distinct()


_ARROW_FOUND = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("mark", pa.int64()), ("passage", pa.string())]))


def find_contamination(docs: DataFrame, items: DataFrame, words: int = WINDOW_WORDS, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Replace the text of each document by what it shares with the benchmark.

    Adds ``n_words``; ``n_hit``, the words inside any occurrence of an item's window; ``item_ids``, the
    items with occurring windows, sorted as strings; and ``spans``, the first word and length of each
    occurrence. Null and empty texts have no words and no hits; items without words occur nowhere.
    """
    windows = stored(benchmark_windows(items, words, item_id=item_id))
    sizes = sorted(r[0] for r in windows.select("words").distinct().collect())  # at most ``words`` values
    bits = key_filter(windows.select("mark"))

    def search(column: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        for rows, data, at in text_blocks(column):
            found = Words(data, at)
            n = len(found.starts)
            end = np.repeat(found.of_text[1:], np.diff(found.of_text))
            lists: list[list[dict]] = [[] for _ in range(len(at) - 1)]
            for size in sizes:
                marks = found.marks(size)
                first = np.flatnonzero(in_filter(bits, marks) & (np.arange(len(marks)) + size <= end[: len(marks)]))
                of = np.searchsorted(found.of_text, first, "right") - 1
                for i, t in zip(first.tolist(), of.tolist(), strict=True):
                    lists[t].append({"start": i - int(found.of_text[t]), "words": size, "mark": int(marks[i].view(np.int64)), "passage": found.passage(i, size)})
            assert n == found.of_text[-1]
            yield rows, [pa.array(np.diff(found.of_text)), pa.array(lists, _ARROW_FOUND)]

    kept = [c for c in docs.columns if c not in (text, "n_words", "n_hit", "item_ids", "spans", "found")]
    searched = map_columns(docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias("text")), ["text"], {"n_words": T.LongType(), "found": _FOUND}, search)
    searched = stored(searched.drop("text").withColumn("__row", F.monotonically_increasing_id()))
    candidates = searched.where(F.size("found") > 0).select("__row", F.inline("found"))
    passages = windows.select("words", "mark", "passage").distinct()
    hits = stored(candidates.join(passages, ["words", "mark", "passage"]))
    spans = hits.groupBy("__row").agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("spans"))
    named = hits.select("__row", "passage").distinct().join(windows.select("item_id", "passage").distinct(), "passage")
    items_of = named.groupBy("__row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["words"] - 1))))
    found = spans.join(items_of, "__row", "left").withColumn("n_hit", F.size(covered).cast("long"))
    return searched.drop("found").join(found, "__row", "left").select(
        *[F.col(f"`{c}`") for c in kept],
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,words:int>>")).alias("spans"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, words: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """Keep the documents that share no window with the benchmark."""
    texts = docs.select(text_key(text).alias("key"), F.col(text).alias("text"))
    leaks = find_contamination(texts, items, words).where("n_hit > 0").select(F.col("key").alias("__leak")).distinct()
    return docs.join(leaks, text_key(text) == F.col("__leak"), "left_anti")
