"""Language of documents by rank-order profiles.

A language's profile is its most frequent letter n-grams in order of frequency. A document's own most
frequent n-grams are compared with each profile by the out-of-place distance: how far the rank of each
n-gram is from its rank in the profile, or the profile's length where the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.llm.blocks import text_blocks
from tracemill.llm.frames import map_columns, packed, stored, unpacked
from tracemill.session import ship_package

#: The prediction for a text without letters.
UNDETERMINED = "und"

PROFILE_LENGTH = 400

#: Score below which a text is in none of the languages: it shares hardly any n-gram with the profile.
LEAST_SCORE = 0.2


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point the 16-bit letter number that n-grams use; zero for what is no letter."""
    points = np.arange(0x110000)
    letter = np.fromiter((chr(c).isalpha() for c in points), bool, len(points))
    return np.where(letter, np.maximum(points & 0xFFFF, 2), 0).astype(np.uint64)


def ngrams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All 1- to 3-grams of letters and word edges in a block, as 48-bit numbers, and the text of each.

    Letters count as lower case. A word edge is a one; an n-gram holds one at its ends only. Letters
    outside the basic plane share the numbers of others.
    """
    buffer = data.tobytes()
    texts = [buffer[a:b].decode("utf-8", "replace").lower() for a, b in zip(at, at[1:], strict=False)]
    points = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    text = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    kept = letter > 0
    kept[1:] |= letter[:-1] > 0  # of blanks in a row only the first stays
    letter, text = np.append(np.uint64(0), letter[kept]), np.append(0, text[kept])
    left, middle, right = letter[:-2], letter[1:-1], letter[2:]
    inner = middle > 0
    left, middle, right, of = np.maximum(left[inner], 1), middle[inner], np.maximum(right[inner], 1), text[1:-1][inner]
    step = np.uint64(16)
    grams = [middle, left << step | middle, (left << step | middle) << step | right]
    ends = right == 1  # the 2-gram that a word ends with
    return np.concatenate([*grams, middle[ends] << step | np.uint64(1)]), np.concatenate([of, of, of, of[ends]])


def _counted(grams: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, n-gram) pairs in order, with their counts; owners are below 2^16."""
    keys = np.sort(of.astype(np.uint64) << np.uint64(48) | grams)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    keys, counts = keys[first], np.diff(np.append(first, len(keys)))
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def learn_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``length`` most frequent n-grams of each language: ``(lang, gram, rank)``, rank from 0.

    Counts cover every whole text; rows without a language teach nothing. Equally frequent n-grams are
    ordered by their number.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            languages = batch.column(1).dictionary_encode()
            names, of_row = languages.dictionary.to_pylist(), languages.indices.to_numpy(zero_copy_only=False)
            for rows, data, at in _small_blocks(batch.column(0)):
                grams, of = ngrams(data, at)
                present, number = np.unique(of_row[rows], return_inverse=True)
                owner, gram, n = _counted(grams, number[of])
                for i, language in enumerate(present):
                    old = totals.get(names[language], (gram[:0], n[:0]))
                    both = np.concatenate([old[0], gram[owner == i]])
                    distinct, place = np.unique(both, return_inverse=True)
                    totals[names[language]] = distinct, np.bincount(place, np.concatenate([old[1], n[owner == i]]), len(distinct))
        for name, (gram, n) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n.astype(np.int64))], names=["lang", "gram", "n"]
            )

    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < length).select("lang", "gram", "rank")


def _small_blocks(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Text blocks of fewer than 2^16 rows."""
    for start in range(0, len(column), 1 << 15):
        for rows, data, at in text_blocks(column.slice(start, 1 << 15)):
            yield slice(rows.start + start, rows.stop + start), data, at


def distances(grams: np.ndarray, of: np.ndarray, texts: int, known: np.ndarray, ranks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Out-of-place distance of every text to every profile, and how many n-grams each text ranks.

    ``known`` holds the n-grams of all profiles in order, ``ranks`` their rank in each profile
    (``length`` where a profile lacks them).
    """
    owner, gram, n = _counted(grams, of)
    order = np.lexsort((gram, -n, owner))
    owner, gram = owner[order], gram[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    top = rank < length
    owner, gram, rank = owner[top], gram[top], rank[top]
    place = np.minimum(np.searchsorted(known, gram), len(known) - 1)
    there = np.where((known[place] == gram)[:, None], ranks[place], length)
    apart = np.where(there < length, np.abs(there - rank[:, None]), length)
    return np.stack([np.bincount(owner, apart[:, i], texts) for i in range(ranks.shape[1])], axis=1), np.bincount(owner, minlength=texts)


def identify(docs: DataFrame, profiles: DataFrame, length: int = PROFILE_LENGTH, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``: 1 where the n-grams rank as in the profile, 0 where none is in it.

    Ties go to the first language by name. A text that is null or has no letters, and every text when
    there is no profile, is ``und`` with score 0.
    """
    rows = profiles.toPandas()  # languages times the profile length
    names = sorted(rows["lang"].unique())
    known = np.unique(rows["gram"].to_numpy(np.uint64))
    ranks = np.full((len(known), len(names)), length, np.int32)
    ranks[np.searchsorted(known, rows["gram"].to_numpy(np.uint64)), np.searchsorted(names, rows["lang"])] = rows["rank"]

    def predict(column: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        for part, data, at in _small_blocks(column):
            best, score = np.full(len(at) - 1, len(names)), np.zeros(len(at) - 1)
            if names:
                apart, ranked = distances(*ngrams(data, at), len(at) - 1, known, ranks, length)
                some = ranked > 0
                best[some] = apart[some].argmin(axis=1)
                score[some] = 1 - apart[some].min(axis=1) / (ranked[some] * length)
            yield part, [pa.array([*names, UNDETERMINED], pa.string()).take(pa.array(best)), pa.array(score)]

    return map_columns(docs, [text], {"lang_pred": T.StringType(), "score": T.DoubleType()}, predict)


def drop_unrecognised(docs: DataFrame, least: float = LEAST_SCORE, text: str = "text", lang: str = "lang") -> DataFrame:
    """Keep the documents in which one of the languages that the table names is recognised.

    Where the table names none, there is nothing to compare with: all documents with letters stay.
    """
    profiles = stored(learn_profiles(docs, text=text, lang=lang))
    if profiles.isEmpty():
        return docs.where(F.col(text).rlike(r"\p{L}"))
    found = identify(packed(docs, text), profiles, text=text)
    return unpacked(found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)), docs, text)
