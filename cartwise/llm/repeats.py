"""Exact search for windows (runs of a fixed number of words or bytes) that repeat anywhere in a corpus.

Every window has an anchor: the short run of symbols inside it with the smallest hash.
Equal windows have equal anchors at equal places, so neighbouring windows with one
anchor are judged together, as a stretch:

- a stretch whose whole text occurs again repeats in full;
- a stretch whose core, the text common to all windows it could have, occurs nowhere
  else doesn't repeat at all;
- the few others, at the ends of repeated passages, are split and judged again, in the
  last step window by window.

Only stretches are shuffled, a small part of the corpus; hot passages collapse in
partial aggregation. Texts are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.hashing import BYTE_CODES, mix, range_hashes, slices, utf8, word_bounds, word_hashes
from cartwise.llm.shared import staged

_PLACE = np.uint64(31)


def symbols(column: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit codes of all words or bytes of a text column, and each row's bounds among them."""
    data, rows = utf8(column)
    if unit == "byte":
        return BYTE_CODES[data], rows
    starts, ends, counts = word_bounds(data, rows)
    return word_hashes(data, starts, ends), counts


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size, least = 1, values
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - size:width - size + n])


def stretches(codes: np.ndarray, rows: np.ndarray, window: int, anchor: int, step: int) -> tuple[np.ndarray, ...]:
    """The row, first window, end, whole-text hash and core hash of each stretch.

    ``step`` is how many places of the anchor a stretch may span; 0 is all of them.
    """
    n = len(codes)
    if n < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(n - anchor + 1)
    grams = range_hashes(codes, at, at + anchor)
    least = _sliding_least((grams >> _PLACE << _PLACE) | at.astype(np.uint64), window - anchor + 1)
    place = (least & np.uint64((1 << 31) - 1)).astype(np.int64)
    first = np.arange(len(place))
    row = np.searchsorted(rows, first, "right") - 1
    whole = first + window <= rows[row + 1]
    part = (place - first) // step if step else np.zeros(len(place), np.int64)
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (place[1:] != place[:-1]) | (part[1:] != part[:-1]) | (row[1:] != row[:-1])
    low = np.flatnonzero(begins)
    stops = np.append(np.flatnonzero(begins | ~whole), len(place))
    high = stops[np.searchsorted(stops, low, "right")]
    text = range_hashes(codes, low, high + window - 1)
    if step:
        # What all windows with the anchor in this part share, whether or not this text has them all.
        left = place[low] - part[low] * step
        core = mix(range_hashes(codes, left, np.minimum(left - step + 1 + window, n)) + part[low].astype(np.uint64))
    else:
        core = grams[place[low]]
    return row[low], low - rows[row[low]], high - rows[row[low]], text, core


def _found(docs: DataFrame, unit: str, window: int, anchor: int, step: int) -> DataFrame:
    """All stretches of the documents, or of their ``ranges`` if they have any.

    A stretch of a range inherits its ``doc``, its ``weight`` (how many equal ones it
    stands for) and ``asked`` (whether a verdict on it is wanted, or it only counts).
    """
    ranged = "ranges" in docs.columns
    fields = "key long, low long, high long, whole long, core long, doc long, weight long, asked boolean"
    names = [f.split()[0] for f in fields.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text", 1 << 20):
                row, low, high, text, core = stretches(*symbols(some["text"], unit), window, anchor, step)
                if ranged:
                    spans = sorted((i << 40 | r["low"], i << 40 | r["high"], r["doc"], r["weight"], r["asked"])
                                   for i, found in enumerate(some["ranges"].to_pylist()) for r in found)
                    lows, highs, doc, weight, asked = map(np.array, zip(*spans))
                    k = np.searchsorted(lows, (row << 40) + low, "right") - 1
                    inside = (k >= 0) & ((row << 40) + low < highs[k])
                    row, low, high, text, core, k = (x[inside] for x in (row, low, high, text, core, k))
                    more = [doc[k], weight[k], asked[k]]
                else:
                    more = [some["doc"].to_numpy()[row], np.ones(len(row), np.int64), np.ones(len(row), bool)]
                yield pa.RecordBatch.from_arrays([some["key"].take(pa.array(row)), *map(pa.array, (
                    low, high, text.view(np.int64), core.view(np.int64), *more))], names=names)

    return docs.mapInArrow(find, fields)


def repeated_ranges(docs: DataFrame, unit: str, window: int, anchor: int, steps: tuple[int, ...],
                    elsewhere: Callable[[Column, Column], Column]) -> DataFrame:
    """Per document key, ``ranges``: the (low, high) runs of window starts that repeat elsewhere.

    ``docs`` has ``key`` (equal for equal rows only), ``doc`` and ``text``. ``elsewhere``
    says from a text's number of occurrences and smallest doc whether it counts as
    repeated for a row's own ``doc``. ``steps`` leads from all windows of an anchor (0)
    down to single windows (1).
    """
    ranges, todo = None, docs
    for step in steps:
        found = staged(_found(todo, unit, window, anchor, step), "stretches")
        counts = lambda rows, by: rows.groupBy(by).agg(F.sum("weight").alias(f"{by}_n"), F.min("doc").alias(f"{by}_least"))
        near = found.join(counts(found, "core").where("core_n > 1"), "core")
        near = near.join(counts(near, "whole").where("whole_n > 1"), "whole", "left")
        repeats = F.coalesce(elsewhere(F.col("whole_n"), F.col("whole_least")), F.lit(False))
        judged = staged(near.withColumn("repeats", repeats).withColumn(
            "open", F.col("asked") & ~F.col("repeats") & elsewhere(F.col("core_n"), F.col("core_least"))), "judged")
        whole = judged.where("asked and repeats").select("key", "low", "high")
        ranges = whole if ranges is None else ranges.union(whole)
        if step == 1:
            break
        # What stays open is split. One of each equal stretch with the same core comes along to be counted.
        cores = judged.where("open").select("core").distinct()
        span = lambda doc, weight, asked: F.struct("low", "high", doc.alias("doc"), weight.alias("weight"), F.lit(asked).alias("asked"))
        others = judged.join(cores, "core", "left_semi").groupBy("core", "whole").agg(
            F.max("open").alias("open"), F.sum("weight").alias("weight"), F.min(F.struct("doc", "key", "low", "high")).alias("one"))
        others = others.where("not open").select("one.*", "weight").select("key", span(F.col("doc"), F.col("weight"), False).alias("span"))
        spans = judged.where("open").select("key", span(F.col("doc"), F.col("weight"), True).alias("span")).union(others)
        todo = docs.join(spans.groupBy("key").agg(F.collect_list("span").alias("ranges")), "key")
    return ranges.distinct().groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))


def covered(ranges: list[dict] | None, window: int) -> list[tuple[int, int]]:
    """The maximal runs of symbols that the windows starting in the ranges cover."""
    out: list[tuple[int, int]] = []
    for low, high in sorted((r["low"], r["high"] + window - 1) for r in ranges or ()):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with the columns that the search needs; one without a doc_id comes after all others."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"),
                       F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"))
