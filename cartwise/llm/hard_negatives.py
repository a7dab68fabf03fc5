"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Every vector is rotated and coded with one bit per dimension, the sign; its alignment with
that code is stored. What a code leaves over is coded again, a few times. Counting equal
bits then estimates the inner product of two vectors, and by the Cauchy-Schwarz inequality
the true one is within the product of their lengths and what the codes leave over. Only
candidates whose interval reaches the wanted scores are scored, exactly and in integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.shared import runs, staged

#: One-bit codes of a vector; each leaves over about 0.6 of what the one before it did.
CODES = 4
#: Anchors and rows compared in one go.
ANCHORS, ROWS = 512, 4096
#: An integer component stands for this part of the unit.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score as a percentage of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90

_CODED = "id long, label long, vector binary, bits binary, alignment array<double>, left_over double"


def _rotation(width: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(29).normal(size=(width, width)))[0]


def one_bit_codes(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sign bits (rows x codes x words of 64), the alignment with each code and the length that all codes leave over."""
    rest = np.zeros((len(vectors), len(turn)))
    rest[:, :vectors.shape[1]] = vectors
    rest = rest @ turn
    bits, alignment = [], []
    for _ in range(CODES):
        up = rest >= 0
        bits.append(np.packbits(up, axis=1).view(np.uint64))
        alignment.append(np.abs(rest).mean(1))
        rest = rest - np.where(up, 1.0, -1.0) * alignment[-1][:, None]
    return np.stack(bits, 1), np.stack(alignment, 1), np.linalg.norm(rest, axis=1)


class _Rows:
    """Coded vectors of one block."""

    def __init__(self, frame: pd.DataFrame):
        self.ids, self.labels = frame["id"].to_numpy(), frame["label"].to_numpy()
        vectors = np.frombuffer(b"".join(frame["vector"]), np.int32).reshape(len(frame), -1)
        self.length = np.linalg.norm(vectors.astype(float), axis=1)
        # Doubles add up whole numbers exactly below 2**53, and much faster than integers do.
        self.vectors = vectors.astype(np.float64 if self.length.max() < 2 ** 26 else np.int64)
        self.bits = np.frombuffer(b"".join(frame["bits"]), np.uint64).reshape(len(frame), CODES, -1)
        self.alignment = np.stack(frame["alignment"].to_numpy())
        self.left_over = frame["left_over"].to_numpy()

    def estimates(self, other: "_Rows", i: int) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with row i of another block, and how far off each may be."""
        unequal = np.bitwise_count(self.bits[:, :, None] ^ other.bits[i]).sum(3, dtype=np.int64)
        agree = 64 * self.bits.shape[2] - 2 * unequal
        guess = ((agree @ other.alignment[i]) * self.alignment).sum(1)
        slack = self.left_over * other.length[i] + (self.length + self.left_over) * other.left_over[i]
        return guess, slack + 1e-6 * (1 + self.length * other.length[i])

    def scores(self, at: np.ndarray, other: "_Rows", i: int) -> np.ndarray:
        mine, theirs = self.vectors[at], other.vectors[i]
        if mine.dtype != theirs.dtype:
            mine, theirs = mine.astype(np.int64), theirs.astype(np.int64)
        return (mine @ theirs).astype(np.int64)


def best_within(rows: _Rows, anchors: _Rows, i: int, among: np.ndarray, bounds: list[tuple[int, int]], k: int):
    """For each (low, high) of ``bounds``: ids and scores of the k best rows ``among`` those with a score in it.

    The rows that the estimates rank first are scored to find a floor; then all whose interval reaches above it.
    """
    guess, slack = rows.estimates(anchors, i)
    wanted = np.zeros(len(guess), bool)
    for low, high in bounds:
        near = np.flatnonzero(among & (guess <= high))
        if len(near) > k:
            near = near[np.argpartition(-guess[near], k)[:k]]
        first = rows.scores(near, anchors, i)
        first = first[(first >= low) & (first <= high)]
        floor = first.min() if len(first) == k else low
        wanted |= among & (guess + slack >= floor) & (guess - slack <= high)
    at = np.flatnonzero(wanted)
    exact = rows.scores(at, anchors, i)
    for low, high in bounds:
        inside = np.flatnonzero((exact >= low) & (exact <= high))
        inside = inside[np.lexsort((rows.ids[at[inside]], -exact[inside]))[:k]]
        yield rows.ids[at[inside]], exact[inside]


def _in_grid(coded: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int) -> DataFrame:
    """Every block of rows beside every block of anchors, each pair of blocks in one task.

    A row is sent once per block of anchors; how many rows share a label or a score makes no difference.
    """
    across, down = math.ceil(n_rows / ROWS) or 1, math.ceil(n_anchors / ANCHORS) or 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    both = coded.withColumns({"anchor": F.lit(False), "positives": F.lit(None).cast(anchors.schema["positives"].dataType),
                              "across": block(across)}).withColumn("down", every(down)).unionByName(
        anchors.withColumns({"anchor": F.lit(True), "down": block(down)}).withColumn("across", every(across)))
    least = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = min(across * down, max(least, (n_rows * down + n_anchors * across) >> 18))
    return both.repartition(tasks, "across", "down").sortWithinPartitions("across", "down")


def _per_anchor(grid: DataFrame, fields: str, find: Callable) -> DataFrame:
    names = [f.split()[0] for f in fields.split(", ")]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in runs(frames, ["across", "down"]):
            asked, rows = cell[cell["anchor"]], cell[~cell["anchor"]]
            if len(asked) and len(rows):
                mine, others = _Rows(asked), _Rows(rows)
                found = [row for i, known in enumerate(asked["positives"]) for row in find(others, mine, i, known)]
                yield pd.DataFrame(found, columns=names)

    return grid.mapInPandas(search, fields)


def _first(found: DataFrame, group: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """The integer vector and one-bit codes of every sound row, one per id.

    Takes ``id``, ``label`` and ``vector``; see :func:`hard_negatives` for the rows left out.
    """
    width = vectors.select(F.max(F.size("vector"))).first()[0] or 0
    width = max(64, 64 * math.ceil(width / 64))
    most = 2 ** 31 / math.sqrt(width)
    whole = F.transform("vector", lambda x: F.floor(SCALE * x.cast("double")).cast("double"))
    sound = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(SCALE * x.cast("double")) < most))
    rows = vectors.where(F.coalesce(sound, F.lit(False))).select("id", F.col("label").cast("long"), whole.alias("vector"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = _rotation(width)
        for frame in frames:
            if len(frame):
                whole = np.zeros((len(frame), width))
                for i, v in enumerate(frame["vector"]):
                    whole[i, :len(v)] = v
                bits, alignment, left_over = one_bit_codes(whole, turn)
                yield pd.DataFrame({"id": frame["id"], "label": frame["label"], "vector": [v.tobytes() for v in whole.astype(np.int32)],
                                    "bits": [b.tobytes() for b in bits], "alignment": list(alignment), "left_over": left_over})

    return staged(rows.mapInPandas(code, _CODED), "coded-vectors")


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within the score limits.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    ``is_anchor`` is a condition on ``vec_id``. A score is the inner product of two
    vectors whose components x became floor(256 * x). An anchor's positives are its
    POSITIVES best other rows of the same label; a negative scores from 30 to 90 percent
    of its positive. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1, at most
    NEGATIVES), ``negative_id``, ``positive_score`` and ``negative_score``; ties go to the
    smaller id.

    Rows without id, label or vector, and those with a null, non-finite or huge component
    (scores would pass 64 bits), take no part. Shorter vectors count as filled up with
    zeros. An id on several rows counts once, with its smallest label and then vector.
    Anchors without a positive, and pairs without a negative, have no rows.
    """
    coded = coded_vectors(vectors.select(F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").alias("vector")))
    anchors = coded.withColumnRenamed("id", "vec_id").where(is_anchor).withColumnRenamed("vec_id", "id")
    n_rows, n_anchors = coded.count(), anchors.count()
    asked = anchors.withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>"))

    def positives(rows: _Rows, own: _Rows, i: int, _) -> Iterator[tuple]:
        same = (rows.labels == own.labels[i]) & (rows.ids != own.ids[i])
        for ids, scores in best_within(rows, own, i, same, [(-2 ** 63, 2 ** 63 - 1)], POSITIVES):
            yield from ((own.ids[i], *pair) for pair in zip(ids, scores))

    def negatives(rows: _Rows, own: _Rows, i: int, known: list) -> Iterator[tuple]:
        limits = [(-(-LEAST_PERCENT * p["score"] // 100), MOST_PERCENT * p["score"] // 100) for p in known]
        for p, (ids, scores) in zip(known, best_within(rows, own, i, rows.labels != own.labels[i], limits, NEGATIVES)):
            yield from ((own.ids[i], p["id"], p["score"], *pair) for pair in zip(ids, scores))

    near = _per_anchor(_in_grid(coded, asked, n_rows, n_anchors), "anchor_id long, id long, score long", positives)
    chosen = _first(near, ["anchor_id"], "score", "id", POSITIVES).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = staged(anchors.join(chosen, "id"), "anchors")
    found = _per_anchor(_in_grid(coded, asked, n_rows, n_anchors),
                        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", negatives)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
