"""Near-duplicate embeddings by lattice hashing.

Random projections take each unit vector to eight dimensions, once per table, where
the nearest point of the E8 lattice is its cell. A vector also looks into the
neighbouring cells that its projection leans towards. Vectors that meet in a cell are
compared by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.hashing import mix
from cartwise.llm.shared import in_blocks, runs, staged

LEAST_COSINE = 0.9
TABLES, PROBES = 6, 2
#: Projected length of a unit vector's coordinates: smaller cells at larger scales.
SCALE = 0.5
#: Vectors of a cell compared in one go; larger cells are split into blocks of about this size.
BLOCK = 512


def lattice_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps from a cell to its neighbours."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    half = [np.array(s) for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(whole + half)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8: the better one of D8 (whole coordinates, even sum) and D8 moved by a half."""
    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        odd = np.flatnonzero(point.sum(1) % 2)
        rest = (y - point)[odd]
        worst = np.abs(rest).argmax(1)
        point[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
        return point

    a, b = even(x), even(x - 0.5) + 0.5
    return np.where(((x - a) ** 2).sum(1, keepdims=True) <= ((x - b) ** 2).sum(1, keepdims=True), a, b)


def _cell_keys(points: np.ndarray, table: int) -> np.ndarray:
    key = np.full(points.shape[:-1], np.uint64(table + 1))
    for k in range(8):
        key = mix(key * np.uint64(31) + (2 * points[..., k]).astype(np.int64).view(np.uint64))
    return key.view(np.int64)


def vector_cells(unit: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """Cells of each vector: tables x (own cell, then the neighbours it leans towards)."""
    steps, rng = lattice_neighbours(), np.random.default_rng(11)
    out = np.zeros((len(unit), tables, 1 + probes), np.int64)
    for t in range(tables):
        x = unit @ rng.normal(size=(unit.shape[1], 8)) * scale
        home = nearest_point(x)
        lean = np.argsort(-((x - home) @ steps.T), 1)[:, :probes]
        out[:, t] = _cell_keys(np.concatenate([home[:, None], home[:, None] + steps[lean]], 1), t)
    return out


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links within one cell (or between two of its blocks), each counted only where the pair meets first."""
    cell, left, right = group[["cell", "left", "right"]].iloc[0]
    x, block = _unit(group["embedding"]), group["block"].to_numpy()
    close = x @ x.T >= least
    np.fill_diagonal(close, False)
    if left != right:
        close &= block[:, None] != block[None, :]
    i, j = np.nonzero(np.triu(close))
    if not len(i):
        return pd.DataFrame({"a": [], "b": [], "links": []}, dtype=np.int64)
    cells = np.array(group["cells"].tolist(), np.int64).reshape(len(group), TABLES, -1)
    none = np.iinfo(np.int64).max
    shared = (cells[i][..., None] == cells[j][:, :, None]).any(3)
    first = np.where(shared, cells[i], none).min((1, 2))  # the smallest cell that both look into
    i, j = i[first == cell], j[first == cell]
    ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    head = ids.copy()
    while True:  # the smallest id reachable within the group
        lower = np.minimum(head, np.where(close, head[None, :], none).min(1))
        if (lower == head).all():
            break
        head = lower
    out = pd.DataFrame({"a": ids, "b": head, "links": links.astype(np.int64)})
    return out[(out["a"] != out["b"]) | (out["links"] > 0)]


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Links and components of all vectors: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two vectors are linked if they meet in a cell and their cosine is at least ``least``;
    at exactly 0.9 about 99 of 100 pairs meet, closer ones more surely. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest vec_id reachable and
    ``kept`` tells whether it is the vector's own. Null and zero vectors, and those with a
    null or non-finite component, link with nothing. Equal vectors are compared as one.
    Rows without a vec_id link with nothing either. All vectors have one length.
    """
    huge = F.lit(float("inf"))
    sound = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.exists("embedding", lambda v: v != 0) & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < huge))
    good = vectors.where(F.coalesce(sound, F.lit(False))).select("vec_id", "embedding")
    distinct = staged(good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                frame["cells"] = list(vector_cells(_unit(frame["embedding"]), TABLES, PROBES, SCALE).reshape(len(frame), -1))
                yield frame

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = staged(distinct.mapInPandas(place, f"embedding {kind}, vec_id long, copies long, cells array<long>"), "cells")
    big = staged(placed.select(F.explode("cells").alias("big")).groupBy("big").count().where(F.col("count") > BLOCK), "big-cells")
    rows = placed.withColumn("cell", F.explode("cells")).join(big, F.col("cell") == F.col("big"), "left")
    rows = in_blocks(rows, ["cell"], F.coalesce("count", F.lit(1)), "vec_id", BLOCK).select(
        "cell", "left", "right", "block", "vec_id", "copies", "embedding", "cells")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in runs(frames, ["cell", "left", "right"]):
            yield _compare(some, least)

    found = staged(rows.mapInPandas(compare, "a long, b long, links long"), "vector-links")
    heads = connected_components(found.select("a", "b")).withColumnRenamed("node", "a")
    totals = distinct.select(F.col("vec_id").alias("a"), "copies", F.col("embedding").alias("same")).join(
        found.groupBy("a").agg(F.sum("links").alias("links")), "a", "left").join(heads, "a", "left")
    out = vectors.select("vec_id", "embedding", F.coalesce(sound, F.lit(False)).alias("sound")).join(
        totals, F.col("sound") & (F.col("embedding") == F.col("same")), "left")
    component = F.coalesce("component", "a", "vec_id")
    return out.select("vec_id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                      component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
