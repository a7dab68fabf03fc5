"""Near-duplicate documents by MinHash signatures, banding and connected components.

Signatures are the minima of many universal hash functions over a document's word
shingles. Documents that agree in a band of minima are candidates, unless the rest of
their signatures differs too much. A link counts only after a check of the two full
shingle sets. Components come from alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.hashing import LOWER, mix, slices, utf8, word_bounds, word_hashes
from cartwise.llm.shared import by_pair, runs, staged

SHINGLE = 5
#: 28 bands of 4 minima miss a pair of similarity 0.8 once in two million times.
BANDS, ROWS = 28, 4
PERCENT = 80
#: Standard deviations that a signature may show less agreement than a pair at the limit has on average.
#: At 0.8 that asks for 66 of 112 minima; a pair misses it about once in two million times, like the bands.
DEVIATIONS = 5.5
#: Documents of a band compared in one go; larger groups are split into blocks of about this size.
BLOCK = 512
_RNG = np.random.default_rng(7)
FACTORS = _RNG.integers(1 << 62, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _RNG.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def shingle_sets(batch: pa.RecordBatch, column: str, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles of ``width`` words as sorted 64-bit hashes; A-Z count as a-z.

    A text with fewer words has its whole word sequence as one shingle, a text without words none.
    """
    data, rows = utf8(batch[column])
    data = LOWER[data]
    starts, ends, counts = word_bounds(data, rows)
    codes = word_hashes(data, starts, ends)
    for first, last in zip(counts[:-1], counts[1:]):
        own = codes[first:last]
        n = min(width, len(own))
        total = np.zeros(max(len(own) - n + 1, 0) if len(own) else 0, np.uint64)
        for k in range(n):
            total = mix(total * np.uint64(31) + own[k:k + len(total)])
        yield np.unique(total)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document: ``n_shingles``, a 128-bit key of its set (k1, k2) and its bands.

    A band is four minima of 16 bits each, so the bands together are the signature.
    """
    fields = "doc_id long, n_shingles long, k1 long, k2 long, bands array<long>"
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("k1", pa.int64()), ("k2", pa.int64()),
                        ("bands", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out: list[list] = [[], [], [], []]
                for values in shingle_sets(part, "text", width):
                    out[0].append(len(values))
                    out[1].append(int(np.sum(mix(values + np.uint64(1)), dtype=np.uint64).view(np.int64)))
                    out[2].append(int(np.sum(mix(values ^ np.uint64(0xA5A5A5A5)), dtype=np.uint64).view(np.int64)))
                    if not len(values):
                        out[3].append(None)
                        continue
                    least = np.full(BANDS * ROWS, np.uint64(0xFFFFFFFFFFFFFFFF))
                    for at in range(0, len(values), 4096):
                        some = values[at:at + 4096]
                        least = np.minimum(least, (FACTORS[:, None] * some + SHIFTS[:, None]).min(1))
                    out[3].append((least >> np.uint64(16)).astype(np.uint16).view(np.int64))
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), *map(pa.array, out[:3]),
                                                  pa.array(out[3], pa.list_(pa.int64()))], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(sign, fields)


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets share at least ``percent`` of their union."""
    both = pairs.join(texts.select(F.col("rep").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("rep").alias("b"), F.col("text").alias("right")), "b").select("a", "b", "left", "right")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "left"):
                close = []
                for x, y in zip(shingle_sets(part, "left", width), shingle_sets(part, "right", width)):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    close.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return both.mapInArrow(check, "a long, b long")


def likely_pairs(cell: pd.DataFrame, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a cell's guests and hosts in different components whose signatures agree enough.

    A pair counts only in the first band it shares, and two guests only in one of the cells where they meet.
    """
    band, left, right = cell[["band", "left", "right"]].iloc[0]
    bands = np.array(cell["bands"].tolist(), np.int64)
    minima, component, rep, guest = bands.view(np.uint16), *(cell[c].to_numpy() for c in ("component", "rep", "guest"))
    share, n = percent / 100, BANDS * ROWS
    least = n * share - DEVIATIONS * (n * share * (1 - share)) ** 0.5
    hosts, found = np.flatnonzero(cell["host"].to_numpy() == left), [np.zeros((2, 0), np.int64)]
    for i in np.flatnonzero(guest == right):
        j = hosts[(component[hosts] != component[i]) & ((guest[hosts] < 0) | (rep[hosts] > rep[i]))]
        j = j[(minima[j] == minima[i]).sum(1) >= least]
        j = j[(bands[j] == bands[i]).argmax(1) == band]
        found.append(np.stack([np.full(len(j), i), j]))
    return tuple(np.concatenate(found, 1))


def links_between(shared: DataFrame, components: DataFrame, signed: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents that share a band but not yet a component.

    In each band, the documents outside the largest component are guests: they visit all
    others. Hosts and guests are dealt into blocks, and a cell compares one block of each,
    so a few guests of a large group don't multiply it. Signatures are compared first.
    Only documents with a likely partner are then joined with their texts and compared in
    full; no pair is ever written but a link.
    """
    group = ["band", "key"]
    placed = shared.join(components, shared["rep"] == components["node"], "left").select(
        "rep", *group, F.coalesce("component", "rep").alias("component"))
    sizes = placed.groupBy(*group, "component").agg(F.count("*").alias("n")).groupBy(*group).agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main")).where(F.col("n") > F.col("main.n"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    dealt = placed.join(sizes, group).withColumns({"hosts": blocks(F.col("n")), "guests": blocks(F.col("n") - F.col("main.n"))})
    number = F.xxhash64("rep")
    dealt = dealt.withColumns({"host": F.pmod(number, "hosts").cast("int"), "guest": F.when(
        F.col("component") == F.col("main.component"), -1).otherwise(F.pmod(number, "guests")).cast("int")})
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    cell = lambda left, right: F.struct(left.alias("left"), right.alias("right"))
    as_host = F.transform(upto("guests"), lambda g: cell(F.col("host"), g))
    as_guest = F.when(F.col("guest") < 0, F.array().cast("array<struct<left:int,right:int>>")).otherwise(
        F.transform(upto("hosts"), lambda h: cell(h, F.col("guest"))))
    dealt = dealt.select("rep", "component", *group, "host", "guest", F.inline(F.array_union(as_host, as_guest)))
    rows = by_pair(dealt.join(signed, "rep"), group)
    keys = [*group, "left", "right"]

    def likely(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in runs(frames, keys):
            yield some.iloc[np.unique(np.concatenate(likely_pairs(some, percent)))]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in runs(frames, keys):
            texts = pa.RecordBatch.from_arrays([pa.array(some["text"], pa.large_string())], ["text"])
            sets, ids = list(shingle_sets(texts, "text", width)), some["rep"].to_numpy()
            links = []
            for i, j in zip(*likely_pairs(some, percent)):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    links.append((ids[i], ids[j]))
            yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    near = staged(rows.mapInPandas(likely, rows.schema), "likely")
    texts = docs.select(F.col("doc_id").alias("rep"), "text")
    return by_pair(near.join(texts, "rep"), group).mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The near-duplicate component of every document.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles``, ``component_id``
    (smallest doc_id reachable over links) and ``kept`` (whether that is the document
    itself). Equal shingle sets are one node, so thousands of copies cost no pairs.
    Each node is first compared with the smallest node of each of its bands; nodes of a
    band that are then in different components are compared with each other. Texts without
    words link with nothing; rows without a doc_id get their set's size, no component,
    and are kept; rows that share a doc_id share its component; an empty table gives an
    empty one.
    """
    signed = staged(signatures(docs, width), "signatures")
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy("k1", "k2").agg(F.min("doc_id").alias("rep"))
    members = signed.where("n_shingles > 0").join(sets, ["k1", "k2"])
    copies = members.where("doc_id <> rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))
    bands = staged(members.where("doc_id = rep").select("rep", F.posexplode("bands").alias("band", "key")).distinct(), "bands")
    leads = bands.groupBy("band", "key").agg(F.min("rep").alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = staged(bands.join(leads, ["band", "key"]), "candidates")
    first = shared.where("rep <> lead").select(F.col("rep").alias("a"), F.col("lead").alias("b")).distinct()
    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(shared.select("rep").distinct(), "rep", "left_semi")
    links = staged(verified(first, texts, width, percent), "star-links")

    more = links_between(shared, connected_components(links), members.where("doc_id = rep").select("rep", "bands").distinct(),
                         docs, width, percent)
    found = connected_components(links.union(more).union(copies))
    return signed.join(found, signed["doc_id"] == found["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate component over two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=2)
