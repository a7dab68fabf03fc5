"""Mixing sources to target weights.

Each source's documents are dealt into blocks at random. A source's quota is a
number of whole passes over its blocks and part of another pass. A splitting tree
deals the quotas of all sources out to the output shards: every node halves its
shards and draws, by a multivariate hypergeometric distribution, how many of each
source's blocks go left. A shard then takes the next blocks of each source's random
order, so that no two shards share a draw, and orders its documents at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.llm.shared import staged, words

#: The least number of blocks per source and of output shards; both grow with the corpus, a shard holding about SHARD_WORDS words.
BLOCKS = 1024
SHARDS = 64
SHARD_WORDS = 1 << 27
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Words each source is to give: ``share`` of all words by weight, at most ``most`` times the source.

    Weights repeat over the sources in code-point order, null last. Sorted by size per
    weight, the sources that hit their limit come first; what they leave is shared by
    the others. Works on one row per source.
    """
    every = Window.partitionBy()
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    order = Window.orderBy(F.col("source_size") / F.col("_weight"), "_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / (F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    out = ranked.withColumn("_weight", weight).withColumn("_level", level)
    fits = F.when(F.col("_level") * F.col("_weight") <= most * F.col("source_size"), F.struct("_rank", "_level"))
    first = F.min(F.when(fits.isNotNull(), F.struct(F.col("source_size") / F.col("_weight"), F.col("_rank"), F.col("_level"))))
    out = out.withColumn("_level", first.over(every)["_level"])
    return out.select("_source", "source_size", F.least(
        F.coalesce(F.col("_level") * F.col("_weight"), most * F.col("source_size").cast("double")),
        (most * F.col("source_size")).cast("double")).alias("target"))


def split_blocks(counts: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """For each source and shard, the first of the source's draws that the shard takes."""
    starts = np.zeros((len(counts), shards), np.int64)

    def split(node: int, first: int, last: int, begin: np.ndarray, held: np.ndarray) -> None:
        if last - first == 1:
            starts[:, first] = begin
            return
        middle = (first + last) // 2
        rng = np.random.default_rng([seed, node])
        share = int(held.sum()) * (middle - first) // (last - first)
        left = rng.multivariate_hypergeometric(held, share, method="marginals") if held.sum() else held
        split(2 * node, first, middle, begin, left)
        split(2 * node + 1, middle, last, begin + left, held - left)

    split(1, 0, shards, np.zeros(len(counts), np.int64), counts)
    return starts


def _block_draws(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``_shards``: for each pass over a block, the shard that draws it.

    The tree works on one row per source, in one task: sources are sites or collections, not single hosts of a crawl.
    """
    draws = blocks.groupBy("_source", "_passes").agg(F.count("*").alias("_blocks"), F.sum((F.col("_part") > 0).cast("long")).alias("_more"))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat(frames, ignore_index=True)
        table = table.sort_values("_source", na_position="last", ignore_index=True)
        counts = (table["_passes"] * table["_blocks"] + table["_more"]).to_numpy(np.int64)
        yield pd.DataFrame({"_source": table["_source"], "_blocks": table["_blocks"],
                            "_starts": list(split_blocks(counts, shards, seed))})

    starts = draws.coalesce(1).mapInPandas(deal, "_source string, _blocks long, _starts array<long>")
    dealt = blocks.join(starts.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of")))
    shard = lambda i: (F.size(F.filter("_starts", lambda s: s <= i * F.col("_blocks") + F.col("_turn"))) - 1).cast("int")
    return dealt.withColumn("_shards", F.transform(F.sequence(F.lit(0), F.col("_passes").cast("int")), shard)).drop("_of", "_blocks", "_starts")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS,
                shards: int | None = None, seed: int = SEED) -> DataFrame:
    """What the mix takes of each document, beside the document itself.

    Returns ``doc`` (the row as it was, whatever its columns are called), ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (its source's words in the mix), ``taken`` (its words in the
    mix, repeats counted) and ``copies``, an array of (shard, words, place): each copy's
    output shard, how many leading words it has (all but for one document per source, which
    is cut to meet the quota) and its random place in the shard. A source's ``taken`` adds
    up to its rounded target, less a word or so for each repeat of a row that is cut.
    ``shards`` grows with the words if not given. Null texts have size 0; a null source is a
    source; the same rows and seed give the same mix; an empty table stays empty.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    sized = rows.withColumns({"size": F.size(words(F.col("doc.text"))).cast("long"),
                              "_key": F.xxhash64(F.lit(seed), "doc.doc_id", "doc.source", "doc.text")})
    narrow = staged(sized.select(F.col("doc.source").cast("string").alias("_source"), "_key", "size"), "sizes")
    if shards is None:
        shards = max(SHARDS, (narrow.agg(F.sum("size")).first()[0] or 0) // SHARD_WORDS)
    number = F.pmod("_key", F.lit(max(BLOCKS, 16 * shards))).alias("_number")

    blocks = narrow.groupBy("_source", number).agg(F.sum("size").alias("_held"))
    plan = source_targets(blocks.groupBy("_source").agg(F.sum("_held").alias("source_size")), weights, share, most)
    quota = F.round("target").cast("long")
    plan = plan.withColumn("_passes", F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("_rest", quota - F.col("_passes") * F.col("source_size"))

    # One row per source and block: how far the last, partial pass gets in the block.
    order = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed), "_number"), "_number")
    blocks = blocks.withColumns({
        "_turn": F.row_number().over(order) - 1,
        "_before": F.sum("_held").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_held"),
    })
    blocks = blocks.withColumnRenamed("_source", "_of").join(plan, F.col("_of").eqNullSafe(F.col("_source"))).drop("_of")
    blocks = blocks.withColumn("_part", F.greatest(F.lit(0), F.least("_held", F.col("_rest") - F.col("_before"))))
    blocks = staged(_block_draws(blocks, shards, seed).select(
        "_source", "_number", "source_size", "target", "_passes", "_held", "_part", "_shards"), "blocks")

    # In the one block per source that is taken in part, documents go by their key up to the one that is cut.
    cut = blocks.where("0 < _part and _part < _held").select(F.col("_source").alias("_of"), F.col("_number").alias("_at"), "_part")
    inside = Window.partitionBy("_of", "_at").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    edges = narrow.withColumn("_number", number).join(cut, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_number") == F.col("_at"))).groupBy(
        "_of", "_at", "_part", "_key").agg(F.sum("size").alias("_all"), F.count("*").alias("_rows"))
    edges = edges.withColumn("_left", F.col("_part") - F.sum("_all").over(inside) + F.col("_all")).where("0 < _left and _left <= _all").select(
        "_of", "_at", F.col("_key").alias("_edge"), F.floor(F.col("_left") / F.col("_rows")).alias("_edge_words"))
    drawn = staged(blocks.join(edges, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_number") == F.col("_at")), "left").drop("_of", "_at"), "draws")

    # The staged draws are small, so Spark can send them to the texts instead of shuffling those.
    out = sized.withColumn("_block", number).join(drawn, F.col("doc.source").cast("string").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_number")))
    last = F.when(F.col("_part") == F.col("_held"), F.col("size")).when(F.col("_key") < F.col("_edge"), F.col("size")).when(
        F.col("_key") == F.col("_edge"), F.col("_edge_words")).otherwise(0)
    copies = F.transform("_shards", lambda shard, i: F.struct(
        shard.alias("shard"), F.when(i < F.col("_passes"), F.col("size")).otherwise(last).alias("words"), F.xxhash64("_key", i).alias("place")))
    return out.select("doc", "doc.doc_id", "doc.source", "size", "source_size", "target", (F.col("_passes") * F.col("size") + last).alias("taken"),
                      F.filter(copies, lambda c: c["words"] > 0).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the documents' columns, a row per copy, in shards of randomly ordered rows.

    A cut document keeps its leading words and the white space after each.
    """
    drawn = mix_sources(docs, **options).select("doc", "size", F.explode("copies").alias("copy"))
    start = F.split(F.regexp_replace("doc.text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    text = F.when(F.col("copy.words") == F.col("size"), F.col("doc.text")).otherwise(
        F.array_join(F.slice(start, F.lit(1), F.col("copy.words").cast("int")), ""))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    own = [changed.get(c, F.col("doc").getField(c)).alias(f"column {i}") for i, c in enumerate(docs.columns)]
    placed = drawn.select(*own, F.col("copy.shard").alias("shard"), F.col("copy.place").alias("place"))
    return placed.repartition("shard").sortWithinPartitions("shard", "place").drop("shard", "place").toDF(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
