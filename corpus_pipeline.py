"""From raw documents to packed training sequences: filter, clean, deduplicate, mix and pack.

Each stage takes (spark, docs, folder) and returns the documents it kept; the last
returns the packed pieces with their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.mixing import mixed_documents
from cartwise.llm.near_documents import near_duplicates
from cartwise.llm.packing import pack_documents
from cartwise.llm.quality_rules import judge_documents
from cartwise.llm.shared import staged
from cartwise.llm.site_lines import drop_site_lines


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, with all others in one, so that none clashes with what it adds."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("others"), *used)


def _together(found: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    return found.select(*[F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in docs.columns])


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules.

    The verdict goes through an outer explode: a plain filter, or the one that Spark derives from an inner explode, would be
    pushed below the measures and repeat them.
    """
    judged = judge_documents(_apart(docs, "text", "lang")).select("others", "text", "lang", "kept")
    passed = judged.select("others", "text", "lang", F.explode_outer(F.when(F.col("kept"), F.array(F.lit(True)))).alias("passed")).where("passed")
    return _together(passed, docs, "text", "lang")


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their source's boilerplate lines; one with nothing else is left empty."""
    used = ("doc_id", "text", "source", "n_chars")
    return _together(drop_site_lines(_apart(docs, *used)).withColumn("n_chars", F.length("text").cast("long")), docs, *used)


def near_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights, a row per copy."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix's tokens, packed into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [("quality", quality), ("lines", lines), ("near documents", near_documents), ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
