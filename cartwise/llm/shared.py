"""Helpers shared by the corpus operators: word splitting, tables staged in the shared folder and groups compared in blocks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words, as a regular expression; every other character belongs to a word.
GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    It is the session's ``spark.checkpoint.dir``. Without one, a local session gets a
    scratch folder of its own; on a cluster that is an error, as executors couldn't read it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder under the shared one that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to the shared folder and read them back.

    This cuts the lineage: a lost executor costs its running tasks only, and what
    was computed once (row placement included) stays as it is for all later readers.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_blocks(rows: DataFrame, group: list[str], count: Column, node: str, size: int) -> DataFrame:
    """Deal each group's rows into blocks of about ``size``, so that no task needs a large group whole.

    ``count`` is the size of a row's group. A row appears once for every block of its
    group, with the pair of blocks (``left``, ``right``) to compare and its own ``block``.
    The rows come out sorted by group and pair, each pair in one task.
    """
    blocks = F.ceil(count / size).cast("int")
    rows = rows.withColumn("_blocks", blocks).withColumn("block", F.pmod(F.xxhash64(node), "_blocks").cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    rows = rows.withColumns({"left": F.least("block", "_other"), "right": F.greatest("block", "_other")}).drop("_blocks", "_other")
    return by_pair(rows, group)


def by_pair(rows: DataFrame, group: list[str]) -> DataFrame:
    """The rows of each group and pair of blocks next to each other in one task."""
    return rows.repartition(*group, "left", "right").sortWithinPartitions(*group, "left", "right")


def runs(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The runs of rows with equal integer keys, however the frames cut them; single rows are left out."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        marks = frame[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1).tolist()]
        yield from (frame.iloc[a:b] for a, b in zip(cuts, cuts[1:]) if b - a > 1)
        rest = frame.iloc[cuts[-1]:]
    if rest is not None and len(rest) > 1:
        yield rest
