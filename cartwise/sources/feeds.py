"""Load the four raw feeds by column name.

A feed is a Parquet table (landed by the ingestion layer) named after the feed
inside one folder, or a raw CSV/XML file read by :mod:`cartwise.sources.files`.
Source columns are bound by name and read as text; nothing is inferred.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.model import FEED_COLUMNS, FEEDS, LANDING_COLUMNS


class MissingInputError(RuntimeError):
    """Raised once, naming every feed that is absent or lacks a required column."""

    def __init__(self, problems: dict[str, str]):
        self.problems = dict(problems)
        listing = "; ".join(f"{name}: {why}" for name, why in sorted(self.problems.items()))
        super().__init__(f"missing or incomplete inputs: {listing}")


@dataclass(frozen=True)
class Feeds:
    """The four raw feeds, each with its source columns as text plus landing columns."""

    shopper_feed: DataFrame
    catalogue_internal: DataFrame
    catalogue_external: DataFrame
    cart_line_feed: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(name, self.get(name)) for name in FEEDS]


def feed_path(feeds_dir: str, name: str) -> str:
    return os.path.join(feeds_dir, f"{name}.parquet")


def bind_feed(df: DataFrame, name: str) -> DataFrame:
    """Select the feed's columns by name; source cells are cast to text."""
    cols = [F.col(c).cast("string").alias(c) for c in FEED_COLUMNS[name]]
    cols += [F.col(c) for c in LANDING_COLUMNS[name]]
    return df.select(*cols)


def _missing_columns(df: DataFrame, name: str) -> list[str]:
    have = set(df.columns)
    return [c for c in FEED_COLUMNS[name] + LANDING_COLUMNS[name] if c not in have]


def load_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """One feed's Parquet table; an error names it if it is absent or incomplete."""
    try:
        df = spark.read.parquet(feed_path(feeds_dir, name))
        problem = _missing_columns(df, name)
    except AnalysisException as exc:
        raise MissingInputError({name: f"cannot read {feed_path(feeds_dir, name)} ({exc.getErrorClass()})"}) from exc
    if problem:
        raise MissingInputError({name: "lacks column(s) " + ", ".join(problem)})
    return bind_feed(df, name)


def load_feeds(spark: SparkSession, feeds_dir: str,
               frames: dict[str, DataFrame] | None = None) -> Feeds:
    """Read every feed, then fail once naming all absent or incomplete inputs.

    ``frames`` may supply some feeds directly (for example raw CSV or XML scans);
    the others are read as Parquet tables named after the feed in ``feeds_dir``.
    """
    frames = dict(frames or {})
    problems: dict[str, str] = {}
    loaded: dict[str, DataFrame] = {}
    for name in FEEDS:
        df = frames.get(name)
        if df is None:
            try:
                df = spark.read.parquet(feed_path(feeds_dir, name))
            except AnalysisException as exc:
                problems[name] = f"cannot read {feed_path(feeds_dir, name)} ({exc.getErrorClass()})"
                continue
        lacking = _missing_columns(df, name)
        if lacking:
            problems[name] = "lacks column(s) " + ", ".join(lacking)
            continue
        loaded[name] = bind_feed(df, name)
    if problems:
        raise MissingInputError(problems)
    return Feeds(**loaded)


def source_row_counts(feeds: Feeds) -> DataFrame:
    """One row per feed with its row count, copies and rows with null cells included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("source"), "rows")
        for name, df in feeds.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
