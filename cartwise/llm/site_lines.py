"""Removal of a site's boilerplate: lines that stand on a large share of the site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.shared import staged

#: A line is boilerplate if it stands on more than this share of its site's distinct pages, and on at least so many: two
#: pages of a small site may share a line by chance, or be near copies.
MOST_SHARE = 0.05
LEAST_PAGES = 3


def _line_keys(lines: Column) -> Column:
    return F.transform(lines, lambda x: F.xxhash64(F.trim(x)))


def site_boilerplate(docs: DataFrame, site: str, share: float, least_pages: int) -> DataFrame:
    """Per site, the keys of its boilerplate lines, each with the smallest doc_id that has it.

    Pages with equal texts count as one. A site has at most (lines per page / share)
    such lines, so a row stays small however large the site is.
    """
    pages = docs.select(F.col(site).alias("_site"), "doc_id", F.xxhash64("text").alias("page"),
                        F.split("text", "\n").alias("lines"))
    totals = pages.groupBy("_site").agg(F.countDistinct("page").alias("pages"))
    lines = pages.select("_site", "doc_id", "page", F.explode(F.array_distinct(_line_keys(F.col("lines")))).alias("line"))
    found = (lines.where(F.col("line") != F.xxhash64(F.lit(""))).groupBy("_site", "line", "page").agg(F.min("doc_id").alias("first"))
             .groupBy("_site", "line").agg(F.count("*").alias("n"), F.min("first").alias("first"))
             .where(F.col("n") >= least_pages))
    return (found.join(totals, found["_site"].eqNullSafe(totals["_site"])).where(F.col("n") > share * F.col("pages"))
            .groupBy(found["_site"]).agg(F.collect_list(F.struct("line", "first")).alias("_boilerplate")))


def drop_site_lines(docs: DataFrame, site: str = "source", share: float = MOST_SHARE,
                    least_pages: int = LEAST_PAGES) -> DataFrame:
    """Drop boilerplate lines from ``text`` and add ``n_lines`` and ``n_removed_lines``.

    Lines are compared without the blanks around them; blank lines always stay. The
    page with the smallest doc_id keeps a boilerplate line, so no sentence is lost
    from the corpus altogether. Rows are never dropped. A null text stays null (0
    lines); pages without a site form a site of their own; repeated rows are edited
    alike; other columns pass through.
    """
    # The table is small for most corpora; staging lets Spark choose the join by its measured size.
    known = staged(site_boilerplate(docs, site, share, least_pages), "boilerplate")
    out = docs.join(known, docs[site].eqNullSafe(known["_site"]), "left").drop("_site")
    out = out.withColumn("_lines", F.split("text", "\n"))
    out = out.withColumn("_drop", F.coalesce(F.transform(
        F.filter("_boilerplate", lambda b: ~b["first"].eqNullSafe(F.col("doc_id"))), lambda b: b["line"]),
        F.array().cast("array<bigint>")))
    out = out.withColumn("_keep", F.when(F.size("_drop") == 0, F.col("_lines")).otherwise(F.filter(
        "_lines", lambda x: ~F.array_contains("_drop", F.xxhash64(F.trim(x))))))
    return out.withColumns({
        "text": F.array_join("_keep", "\n"),
        "n_lines": F.coalesce(F.size("_lines"), F.lit(0)).cast("long"),
        "n_removed_lines": F.coalesce(F.size("_lines") - F.size("_keep"), F.lit(0)).cast("long"),
    }).drop("_lines", "_drop", "_keep", "_boilerplate")


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without its source's boilerplate lines, and how many were removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_site_lines(docs).select("doc_id", "source", "n_lines", "n_removed_lines", "text")
