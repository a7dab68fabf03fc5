"""Report history: every run's quality report appended under its own run id.

A run's rows go to a new folder; the run is listed in the history only after a
commit marker is written, so a crashed run leaves nothing visible and earlier
runs are never rewritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.sources.location import is_missing


def history_dir(root: str) -> str:
    return f"{root.rstrip('/')}/report_history"


def append_report(spark: SparkSession, report: DataFrame, root: str, run_id: str) -> None:
    """Write this run's report rows, then its commit marker."""
    base = history_dir(root)
    report.withColumn("run_id", F.lit(run_id)).write.mode("errorifexists") \
        .parquet(f"{base}/rows/run={run_id}")
    spark.createDataFrame([(run_id,)], "run_id string").write.mode("errorifexists") \
        .parquet(f"{base}/commits/run={run_id}")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All committed runs' report rows."""
    base = history_dir(root)
    try:
        rows = spark.read.parquet(f"{base}/rows/run=*")
        commits = spark.read.parquet(f"{base}/commits/run=*")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame(
            [], "check_no int, date_execution string, controle string, categorie string, "
                "nombre_anomalies bigint, statut string, criticite string, commentaire string, "
                "run_id string")
    return rows.join(commits.select("run_id").distinct(), "run_id", "left_semi")
