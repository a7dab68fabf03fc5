"""Where jobs write: a shared folder named by the session, never a machine-local one."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "cartwise.output.dir"


def output_root(spark: SparkSession) -> str:
    """The folder for exports, publications and report history.

    Taken from the session setting ``cartwise.output.dir``, else from the
    cluster's shared ``spark.checkpoint.dir``; fails when neither is set.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not base:
            raise RuntimeError(
                f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a shared folder for job output")
        root = base.rstrip("/") + "/cartwise"
    return root.rstrip("/")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet, not because it can't be read."""
    return error.getCondition() == "PATH_NOT_FOUND"


def new_run_id(now: datetime | None = None) -> str:
    """A run identifier that sorts by start time and is unique even within one second."""
    now = now or datetime.now()
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:12]
