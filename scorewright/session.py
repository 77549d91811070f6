"""Session settings the jobs rely on, and where they keep lineage-cutting and stream state.

Jobs never create their own session; callers pass one in. These helpers only fill in
settings that are unset, so a cluster's own configuration always wins.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """All times in the jobs are UTC; printing and day bucketing depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` from the session, or, only
    when it is unset (a local test session), a new local folder that is then set."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base[len("file:"):] if base.startswith("file:") else base


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the reliable checkpoint folder and read it back.

    Used where one intermediate feeds several branches of a plan, so the input is not
    scanned and parsed once per branch, and so lost executors recompute from the
    checkpoint rather than from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for checkpoints, stream state and written tables.

    It lives under the shared folder named by ``spark.checkpoint.dir`` (read from the
    session). Only when that is unset, as in a local test session, a new local folder is
    made and set as the checkpoint directory.
    """
    base = checkpoint_root(spark)
    path = os.path.join(base, f"{name}-{os.getpid()}-{next(_counter)}")
    return path


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()
