"""Writers for job outputs: text reports and append-only tables with a declared schema.

Tables are Parquet folders given by path, so the same job writes to local disk in a
test and to shared storage on a cluster. Appends never touch existing files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.session import materialize

TEAM_TABLE_SCHEMA = {"team": "string", "total_score": "bigint", "window_start": "string"}
TEAM_STREAM_TABLE_SCHEMA = {**TEAM_TABLE_SCHEMA, "processing_time": "string"}
USER_STREAM_TABLE_SCHEMA = {"user": "string", "total_score": "bigint"}


def project_schema(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Keep exactly the declared columns, in order, cast to their declared types.

    A missing column raises, as a table with a declared schema would.
    """
    missing = [c for c in schema if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are missing; have {df.columns}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in schema.items()])


def append_table(df: DataFrame, path: str, schema: dict[str, str]) -> None:
    """Append rows to the table at ``path``, creating it if missing; existing rows stay."""
    project_schema(df, schema).write.mode("append").parquet(path)


def write_text(df: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as text files, one line per row, in any order."""
    df.write.mode("errorifexists").text(path)


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("version BIGINT, folder STRING").parquet(os.path.join(path, "_versions"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def replace_table(df: DataFrame, path: str) -> str:
    """Make ``df``, which may read the same table, the whole content of the table at ``path``.

    The rows are written to a folder of their own. Only then does one small file name that folder as
    the latest version, so a crash at any moment leaves either the old content or the new. Folders
    of earlier versions stay for jobs that still read them. One job at a time may replace a table.
    Returns the new folder.
    """
    spark = df.sparkSession
    versions = _versions(spark, path)
    last = versions.agg(F.max("version")).first()[0] if versions else None
    folder = f"version-{uuid.uuid4().hex}"
    df.write.parquet(os.path.join(path, folder))
    named = spark.createDataFrame([((last or 0) + 1, folder)], "version BIGINT, folder STRING")
    named.coalesce(1).write.mode("append").parquet(os.path.join(path, "_versions"))
    return os.path.join(path, folder)


def replaced_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest content that :func:`replace_table` gave the table at ``path``."""
    versions = _versions(spark, path)
    latest = versions.agg(F.max_by("folder", "version")).first()[0] if versions else None
    if latest is None:
        raise FileNotFoundError(f"no table was written to {path}")
    return spark.read.parquet(os.path.join(path, latest))


class CurrentTable:
    """A table with one current row per key, for jobs that keep changing it.

    Each change replaces the table as :func:`replace_table` does, so readers see all of it or nothing,
    and giving the same rows again changes nothing. The work is in proportion to the table, which has a
    row per key and not per event. Of the versions that this job wrote itself, the latest two stay.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path, self.keys, self._written = path, keys, []

    def put(self, rows: DataFrame, gone: DataFrame | None = None) -> None:
        """Add ``rows`` and drop the old ones of the same keys, or those that match ``gone``."""
        spark, new = rows.sparkSession, materialize(rows)
        if _versions(spark, self.path):
            gone = new.select(self.keys) if gone is None else gone
            new = self.read(spark).join(gone, gone.columns, "left_anti").unionByName(new)
        self._written.append(replace_table(new, self.path))
        if len(self._written) > 2:
            old = spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    def read(self, spark: SparkSession) -> DataFrame:
        return replaced_table(spark, self.path)
