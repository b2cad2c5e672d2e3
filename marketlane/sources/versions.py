"""Versions of the stored tables: related tables change together.

Every change writes its tables to new folders and then appends one small row
that names the folders of all tables and how far each feed has been applied.
Nothing is ever overwritten or deleted, so a reader that has picked a version
sees all of its tables, whatever is written meanwhile. One writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHANGES = "number long, paths map<string,string>, applied map<string,long>"


@dataclass(frozen=True)
class Version:
    """The folder of every table after a change, and the highest key applied of every feed."""

    spark: SparkSession
    number: int = 0
    paths: dict[str, str] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])


def current_version(spark: SparkSession, base: str) -> Version:
    """The latest version under ``base``; one without tables if nothing was written there yet."""
    try:
        latest = spark.read.schema(_CHANGES).parquet(f"{base}/_changes").orderBy(F.desc("number")).limit(1).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        latest = None
    return Version(spark, *latest) if latest else Version(spark)


def stage(df: DataFrame, base: str, name: str) -> str:
    """Write a table to a new folder that no version names yet."""
    path = f"{base}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def publish(spark: SparkSession, base: str, paths: dict[str, str], applied: dict[str, int] | None = None) -> Version:
    """Make staged tables current, all at once; tables that are not named stay as they are."""
    last = current_version(spark, base)
    new = Version(spark, last.number + 1, last.paths | paths, last.applied | (applied or {}))
    spark.createDataFrame([(new.number, new.paths, new.applied)], _CHANGES).coalesce(1).write.mode("append").parquet(f"{base}/_changes")
    return new
