"""A table that only grows, with versions that can be read, restored and dropped.

Every addition is stored once, as a part. A version lists the parts that make up the
whole table at that time, so a new one costs only its new rows. Dropping an old
version takes it off the list. Its parts belong to later versions too, so a reader
that has begun with it can finish.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources import sinks

VERSIONS = "version int, run_id int, n_rows bigint, n_added bigint, n_areas bigint, last_date timestamp_ntz, parts array<string>"


def list_versions(spark: SparkSession, base: str) -> DataFrame:
    """The versions kept of the table at ``base``, with the run that made each and its size."""
    found = sinks.read_published(spark, f"{base}/versions_kept")
    return spark.createDataFrame([], VERSIONS) if found is None else found


def read_version(spark: SparkSession, base: str, version: int | None = None) -> DataFrame | None:
    """The whole table at ``version``, the latest by default; None where there is none."""
    kept = list_versions(spark, base)
    found = (kept if version is None else kept.where(F.col("version") == version)).orderBy(F.desc("version")).first()
    return None if found is None else spark.read.parquet(*found.parts)


def add_version(new_rows: DataFrame, base: str, run_id: int, keep: int = 2) -> int:
    """Add ``new_rows (date, state, ...)`` as a new version and keep the latest ``keep``; return the rows added.

    The version is listed once its rows are completely written. Without new rows nothing changes.
    """
    spark = new_rows.sparkSession
    part = f"{base}/parts/{uuid.uuid4().hex}"
    added = sinks.append(new_rows, part)
    if added:
        before = list_versions(spark, base).orderBy(F.desc("version")).first()
        _list(spark, base, run_id, added, [*(before.parts if before else []), part], keep)
    return added


def restore_version(spark: SparkSession, base: str, version: int, keep: int = 2) -> None:
    """Make an earlier version current again, as a new version that takes back what came after it."""
    old = list_versions(spark, base).where(F.col("version") == version).first()
    if old is None:
        raise ValueError(f"version {version} of {base} is not kept")
    _list(spark, base, old.run_id, 0, old.parts, keep)


def _list(spark: SparkSession, base: str, run_id: int, added: int, parts: list[str], keep: int) -> None:
    if keep < 1:
        raise ValueError("at least one version has to be kept")
    kept = list_versions(spark, base).orderBy("version").collect()
    size = spark.read.parquet(*parts).agg(F.count(F.lit(1)), F.countDistinct("state"), F.max("date")).first()
    kept.append((kept[-1].version + 1 if kept else 1, run_id, size[0], added, size[1], size[2], parts))
    sinks.publish(spark.createDataFrame(kept[-keep:], VERSIONS), f"{base}/versions_kept")
