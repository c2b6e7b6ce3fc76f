"""Writers for the tables the jobs publish.

``publish`` replaces a table so that readers never see it half-written: each
version goes to a new folder and becomes current only when a one-row entry is
appended to the table's commit log. ``append`` adds rows to a table in place.
Both report the rows written through an ``Observation``, counted while the
data is written rather than by a second pass.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import fresh_dir

COMMITS = "_commits"


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


def _absent(error: AnalysisException) -> bool:
    """Whether a read failed only because there is nothing at the path."""
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def publish(df: DataFrame, base: str) -> int:
    """Write ``df`` as the new current version of the table at ``base``; return its row count."""
    spark = df.sparkSession
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{base.rstrip('/')}/versions/{version}"
    observed, obs = _observed(df)
    observed.write.mode("errorifexists").parquet(path)
    rows = _rows(obs)
    entry = spark.range(1).select(
        F.lit(version).alias("version"), F.lit(path).alias("path"), F.lit(rows).cast("bigint").alias("rows"),
        F.current_timestamp().alias("committed_at"),
    )
    entry.coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/{COMMITS}")
    return rows


def current_version(spark: SparkSession, base: str) -> str | None:
    """Folder of the latest committed version, or None when nothing was published."""
    try:
        log = spark.read.parquet(f"{base.rstrip('/')}/{COMMITS}")
    except AnalysisException as exc:
        if _absent(exc):
            return None
        raise
    latest = log.orderBy(F.col("version").desc()).select("path").first()
    return None if latest is None else latest["path"]


def read_published(spark: SparkSession, base: str) -> DataFrame | None:
    path = current_version(spark, base)
    return None if path is None else spark.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A stored Parquet table, or None when it is missing or has no rows.

    Only a missing or empty table counts as absent; any other failure propagates.
    """
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = reader.parquet(path)
    except AnalysisException as exc:
        if _absent(exc):
            return None
        raise
    return None if df.isEmpty() else df


def append(df: DataFrame, path: str) -> int:
    """Append ``df`` to the Parquet table at ``path``; return the rows added."""
    observed, obs = _observed(df)
    observed.write.mode("append").parquet(path)
    return _rows(obs)


def materialize(df: DataFrame) -> DataFrame:
    """Store a table that several branches read, in the shared checkpoint folder, and read it back.

    Losing an executor afterwards re-reads the stored table instead of re-running
    the whole upstream plan. Compressed columns take a small part of the room of a checkpoint's rows.
    """
    path = fresh_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv_by_key(df: DataFrame, path: str, key: str = "state") -> None:
    """One CSV folder per key value, with a header; only the keys present are rewritten."""
    (
        df.repartition(key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy(key)
        .csv(path)
    )


def write_sorted_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """A CSV table with a header whose part files, read in name order, are sorted by ``order``.

    The rows are stored before the old table goes, so a failure in computing them leaves it as it is.
    """
    materialize(df).orderBy(*order).write.mode("overwrite").option("header", True).csv(path)


def read_numbered_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a CSV table with ``line_no``, their place below the header from 1, part files in name order.

    Ids that grow along each piece of a file give a row's place in its piece;
    only the pieces, not the rows, are put in order.
    """
    piece = [F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_start")]
    lines = spark.read.schema(schema).option("header", True).csv(path).select("*", *piece)
    lines = materialize(lines.withColumn("_id", F.monotonically_increasing_id()))
    sizes = lines.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_file", "_start")) - F.col("_n")
    placed = lines.join(sizes.withColumn("_before", before), ["_file", "_start"])
    line_no = (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no")
    return placed.select(line_no, *[c for c in lines.columns if not c.startswith("_")])


def write_json_lines(df: DataFrame, path: str) -> None:
    """Line-delimited JSON, one object per row, nulls written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
