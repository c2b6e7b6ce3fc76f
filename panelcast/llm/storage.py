"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import fresh_dir, table_path


#: A little less than the text that most passes take at a time.
BATCH_BYTES = 4_000_000


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, in a session that hands rows to Python in batches of about ``BATCH_BYTES``.

    By default a batch ends after 10,000 rows. Of whole texts these are tens of
    megabytes, and the JVM and Python hold several such batches for each task.
    A bound that the session already has stays.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in conf.getAll:
        conf.set(key, BATCH_BYTES)
    return df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under ``spark.checkpoint.dir`` and reads it back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run, and
    tables that several branches use are computed once.
    """
    path = fresh_dir(df.sparkSession, name)
    in_small_batches(df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))
