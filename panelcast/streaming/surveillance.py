"""Streaming load of surveillance responses into the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import surveillance as surv
from panelcast.session import checkpoint_root, fresh_dir
from panelcast.sources.sinks import read_if_exists
from panelcast.streaming.common import landed_stream, run_available


def _append_new(df: DataFrame, path: str, key: list[str]) -> None:
    """Append rows whose key is not stored yet, so a replayed batch adds nothing."""
    stored = read_if_exists(df.sparkSession, path)
    if stored is not None:
        df = df.join(stored.select(*key), key, "left_anti")
    df.write.mode("append").parquet(path)


def surveillance_stream(spark: SparkSession, landing: str, dest: str, checkpoint: str) -> str:
    """Keep the surveillance table current from responses landing in ``landing``.

    Per micro-batch: failed responses go to ``rejected_responses`` with their
    message, invalid records to ``quarantined_records``, and the batch's best
    record per region and week is appended to the table with its issue.
    Nothing stored is ever replaced, so a stop at any point loses nothing and a
    replay changes nothing; ``current_surveillance`` picks the latest issue.
    """
    table = f"{dest}/surveillance"

    def process(batch: DataFrame, _batch_id: int) -> None:
        _append_new(surv.failed_responses(batch), f"{dest}/rejected_responses", ["response_id"])
        recs = surv.records(batch)
        _append_new(surv.quarantined_records(recs), f"{dest}/quarantined_records", ["response_id", "epiweek", "region", "issue"])
        best = surv.latest_issue(surv.clean_records(surv.filter_epiweeks(recs)), keep_order=True)
        best.write.mode("append").parquet(table)

    run_available(landed_stream(spark, landing, "ili_responses"), process, checkpoint)
    return table


def current_surveillance(spark: SparkSession, table: str) -> DataFrame:
    """One row per region and week of what ``surveillance_stream`` stored at ``table``: the highest issue's."""
    order = {"k_issue": "issue", "k_requested": "requested_at", "k_response": "response_id"}
    return surv.latest_issue(spark.read.parquet(table).withColumnsRenamed(order))


def load_surveillance_stream(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """Run the streaming surveillance load over the responses of ``source_dir`` and return the table."""
    checkpoint_root(spark)
    work = dest or fresh_dir(spark, "surveillance_stream")
    table = surveillance_stream(spark, source_dir, work, f"{work}/_checkpoint")
    return current_surveillance(spark, table)
