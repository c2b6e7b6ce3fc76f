"""Readers of the landed tables, each with a declared schema.

Declaring schemas keeps reads free of inference jobs and makes a changed
feed fail loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import table_path

SURVEILLANCE_RECORD = (
    "struct<release_date: string, region: string, issue: int, epiweek: int, lag: int, "
    "num_ili: bigint, num_patients: bigint, num_providers: bigint, wili: double, ili: double>"
)

RESPONSES_SCHEMA = (
    "response_id bigint, run_id int, requested_at timestamp_ntz, request_regions string, "
    "epiweek_from int, epiweek_to int, result int, message string, "
    f"epidata array<{SURVEILLANCE_RECORD}>"
)

ISSUE_RESPONSES_SCHEMA = (
    "response_id bigint, requested_at timestamp_ntz, request_regions string, issue_from int, issue_to int, "
    f"result int, message string, epidata array<{SURVEILLANCE_RECORD}>"
)

REGION_STATES_SCHEMA = "region_id bigint, states array<string>"

SEARCH_TERMS_SCHEMA = "term string, category string, lang string, added_on date"

TREND_FETCHES_SCHEMA = (
    "fetch_id bigint, run_id int, state string, term string, requested_at timestamp_ntz, "
    "timeframe string, window_start date, window_end date, status string, message string"
)

TREND_POINTS_SCHEMA = (
    "fetch_id bigint, state string, term string, date timestamp_ntz, value int, is_partial boolean"
)

SCHEMAS = {
    "ili_responses": RESPONSES_SCHEMA,
    "ili_issue_responses": ISSUE_RESPONSES_SCHEMA,
    "region_states": REGION_STATES_SCHEMA,
    "search_terms": SEARCH_TERMS_SCHEMA,
    "trend_fetches": TREND_FETCHES_SCHEMA,
    "trend_points": TREND_POINTS_SCHEMA,
}


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table at ``path`` in ``fmt`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of landed tables."""
    return read_table(spark, table_path(source_dir, name), name)


def responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "ili_responses")


def issue_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "ili_issue_responses")


def region_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "region_states")


def search_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "search_terms")


def trend_fetches(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "trend_fetches")


def trend_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "trend_points")
