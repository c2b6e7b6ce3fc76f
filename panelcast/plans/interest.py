"""Queries and jobs over the search-interest feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelcast.constants import TERMS, term_column
from panelcast.operators import interest as intr
from panelcast.operators.regions import region_map_issues as map_issues
from panelcast.plans import common
from panelcast.session import fresh_dir
from panelcast.sources import sinks, tables, versions

WIDE_ORDER = ["date", "region", "state"]

_WIDE_SCHEMA = (
    "date timestamp_ntz, " + ", ".join(f"{term_column(t)} double" for t in TERMS) + ", state string, region bigint"
)


def scan_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean long points: normalised terms, their run, one row per (fetch_id, date)."""
    return intr.scan_points(tables.trend_points(spark, source_dir), tables.trend_fetches(spark, source_dir))


def filter_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points of the default terms within the trailing five years."""
    return intr.filter_interest(tables.trend_points(spark, source_dir))


def unnest_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per region and area of the region map."""
    return common.pairs(spark, source_dir)


def tag_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed points of mapped areas with their region."""
    return intr.tag_region(tables.trend_points(spark, source_dir), common.pairs(spark, source_dir))


def series_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected area and term series missing from each fetch run."""
    return intr.series_coverage(
        common.pairs(spark, source_dir), tables.trend_points(spark, source_dir), tables.trend_fetches(spark, source_dir)
    )


def high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest date and row count of the table built from the first run."""
    return intr.high_water_mark(intr.run_table(common.interest_by_run(spark, source_dir), 0))


def filter_new_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the first refresh newer than the built table's mark."""
    wide = common.interest_by_run(spark, source_dir)
    return intr.newer_than_mark(intr.run_table(wide, 1), intr.run_table(wide, 0))


def upsert_interest(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """All deliveries merged into the stored table in run order: each area, term and week keeps its latest value."""
    dest = dest or fresh_dir(spark, "upsert")
    out = upsert_interest_job(spark, source_dir, dest)
    return sinks.read_published(spark, out["interest"]).select("date", *intr.term_columns(), "state", "region")


def upsert_interest_job(spark: SparkSession, source_dir: str, dest: str) -> dict:
    """Merge the deliveries into the stored wide table at ``dest/interest`` by area and week.

    The table keeps the run of every value (``{term}__run``), and the higher run
    wins, so deliveries may land and be merged in any order. One aggregation
    folds the stored rows and all deliveries. The merge reads the current
    version and publishes a new one: the table being read is never overwritten,
    and a failed merge leaves the previous version current. Regions come from
    the current region map.
    """
    path = f"{dest}/interest"
    parts = [intr.delivered_terms(tables.trend_points(spark, source_dir), tables.trend_fetches(spark, source_dir))]
    stored = sinks.read_published(spark, path)
    if stored is not None:
        parts.append(stored.drop("region"))
    regions = common.pairs(spark, source_dir).groupBy("state").agg(F.max("region").alias("region"))
    return {"interest": path, "rows": sinks.publish(intr.merge_deliveries(*parts).join(regions, "state"), path)}


def refresh_interest_per_key(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """Weekly updates applied to the stored table, each area keeping its own high-water mark."""
    dest = dest or fresh_dir(spark, "interest_per_key")
    update_interest(spark, source_dir, dest, per_key=True)
    return stored_interest(spark, dest)


def refresh_interest_drop_partial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly updates that ignore still-open partial weeks."""
    return common.refreshed_interest(spark, source_dir, drop_partial=True)


def distinct_areas_per_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of areas with any interest value, per week."""
    return intr.distinct_areas_per_week(tables.trend_points(spark, source_dir))


def fetch_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and status: fetches, areas, and late fetches."""
    return intr.fetch_outcomes(tables.trend_fetches(spark, source_dir))


def term_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetched term spellings that differ from the vocabulary."""
    return intr.term_variants(tables.trend_fetches(spark, source_dir), tables.search_terms(spark, source_dir))


def region_map_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Problems in the region map."""
    return map_issues(tables.region_states(spark, source_dir), tables.trend_fetches(spark, source_dir))


def delivery_scale_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, area and term: the rescaling between consecutive deliveries of the same weeks."""
    return intr.delivery_scale_drift(tables.trend_points(spark, source_dir), tables.trend_fetches(spark, source_dir))


def interest_rescaled(spark: SparkSession, source_dir: str) -> DataFrame:
    """The updated interest table with every appended week on the scale of the first build."""
    wide = common.materialize(common.interest_by_run(spark, source_dir))
    stored = intr.apply_refreshes(wide.withColumn("source_run", F.col("run_id"))).withColumnRenamed("source_run", "run_id")
    return intr.rescale(stored, intr.scale_factors(wide)).drop("run_id")


def interest_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area, term and week cells missing from the updated interest table."""
    return intr.interest_gaps(common.materialize(common.refreshed_interest(spark, source_dir)))


def export_interest_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The updated interest table as JSON objects with the terms under their spaced names; nothing is stored."""
    table = common.refreshed_interest(spark, source_dir)
    fields = [F.col("date"), F.col("state"), F.col("region")] + [F.col(term_column(t)).alias(t) for t in TERMS]
    return table.select("state", "date", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json"))


# ---------------------------------------------------------------- stored-table jobs


_EXPORTS = "table string, run_ids array<int>, rows bigint"


def interest_path(spark: SparkSession, dest: str) -> str:
    """The folder of the stored interest history: ``dest/interest``, or the last rebuilt table where there is one."""
    return sinks.current_version(spark, f"{dest}/rebuilt") or f"{dest}/interest"


def _exports(spark: SparkSession, dest: str) -> list[Row]:
    """What was exported of the current history: the runs covered and the table's rows at that time."""
    log = sinks.read_if_exists(spark, f"{dest}/_exports", _EXPORTS)
    return [] if log is None else log.where(F.col("table") == interest_path(spark, dest)).collect()


def _export_history(spark: SparkSession, dest: str, runs: Sequence[int] = (), anyway: bool = False) -> None:
    """Replace the all-area CSV by the history, unless it holds all of its rows already.

    An export is logged once it is complete, apart from the rows' own append. So
    the next call makes up for one that failed.
    """
    path = interest_path(spark, dest)
    stored = spark.read.schema(_WIDE_SCHEMA).parquet(path)
    rows = stored.count()
    if anyway or all(done.rows != rows for done in _exports(spark, dest)):
        sinks.write_sorted_csv(stored, f"{dest}/all_states", WIDE_ORDER)
        entry = spark.createDataFrame([(path, list(runs), rows)], _EXPORTS)
        entry.coalesce(1).write.mode("append").parquet(f"{dest}/_exports")


def build_interest_job(delivery: DataFrame, dest: str) -> dict:
    """Full build: store the wide table as the interest history and write its CSV exports.

    Writes ``dest/interest`` (Parquet history), ``dest/by_state`` (one CSV
    folder per area with a header) and ``dest/all_states`` (one CSV table
    sorted by date, region and state). An empty delivery writes empty outputs
    with the full schema. Weeks of an area that are stored already are left
    alone, so a build may be run again, also after a failed export.
    """
    spark = delivery.sparkSession
    history = interest_path(spark, dest)
    before = sinks.read_if_exists(spark, history)
    new = delivery if before is None else delivery.join(before.select("state", "date"), ["state", "date"], "left_anti").select(*delivery.columns)
    rows = sinks.append(new, history)
    sinks.write_csv_by_key(spark.read.parquet(history), f"{dest}/by_state")
    _export_history(spark, dest, anyway=True)
    return {"interest": history, "rows_added": rows}


def refresh_interest_job(
    delivery: DataFrame, dest: str, per_key: bool = False, export: bool = True
) -> dict:
    """Weekly update: append the delivery's rows newer than the stored table's mark.

    Only a missing or empty history means there is none, and then the whole
    delivery is the first build. The history is only ever appended to, never
    replaced while it is read. The per-area CSVs are rewritten with the
    delivery's whole series, as the fetch returns it, and the all-area CSV from
    the history where it grew since the last complete export. A caller that
    applies several deliveries may export once itself.
    """
    spark = delivery.sparkSession
    history_path = interest_path(spark, dest)
    history = sinks.read_if_exists(spark, history_path)
    if history is None:
        return build_interest_job(delivery, dest)
    new_rows = intr.newer_than_mark(delivery, history, per_key=per_key)
    added = sinks.append(new_rows, history_path)
    if export:
        sinks.write_csv_by_key(delivery, f"{dest}/by_state")
        _export_history(spark, dest)
    return {"interest": history_path, "rows_added": added}


def run_ids(fetches: DataFrame) -> list[int]:
    """The weekly run numbers present, in order (one per week; a short list)."""
    return [r["run_id"] for r in fetches.select("run_id").distinct().orderBy("run_id").collect()]


def stored_interest(spark: SparkSession, dest: str) -> DataFrame:
    """The stored wide interest table under ``dest``; empty with the full schema when nothing was stored."""
    path = interest_path(spark, dest)
    if sinks.read_if_exists(spark, path) is None:
        return spark.createDataFrame([], _WIDE_SCHEMA)
    return spark.read.schema(_WIDE_SCHEMA).parquet(path)


def applied_runs(spark: SparkSession, dest: str) -> list[int]:
    """Runs already applied to the stored table at ``dest``, from its small run log."""
    log = sinks.read_if_exists(spark, f"{dest}/_applied_runs")
    return [] if log is None else [r.run_id for r in log.select("run_id").distinct().collect()]


def _awaited(spark: SparkSession, source_dir: str, dest: str, done: Sequence[int]) -> DataFrame:
    """``(run_id, fetch_id, landed)`` of successful fetches that the stored table lacks.

    These are the fetches of runs not applied yet, and those of applied runs that had no points then.
    """
    fetches = tables.trend_fetches(spark, source_dir).where("status = 'ok'").select("run_id", "fetch_id")
    awaited = fetches.where(~F.col("run_id").isin(list(done)))
    missing = sinks.read_published(spark, f"{dest}/_missing_fetches")
    if missing is not None:
        awaited = awaited.unionByName(missing).distinct()
    landed = tables.trend_points(spark, source_dir).select("fetch_id").distinct().join(awaited, "fetch_id", "left_semi")
    return common.materialize(awaited.join(landed.withColumn("landed", F.lit(True)), "fetch_id", "left"))


def update_interest(spark: SparkSession, source_dir: str, dest: str, per_key: bool = False) -> dict:
    """Apply the deliveries of runs not applied yet, in run order, to the stored table at ``dest``.

    A run is applied with the points that have landed, so a lost fetch holds
    nothing up. Fetches without points are noted. When some of them land after
    all, or a whole run lands after a later one, the table is rebuilt from all
    deliveries and published as a new version, so that it is what it would have been
    had they landed in time; the version before stays readable.

    A log beside the table records applied runs, so a weekly update aggregates
    only new deliveries. Re-applying a delivery adds nothing, so a run whose
    log entry was lost is simply applied again. The per-area CSVs are written
    once, from each area's latest delivery among the runs not exported yet, and
    the all-area CSV from the history. A failed export is made up for by the next call.
    """
    done = applied_runs(spark, dest)
    awaited = _awaited(spark, source_dir, dest, done)
    landed = [r.run_id for r in awaited.where("landed").select("run_id").distinct().orderBy("run_id").collect()]
    pending = [run for run in landed if run not in done]
    late = bool(done) and any(run <= max(done) for run in landed)
    before = stored_interest(spark, dest).count()
    if late:
        sinks.publish(common.refreshed_interest(spark, source_dir, per_key=per_key), f"{dest}/rebuilt")
    if landed or not done:
        sinks.publish(awaited.where("landed IS NULL").select("run_id", "fetch_id"), f"{dest}/_missing_fetches")
    exported = {run for entry in _exports(spark, dest) for run in entry.run_ids}
    unexported = [run for run in {*done, *pending} if run not in exported]
    if unexported:
        wide = common.materialize(common.interest_by_run(spark, source_dir).where(F.col("run_id").isin(unexported)))
        for run in pending:
            rows = 0 if late else _append_run(intr.run_table(wide, run), dest, per_key)
            entry = spark.range(1).select(F.lit(run).alias("run_id"), F.lit(rows).cast("bigint").alias("rows_added"),
                                          F.current_timestamp().alias("applied_at"))
            entry.coalesce(1).write.mode("append").parquet(f"{dest}/_applied_runs")
        latest = wide.groupBy("state").agg(F.max("run_id").alias("_last"))
        newest = wide.join(latest, "state").where(F.col("run_id") == F.col("_last")).select(
            *[c for c in wide.columns if c != "run_id"]
        )
        sinks.write_csv_by_key(newest, f"{dest}/by_state")
        _export_history(spark, dest, unexported, anyway=True)
    rows = stored_interest(spark, dest).count()
    return {"interest": interest_path(spark, dest), "rows_added": rows - before, "rows": rows}


def _append_run(delivery: DataFrame, dest: str, per_key: bool) -> int:
    history = interest_path(delivery.sparkSession, dest)
    if sinks.read_if_exists(delivery.sparkSession, history) is None:
        return sinks.append(delivery, history)
    return refresh_interest_job(delivery, dest, per_key=per_key, export=False)["rows_added"]


def build_interest(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """The wide table of the full-build run, stored as the interest history with its CSV exports."""
    dest = dest or fresh_dir(spark, "interest")
    wide = common.interest_by_run(spark, source_dir)
    out = build_interest_job(intr.run_table(wide, 0), dest)
    return spark.read.parquet(out["interest"])


def refresh_interest(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """The stored interest table after the full build and each weekly refresh, applied as jobs."""
    dest = dest or fresh_dir(spark, "interest")
    update_interest(spark, source_dir, dest)
    return stored_interest(spark, dest)


def refresh_interest_csv(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """The all-area CSV as it stands after the full build and every weekly refresh, with line numbers."""
    dest = dest or fresh_dir(spark, "interest_csv")
    wide = common.materialize(common.interest_by_run(spark, source_dir))
    for run in run_ids(tables.trend_fetches(spark, source_dir)):
        refresh_interest_job(intr.run_table(wide, run), dest)
    return sinks.read_numbered_csv(spark, f"{dest}/all_states", _WIDE_SCHEMA)


def interest_versions(spark: SparkSession, source_dir: str, dest: str | None = None, keep: int = 2) -> DataFrame:
    """The latest ``keep`` versions of the interest table after the full build and every weekly refresh."""
    base = f"{dest or fresh_dir(spark, 'interest_versions')}/interest"
    wide = common.materialize(common.interest_by_run(spark, source_dir))
    for run in run_ids(tables.trend_fetches(spark, source_dir)):
        stored, delivery = versions.read_version(spark, base), intr.run_table(wide, run)
        versions.add_version(delivery if stored is None else intr.newer_than_mark(delivery, stored), base, run, keep)
    return versions.list_versions(spark, base).drop("parts")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# White space stripped from both ends of a term: space, tab, newline, CR, FF, VT.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_NORM = f"lower(trim(p.term, {_WS}))"
_KEY = f"replace({_NORM}, ' ', '_')"

_KEYS = ["flu", "fever", "cough", "flu_symptoms", "sore_throat", "food_delivery", "grocery_delivery", "takeout"]
_KEY_LIST = ", ".join(f"'{k}'" for k in _KEYS)
_TERM_COLS = ", ".join(_KEYS)


def _pivot(value: str) -> str:
    return ",\n    ".join(f"CAST(max({value}) FILTER (WHERE term = '{k}') AS DOUBLE) AS {k}" for k in _KEYS)


PAIRS_SQL = """
pairs AS (
  SELECT DISTINCT region, state FROM (SELECT region_id AS region, unnest(states) AS state FROM region_states)
)"""

# W: each run's delivery as wide rows (run_id, state, date, eight terms, region).
WIDE_BY_RUN_SQL = PAIRS_SQL + f""",
pts AS (
  SELECT f.run_id, p.state, p.date, p.value, p.is_partial, {_KEY} AS term
  FROM trend_points p JOIN trend_fetches f ON p.fetch_id = f.fetch_id
),
wide AS (
  SELECT run_id, state, date,
    {_pivot("value")}
  FROM pts WHERE term IN ({_KEY_LIST}) GROUP BY run_id, state, date
),
w AS (SELECT w0.*, pairs.region FROM wide w0 JOIN pairs ON w0.state = pairs.state)"""

# The same after dropping still-open partial weeks.
WIDE_BY_RUN_COMPLETE_SQL = WIDE_BY_RUN_SQL.replace(
    "FROM pts WHERE term IN", "FROM pts WHERE coalesce(is_partial, false) = false AND term IN"
)


def refresh_ctes(wide_sql: str, per_key: bool = False) -> str:
    """CTEs t0..t3: the stored table after runs 0..3 applied one after the other."""
    cols = f"date, {_TERM_COLS}, state, region"
    parts = [wide_sql + f",\nt0 AS (SELECT {cols} FROM w WHERE run_id = 0)"]
    for r in (1, 2, 3):
        if per_key:
            parts.append(
                f"t{r} AS (SELECT {cols} FROM t{r-1} UNION ALL SELECT w.date, "
                + ", ".join(f"w.{k}" for k in _KEYS)
                + f", w.state, w.region FROM w LEFT JOIN (SELECT state, max(date) AS mark FROM t{r-1} GROUP BY state) m"
                f" ON w.state = m.state WHERE w.run_id = {r} AND (m.mark IS NULL OR w.date > m.mark))"
            )
        else:
            parts.append(
                f"t{r} AS (SELECT {cols} FROM t{r-1} UNION ALL SELECT {cols} FROM w WHERE run_id = {r}"
                f" AND ((SELECT max(date) FROM t{r-1}) IS NULL OR date > (SELECT max(date) FROM t{r-1})))"
            )
    return ",\n".join(parts)


def _refresh_runs(wide_sql: str, per_key: bool) -> str:
    return "WITH" + refresh_ctes(wide_sql, per_key) + "\nSELECT * FROM t3"


SCAN_INTEREST_SQL = f"""
SELECT DISTINCT p.fetch_id, f.run_id, p.state, {_KEY} AS term, p.date, p.value, p.is_partial
FROM trend_points p JOIN trend_fetches f ON p.fetch_id = f.fetch_id"""

FILTER_INTEREST_SQL = f"""
SELECT p.fetch_id, p.state, {_NORM} AS term, p.date, p.value FROM trend_points p
WHERE {_NORM} IN ('flu', 'fever', 'cough', 'flu symptoms', 'sore throat', 'food delivery', 'grocery delivery', 'takeout')
  AND p.date BETWEEN TIMESTAMP '2025-03-23' - INTERVAL 60 MONTH AND TIMESTAMP '2025-03-23'"""

UNNEST_REGIONS_SQL = "WITH" + PAIRS_SQL + "\nSELECT region, state FROM pairs"

TAG_REGION_SQL = "WITH" + PAIRS_SQL + """
SELECT p.fetch_id, p.state, p.term, p.date, p.value, pairs.region FROM trend_points p JOIN pairs ON p.state = pairs.state"""

SERIES_COVERAGE_SQL = "WITH" + PAIRS_SQL + f""",
terms AS (SELECT unnest(['flu', 'fever', 'cough', 'flu symptoms', 'sore throat', 'food delivery', 'grocery delivery', 'takeout']) AS term),
runs AS (SELECT DISTINCT run_id FROM trend_fetches),
delivered AS (
  SELECT DISTINCT f.run_id, p.state, {_NORM} AS term FROM trend_points p JOIN trend_fetches f ON p.fetch_id = f.fetch_id
)
SELECT runs.run_id, pairs.region, pairs.state, terms.term FROM runs, pairs, terms
WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.run_id = runs.run_id AND d.state = pairs.state AND d.term = terms.term)"""

BUILD_INTEREST_SQL = "WITH" + WIDE_BY_RUN_SQL + f"\nSELECT date, {_TERM_COLS}, state, region FROM w WHERE run_id = 0"

HIGH_WATER_MARK_SQL = "WITH" + WIDE_BY_RUN_SQL + "\nSELECT max(date) AS mark, count(*) AS n_rows FROM w WHERE run_id = 0"

FILTER_NEW_ROWS_SQL = "WITH" + WIDE_BY_RUN_SQL + f"""
SELECT date, {_TERM_COLS}, state, region FROM w WHERE run_id = 1
  AND ((SELECT max(date) FROM w WHERE run_id = 0) IS NULL OR date > (SELECT max(date) FROM w WHERE run_id = 0))"""

REFRESH_INTEREST_SQL = _refresh_runs(WIDE_BY_RUN_SQL, per_key=False)
REFRESH_INTEREST_PER_KEY_SQL = _refresh_runs(WIDE_BY_RUN_SQL, per_key=True)
REFRESH_INTEREST_DROP_PARTIAL_SQL = _refresh_runs(WIDE_BY_RUN_COMPLETE_SQL, per_key=False)

UPSERT_INTEREST_SQL = "WITH" + PAIRS_SQL + f""",
pts AS (
  SELECT f.run_id, p.state, p.date, p.value, {_KEY} AS term
  FROM trend_points p JOIN trend_fetches f ON p.fetch_id = f.fetch_id
),
top AS (
  SELECT state, date, term, max(run_id) AS run_id FROM pts WHERE term IN ({_KEY_LIST}) GROUP BY state, date, term
),
latest AS (
  SELECT t.state, t.date, t.term, max(p.value) AS value
  FROM top t JOIN pts p ON p.state = t.state AND p.date = t.date AND p.term = t.term AND p.run_id = t.run_id
  GROUP BY t.state, t.date, t.term
),
wide AS (SELECT state, date, {_pivot("value")} FROM latest GROUP BY state, date)
SELECT wide.date, {", ".join("wide." + k for k in _KEYS)}, wide.state, pairs.region FROM wide JOIN pairs ON wide.state = pairs.state"""

INTEREST_GAPS_SQL = REFRESH_INTEREST_SQL.replace("\nSELECT * FROM t3", f""",
span AS (SELECT min(date) AS lo, max(date) AS hi FROM t3),
areas AS (SELECT DISTINCT state, region FROM t3),
grid AS (SELECT a.state, a.region, g.date FROM areas a, span, unnest(generate_series(span.lo, span.hi, INTERVAL 7 DAY)) AS g(date)),
cells AS (
  SELECT g.state, g.region, g.date, t.state IS NOT NULL AS present,
         unnest([{", ".join(f"'{k}'" for k in _KEYS)}]) AS term,
         unnest([{", ".join("t." + k for k in _KEYS)}]) AS value
  FROM grid g LEFT JOIN t3 t ON t.state = g.state AND t.region = g.region AND t.date = g.date
)
SELECT state, region, term, date, CASE WHEN present THEN 'null_value' ELSE 'no_row' END AS cause
FROM cells WHERE NOT present OR value IS NULL""")

FETCH_OUTCOMES_SQL = """
WITH starts AS (SELECT run_id - 1 AS run_id, min(requested_at) AS next_start FROM trend_fetches GROUP BY run_id)
SELECT f.run_id, f.status, count(*) AS n_fetches, count(DISTINCT f.state) AS n_states,
       CAST(sum(CASE WHEN f.requested_at > s.next_start THEN 1 ELSE 0 END) AS BIGINT) AS n_late
FROM trend_fetches f LEFT JOIN starts s ON f.run_id = s.run_id GROUP BY f.run_id, f.status"""

TERM_VARIANTS_SQL = f"""
WITH raw AS (SELECT term AS raw_term, count(*) AS n_fetches FROM trend_fetches GROUP BY term),
n AS (SELECT raw_term, lower(trim(raw_term, {_WS})) AS normalized, n_fetches FROM raw)
SELECT raw_term, normalized, normalized IN (SELECT term FROM search_terms) AS in_vocabulary, n_fetches FROM n
WHERE raw_term <> normalized OR normalized NOT IN (SELECT term FROM search_terms)"""

REGION_MAP_ISSUES_SQL = """
WITH listed AS (SELECT region_id, unnest(states) AS state FROM region_states),
pairs AS (SELECT DISTINCT region_id, state FROM listed)
SELECT 'listed_twice' AS issue, region_id, state FROM listed GROUP BY region_id, state HAVING count(*) > 1
UNION ALL SELECT 'empty_region', region_id, CAST(NULL AS VARCHAR) FROM region_states WHERE len(states) = 0
UNION ALL SELECT 'in_several_regions', region_id, state FROM pairs
  WHERE state IN (SELECT state FROM pairs GROUP BY state HAVING count(*) >= 2)
UNION ALL SELECT DISTINCT 'unmapped_area', CAST(NULL AS BIGINT), state FROM trend_fetches
  WHERE state NOT IN (SELECT state FROM pairs)"""


DELIVERY_SCALE_DRIFT_SQL = f"""
WITH pts AS (
  SELECT f.run_id, p.state, {_KEY} AS term, p.date, p.value
  FROM trend_points p JOIN trend_fetches f ON p.fetch_id = f.fetch_id
),
long AS (
  SELECT run_id, state, term, date, CAST(max(value) AS DOUBLE) AS value
  FROM pts WHERE term IN ({_KEY_LIST}) GROUP BY run_id, state, term, date
)
SELECT c.run_id, c.state, c.term, count(*) AS n_shared,
       CASE WHEN sum(p.value * p.value) > 0 THEN sum(c.value * p.value) / sum(p.value * p.value) END AS scale,
       avg(abs(c.value - p.value)) AS mean_abs_change
FROM long c JOIN long p ON p.run_id + 1 = c.run_id AND p.state = c.state AND p.term = c.term AND p.date = c.date
WHERE c.value IS NOT NULL AND p.value IS NOT NULL
GROUP BY c.run_id, c.state, c.term"""
