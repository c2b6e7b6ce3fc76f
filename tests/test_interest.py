"""Pivot, coverage, refresh and upsert on hand-sized deliveries."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from panelcast.operators import interest as intr
from panelcast.operators.regions import region_pairs
from panelcast.plans.interest import refresh_interest_job

D = dt.datetime


def _fetches(spark, rows):
    """Fetch rows; the term is the fetch's own spelling, which a point may not repeat."""
    rows = [r if len(r) == 3 else (*r, "flu") for r in rows]
    return spark.createDataFrame(rows, "fetch_id bigint, run_id int, term string")


def _points(spark, rows):
    return spark.createDataFrame(
        rows, "fetch_id bigint, state string, term string, date timestamp_ntz, value int, is_partial boolean"
    )


def _pairs(spark, rows):
    return region_pairs(spark.createDataFrame(rows, "region_id bigint, states array<string>"))


def test_pivot_fills_missing_terms_with_null(spark):
    terms = ("flu", "fever", "cough")
    pts = _points(spark, [
        (1, "CT", " Flu", D(2024, 1, 7), 3, None),
        (2, "CT", "fever", D(2024, 1, 7), 5, None),
        (1, "CT", " Flu", D(2024, 1, 14), 4, None),
        (1, "CT", " Flu", D(2024, 1, 14), 4, None),  # an exact copy landed again
        (3, "ZZ", "flu", D(2024, 1, 7), 9, None),  # an area outside the map
    ])
    fetches = _fetches(spark, [(1, 0, " Flu"), (2, 0, "FEVER"), (3, 0, "flu")])
    pairs = _pairs(spark, [(1, ["CT", "CT"])])
    wide = intr.wide_by_run(pts, fetches, pairs, terms).orderBy("date").collect()
    assert [(r.date.day, r.flu, r.fever, r.cough, r.region) for r in wide] == [(7, 3.0, 5.0, None, 1), (14, 4.0, None, None, 1)]
    missing = intr.series_coverage(pairs, pts, fetches, terms).collect()
    assert [(r.run_id, r.state, r.term) for r in missing] == [(0, "CT", "cough")]


def _refresh_case(spark):
    """History before 01-14 plus a delivery, as in the weekly update."""
    hist = [("CT", D(2024, 1, 7), 10.0), ("CT", D(2024, 1, 14), 11.0), ("NJ", D(2024, 1, 7), 20.0)]
    new = [("CT", D(2024, 1, 14), 15.0), ("CT", D(2024, 1, 21), 16.0), ("NJ", D(2024, 1, 14), 21.0), ("NJ", D(2024, 1, 21), 22.0)]
    schema = "state string, date timestamp_ntz, flu double"
    region = F.when(F.col("state") == "CT", 1).otherwise(2).cast("bigint").alias("region")
    return (spark.createDataFrame(hist, schema).select("*", region), spark.createDataFrame(new, schema).select("*", region))


def _as_set(df):
    return {(r.state, r.date.day, r.flu) for r in df.collect()}


def test_global_and_per_key_marks(spark):
    hist, new = _refresh_case(spark)
    glob = hist.unionByName(intr.newer_than_mark(new, hist))
    assert _as_set(glob) == {("CT", 7, 10), ("CT", 14, 11), ("CT", 21, 16), ("NJ", 7, 20), ("NJ", 21, 22)}
    per = hist.unionByName(intr.newer_than_mark(new, hist, per_key=True))
    assert ("NJ", 14, 21) in _as_set(per) and len(_as_set(per)) == 6
    empty = hist.limit(0)
    assert _as_set(intr.newer_than_mark(new, empty)) == _as_set(new)


def test_closed_form_matches_sequential_runs(spark):
    hist, new = _refresh_case(spark)
    wide = hist.withColumn("run_id", F.lit(0)).unionByName(new.withColumn("run_id", F.lit(1)))
    assert _as_set(intr.apply_refreshes(wide)) == _as_set(hist.unionByName(intr.newer_than_mark(new, hist)))
    assert _as_set(intr.apply_refreshes(wide, per_key=True)) == _as_set(
        hist.unionByName(intr.newer_than_mark(new, hist, per_key=True))
    )


def test_refresh_job_appends_and_is_idempotent(spark, scratch):
    hist, new = _refresh_case(spark)
    first = refresh_interest_job(hist, scratch)
    assert first["rows_added"] == 3
    again = refresh_interest_job(new, scratch)
    assert again["rows_added"] == 2
    assert refresh_interest_job(new, scratch)["rows_added"] == 0
    stored = spark.read.parquet(f"{scratch}/interest")
    assert _as_set(stored) == {("CT", 7, 10), ("CT", 14, 11), ("CT", 21, 16), ("NJ", 7, 20), ("NJ", 21, 22)}
    by_state = spark.read.option("header", True).csv(f"{scratch}/by_state")
    assert by_state.where("state = 'NJ'").count() == 2  # the whole NJ series of the last delivery


def test_upsert_takes_highest_run_and_keeps_its_null(spark):
    pts = _points(spark, [
        (1, "CT", "flu", D(2024, 1, 7), 3, None),
        (2, "CT", "flu", D(2024, 1, 7), None, None),
        (1, "CT", "flu", D(2024, 1, 14), 4, None),
    ])
    fetches = _fetches(spark, [(1, 0), (2, 1)])
    got = {(r.date.day, r.flu) for r in intr.merge_deliveries(intr.delivered_terms(pts, fetches, ("flu",)), terms=("flu",)).collect()}
    assert got == {(7, None), (14, 4.0)}


def test_gaps_report_missing_rows_and_nulls(spark):
    t = spark.createDataFrame(
        [("CT", 1, D(2024, 1, 7), 1.0), ("CT", 1, D(2024, 1, 21), None)], "state string, region bigint, date timestamp_ntz, flu double"
    )
    got = {(r.date.day, r.cause) for r in intr.interest_gaps(t, ("flu",)).collect()}
    assert got == {(14, "no_row"), (21, "null_value")}


def test_merge_rules(spark):
    stored = spark.createDataFrame(
        [("CT", D(2024, 1, 7), 1.0, 2.0, 0, 3)], "state string, date timestamp_ntz, flu double, fever double, flu__run int, fever__run int"
    )
    pts = _points(spark, [
        (5, "CT", "flu", D(2024, 1, 7), None, None),  # a later run's null replaces the stored 1.0
        (5, "CT", "flu", D(2024, 1, 14), 7, None),  # a week new to the area is added
        (6, "CT", "fever", D(2024, 1, 7), 9, None),  # older than the stored value of run 3
    ])
    new = intr.delivered_terms(pts, _fetches(spark, [(5, 1, "flu"), (6, 1, "fever")]), ("flu", "fever"))
    merged = intr.merge_deliveries(stored, new, terms=("flu", "fever"))
    assert sorted((r.date.day, r.flu, r.fever) for r in merged.collect()) == [(7, None, 2.0), (14, 7.0, None)]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_upsert_ignores_the_order_in_which_runs_land(spark, sf0001, scratch, order):
    from compare import diff, duck
    from panelcast.plans.interest import UPSERT_INTEREST_SQL, upsert_interest
    from panelcast.sources import tables

    fetches, points = tables.trend_fetches(spark, sf0001), tables.trend_points(spark, sf0001)
    landed = []
    for run in order:
        landed.append(f"{scratch}/{run}")
        tables.load(spark, sf0001, "region_states").write.parquet(f"{landed[-1]}/region_states.parquet")
        chosen = fetches.where("run_id >= 2" if run == 2 else f"run_id = {run}")
        chosen.write.parquet(f"{landed[-1]}/trend_fetches.parquet")
        points.join(chosen.select("fetch_id"), "fetch_id").select(*points.columns).write.parquet(f"{landed[-1]}/trend_points.parquet")
        got = upsert_interest(spark, landed[-1], f"{scratch}/out")
    ref = duck(sf0001).execute(UPSERT_INTEREST_SQL)
    assert diff(got.select(*[d[0] for d in ref.description]).collect(), ref.fetchall()) is None


def test_term_variants_on_made_up_spellings(spark):
    vocab = spark.createDataFrame([("flu", "symptom", "en", dt.date(2020, 1, 1)), ("fièvre", "symptom", "fr", dt.date(2020, 1, 1))],
                                  "term string, category string, lang string, added_on date")
    fetches = spark.createDataFrame(
        [(1, "flu"), (2, " Flu"), (3, " Flu"), (4, "FIÈVRE\t"), (5, "fièvre"), (6, "sneeze")], "fetch_id bigint, term string"
    )
    got = sorted(tuple(r) for r in intr.term_variants(fetches, vocab).collect())
    assert got == [(" Flu", "flu", True, 2), ("FIÈVRE\t", "fièvre", True, 1), ("sneeze", "sneeze", False, 1)]


def test_fetch_outcomes_counts_late_fetches(spark):
    rows = [
        (1, 0, "CT", "ok", D(2025, 3, 3, 2)), (2, 0, "NJ", "ok", D(2025, 3, 11, 9)),  # the second ran after run 1 began
        (3, 0, "NJ", "error", D(2025, 3, 3, 5)), (4, 1, "CT", "ok", D(2025, 3, 10, 2)), (5, 1, "CT", "ok", D(2025, 3, 20, 1)),
    ]
    fetches = spark.createDataFrame(rows, "fetch_id bigint, run_id int, state string, status string, requested_at timestamp_ntz")
    got = sorted(tuple(r) for r in intr.fetch_outcomes(fetches).collect())
    assert got == [(0, "error", 1, 1, 0), (0, "ok", 2, 2, 1), (1, "ok", 2, 1, 0)]


def test_region_map_findings(spark):
    from panelcast.operators.regions import region_map_issues

    regions = spark.createDataFrame([(1, ["CT", "CT", "NJ"]), (2, []), (3, ["NJ"])], "region_id bigint, states array<string>")
    fetched = spark.createDataFrame([("CT",), ("ZZ",), ("ZZ",)], "state string")
    got = sorted((r.issue, r.region_id or 0, r.state or "") for r in region_map_issues(regions, fetched).collect())
    assert got == [
        ("empty_region", 2, ""), ("in_several_regions", 1, "NJ"), ("in_several_regions", 3, "NJ"),
        ("listed_twice", 1, "CT"), ("unmapped_area", 0, "ZZ"),
    ]


def test_weeks_stored_by_the_first_run_go_before_fetches_are_joined(spark):
    week = lambda k: dt.datetime(2024, 1, 7) + dt.timedelta(weeks=k)
    fetches = spark.createDataFrame([(10 * run + k, run) for run in (1, 2, 3) for k in range(10)], "fetch_id bigint, run_id int")
    rows = [(10 * run + k, week(w)) for run in (1, 2, 3) for k in range(10) for w in range(run, run + 20)]
    latest = spark.createDataFrame([(run, week(run + 19)) for run in (1, 2, 3)], "run_id int, run_latest timestamp_ntz")
    kept = intr.without_stored_weeks(spark.createDataFrame(rows, "fetch_id bigint, date timestamp_ntz"), fetches, latest)
    expected = [(f, d) for f, d in rows if f < 20 or d > week(20)]
    assert sorted(map(tuple, kept.collect())) == sorted(expected)
