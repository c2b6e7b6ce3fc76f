"""Stored-table jobs: versioned publish, rejects and quarantine, and a repeated weekly update."""

import pytest
from pyspark.sql import functions as F
from panelcast.sources import sinks, tables


def test_failed_publish_keeps_previous_version(spark, scratch):
    base = f"{scratch}/t"
    assert sinks.publish(spark.range(3), base) == 3
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        sinks.publish(broken, base)
    assert sinks.read_published(spark, base).count() == 3
    assert sinks.publish(spark.range(7), base) == 7
    assert sinks.read_published(spark, base).count() == 7


def test_missing_table_reads_as_none(spark, scratch):
    assert sinks.read_if_exists(spark, f"{scratch}/nothing") is None
    assert sinks.read_published(spark, f"{scratch}/nothing") is None
    spark.range(0).write.parquet(f"{scratch}/empty")
    assert sinks.read_if_exists(spark, f"{scratch}/empty") is None


def test_empty_build_writes_full_schema(spark, sf0001, scratch):
    from panelcast.operators import interest as intr
    from panelcast.plans import common
    from panelcast.plans.interest import build_interest_job

    empty = intr.run_table(common.interest_by_run(spark, sf0001), 99)
    out = build_interest_job(empty, scratch)
    stored = spark.read.parquet(out["interest"])
    assert stored.count() == 0 and stored.columns == empty.columns
    header = spark.read.text(f"{scratch}/all_states").first().value
    assert header.split(",") == empty.columns


def test_area_csvs_hold_each_area_latest_delivery(spark, sf0001, scratch):
    from panelcast.plans import common
    from panelcast.plans.interest import update_interest

    update_interest(spark, sf0001, scratch)
    wide = common.interest_by_run(spark, sf0001)
    last = wide.groupBy("state").agg(F.max("run_id").alias("r"))
    expected = wide.join(last, "state").where("run_id = r").groupBy("state").count()
    written = spark.read.option("header", True).csv(f"{scratch}/by_state").groupBy("state").count()
    assert sorted(expected.collect()) == sorted(written.collect())


def test_update_applies_only_pending_runs(spark, sf0001, scratch):
    from panelcast.plans.interest import applied_runs, update_interest

    first = update_interest(spark, sf0001, scratch)
    assert sorted(applied_runs(spark, scratch)) == [0, 1, 2, 3]
    again = update_interest(spark, sf0001, scratch)
    assert again["rows_added"] == 0 and again["rows"] == first["rows"]


def same_interest(spark, one, other):
    from panelcast.plans.interest import stored_interest

    rows = [sorted(map(repr, stored_interest(spark, dest).collect())) for dest in (one, other)]
    return len(rows[0]) > 0 and rows[0] == rows[1]


@pytest.mark.parametrize("run", [0, 2])
def test_a_lost_fetch_holds_nothing_up_and_may_land_later(spark, sf0001, scratch, run):
    from panelcast.plans.interest import refresh_interest, update_interest

    fetches, points = tables.trend_fetches(spark, sf0001), tables.trend_points(spark, sf0001)
    lost = fetches.where(f"run_id = {run} AND status = 'ok' AND term = 'flu'").join(points, "fetch_id", "left_semi").select("fetch_id").orderBy("fetch_id").limit(1)
    for name in ("trend_fetches", "region_states"):
        tables.load(spark, sf0001, name).write.parquet(f"{scratch}/in/{name}.parquet")
    points.join(lost, "fetch_id", "left_anti").write.parquet(f"{scratch}/in/trend_points.parquet")
    update_interest(spark, f"{scratch}/in", f"{scratch}/out")
    assert refresh_interest(spark, f"{scratch}/in", f"{scratch}/again").count() > 0
    assert same_interest(spark, f"{scratch}/out", f"{scratch}/again")
    points.join(lost, "fetch_id").write.mode("append").parquet(f"{scratch}/in/trend_points.parquet")
    update_interest(spark, f"{scratch}/in", f"{scratch}/out")
    update_interest(spark, sf0001, f"{scratch}/whole")
    assert same_interest(spark, f"{scratch}/out", f"{scratch}/whole")
    assert update_interest(spark, f"{scratch}/in", f"{scratch}/out")["rows_added"] == 0


def test_a_failed_export_is_made_up_for(spark, sf0001, scratch, monkeypatch):
    from panelcast.plans import interest

    def fail(*_):
        raise OSError("made-up failure for the test")

    write = interest.sinks.write_sorted_csv
    for update in (lambda d: interest.update_interest(spark, sf0001, d), lambda d: interest.refresh_interest_csv(spark, sf0001, d)):
        dest = f"{scratch}/{id(update)}"
        monkeypatch.setattr(interest.sinks, "write_sorted_csv", fail)
        with pytest.raises(OSError):
            update(dest)
        monkeypatch.setattr(interest.sinks, "write_sorted_csv", write)
        update(dest)
        written = spark.read.option("header", True).csv(f"{dest}/all_states")
        assert written.count() == interest.stored_interest(spark, dest).count() > 0


def test_points_that_land_after_their_fetches_are_not_lost(spark, sf0001, scratch):
    from panelcast.plans.interest import applied_runs, update_interest

    late = tables.trend_fetches(spark, sf0001).where("run_id = 2").select("fetch_id")
    points = tables.trend_points(spark, sf0001)
    for name in ("trend_fetches", "region_states"):
        tables.load(spark, sf0001, name).write.parquet(f"{scratch}/in/{name}.parquet")
    points.join(late, "fetch_id", "left_anti").write.parquet(f"{scratch}/in/trend_points.parquet")
    update_interest(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted(applied_runs(spark, f"{scratch}/out")) == [0, 1, 3]
    points.join(late, "fetch_id").write.mode("append").parquet(f"{scratch}/in/trend_points.parquet")
    got = update_interest(spark, f"{scratch}/in", f"{scratch}/out")
    assert got["rows"] == update_interest(spark, sf0001, f"{scratch}/whole")["rows"]
    assert same_interest(spark, f"{scratch}/out", f"{scratch}/whole")
    written = spark.read.option("header", True).csv(f"{scratch}/out/all_states")
    assert written.count() == got["rows"]


def test_building_twice_keeps_one_row_per_area_and_week(spark, sf0001, scratch):
    from panelcast.plans.interest import build_interest

    first = build_interest(spark, sf0001, scratch).count()
    again = build_interest(spark, sf0001, scratch)
    assert again.count() == first == again.select("state", "date").distinct().count()


def test_csv_follows_every_refresh_in_order(spark, sf0001, scratch):
    from panelcast.plans.interest import refresh_interest, refresh_interest_csv

    rows = refresh_interest_csv(spark, sf0001, f"{scratch}/csv").orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.date, r.region, r.state) for r in rows]
    assert keys == sorted(keys)
    table = refresh_interest(spark, sf0001, f"{scratch}/table")
    assert sorted(repr(tuple(r)) for r in table.collect()) == sorted(repr(tuple(r)[1:]) for r in rows)


def test_combined_view_outlives_its_session_and_shows_new_rows(spark, sf0001):
    from panelcast.plans.modelling import combined_panel, combined_view

    database = "panel_view_test"
    try:
        view = combined_view(spark, sf0001, database)
        expected = combined_panel(spark, sf0001, "panel_of_test")
        assert view.columns == expected.columns
        assert sorted(map(repr, view.collect())) == sorted(map(repr, expected.collect()))
        before = view.count()
        spark.table(f"{database}.interest").limit(50).write.mode("append").saveAsTable(f"{database}.interest")
        assert spark.newSession().table(f"{database}.combined_panel").count() > before
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
