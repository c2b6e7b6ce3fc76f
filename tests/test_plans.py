"""Physical plans keep the shape the operators are written for."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from panelcast.operators import features as feat
from panelcast.operators import interest as intr
from panelcast.plans import common, modelling
from panelcast.sources import tables


def _plan(df) -> str:
    """The physical plan as ``DataFrame.explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_lags_share_one_window_operator(spark, sf0001):
    plan = _plan(feat.lag_features(common.means(spark, sf0001)))
    assert plan.count("Window [lag(") == 1 and plan.count("AS flu_region_avg_lag4") == 1


def test_wide_interest_is_one_shuffle_of_the_points(spark, sf0001):
    plan = _plan(common.interest_by_run(spark, sf0001))
    big = [line for line in plan.splitlines() if "Exchange hashpartitioning(run_id" in line]
    assert len(big) == 1
    assert "PivotFirst" not in plan and "pivotfirst" not in plan


def test_refresh_marks_are_broadcast(spark, sf0001):
    plan = _plan(common.refreshed_interest(spark, sf0001))
    assert "SortMergeJoin [run_id" not in plan


def test_no_row_at_a_time_python(spark, sf0001):
    from panelcast.plans import modelling

    plan = _plan(modelling.backtest(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    from panelcast.sources import tables

    df = tables.trend_points(spark, sf0001).where(F.col("state") == "X").select("state", "value")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,X)]" in plan
    assert "ReadSchema: struct<state:string,value:int>" in plan


@pytest.fixture()
def large_tables(spark):
    """Plans as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_points_are_never_sorted(spark, sf0001, large_tables):
    points, fetches = tables.trend_points(spark, sf0001), tables.trend_fetches(spark, sf0001)
    for df in (intr.delivery_partials(points, fetches), intr.scan_points(points, fetches), intr.delivery_scale_drift(points, fetches)):
        assert "Sort" not in _plan(df)


def test_scale_drift_reads_the_points_once(spark, sf0001):
    plan = _plan(intr.delivery_scale_drift(tables.trend_points(spark, sf0001), tables.trend_fetches(spark, sf0001)))
    assert plan.count("trend_points.parquet") == 1


def test_materialized_tables_are_stored_as_compressed_columns(spark):
    df = common.materialize(spark.range(3).withColumn("value", F.lit(None).cast("double")))
    assert all(f.endswith(".parquet") for f in df.inputFiles()) and df.inputFiles()
    assert [r.id for r in df.orderBy("id").collect()] == [0, 1, 2]


@pytest.mark.parametrize("query", [modelling.forecast_illness, modelling.error_near_peak, modelling.attach_region_avgs])
def test_the_interest_table_is_computed_once(spark, sf0001, monkeypatch, query):
    plans = []
    refreshed = common.refreshed_interest
    monkeypatch.setattr(common, "refreshed_interest", lambda *args, **options: plans.append(1) or refreshed(*args, **options))
    result = query(spark, sf0001)
    assert len(plans) == 1 and "trend_points.parquet" not in _plan(result)
