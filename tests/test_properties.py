"""Results do not depend on row order or partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import diff
from panelcast.operators import features as feat
from panelcast.operators import interest as intr
from panelcast.operators import panel as pnl
from panelcast.operators.regions import region_pairs
from panelcast.plans import common
from panelcast.sources import tables


@settings(max_examples=3, deadline=None)
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 13))
def test_feature_table_ignores_order_and_partitioning(spark, sf0001, seed, parts):
    panel = pnl.combined_panel(
        common.surveillance(spark, sf0001),
        region_pairs(tables.region_states(spark, sf0001)),
        common.refreshed_interest(spark, sf0001),
    ).cache()
    base = feat.feature_table(pnl.region_week_means(panel)).collect()
    shuffled = panel.orderBy(F.rand(seed)).repartition(parts)
    again = feat.feature_table(pnl.region_week_means(shuffled)).collect()
    assert diff(base, again) is None
    panel.unpersist()


@settings(max_examples=3, deadline=None)
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 13))
def test_refresh_ignores_order_of_points(spark, sf0001, seed, parts):
    points = tables.trend_points(spark, sf0001)
    fetches = tables.trend_fetches(spark, sf0001)
    pairs = region_pairs(tables.region_states(spark, sf0001))
    base = intr.apply_refreshes(intr.wide_by_run(points, fetches, pairs)).collect()
    moved = points.orderBy(F.rand(seed)).repartition(parts)
    again = intr.apply_refreshes(intr.wide_by_run(moved, fetches, pairs)).collect()
    assert diff(base, again) is None


@settings(max_examples=6, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 3), st.sampled_from(["CT", "NJ", "NY"]), st.integers(0, 12), st.floats(0, 100)),
        min_size=1, max_size=40,
    )
)
def test_closed_form_refresh_equals_sequential_runs(spark, rows):
    import datetime as dt

    base = dt.datetime(2024, 1, 7)
    data = {(r, s, w): v for r, s, w, v in rows}  # one row per run, area and week
    wide = spark.createDataFrame(
        [(r, base + dt.timedelta(weeks=w), v, s, 1) for (r, s, w), v in data.items()],
        "run_id int, date timestamp_ntz, flu double, state string, region bigint",
    )
    for per_key in (False, True):
        table = None
        for run in sorted({r for r, _, _ in data}):
            delivery = intr.run_table(wide, run)
            table = delivery if table is None else table.unionByName(intr.newer_than_mark(delivery, table, per_key=per_key))
            table = table.cache()
        assert diff(intr.apply_refreshes(wide, per_key=per_key).collect(), table.collect()) is None
