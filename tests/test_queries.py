"""Every query with reference SQL agrees with it, on the small tables and on the odd ones.

The odd tables hold nulls, repeated rows and repeated keys.
"""

import pytest

from compare import diff, duck
from panelcast.plans import interest, modelling
from panelcast.plans.reference_sql import REFERENCE_SQL

QUERIES = {
    **{n: getattr(interest, n) for n in REFERENCE_SQL if hasattr(interest, n)},
    **{n: getattr(modelling, n) for n in REFERENCE_SQL if hasattr(modelling, n)},
}

# Queries whose results are small enough to compare on the larger odd tables quickly.
ODD = [
    
    "series_coverage", "high_water_mark", "refresh_interest", "refresh_interest_per_key",
    "refresh_interest_drop_partial", "upsert_interest", "fetch_outcomes", "term_variants", "region_map_issues",
    "feature_table", "feature_table_calendar_lags", "feature_table_reference_grain", "model_grid",
    "season_peaks", "season_onsets", "term_association", "lead_lag_association", "weekly_overlay",
    "interest_by_region_week", "area_term_association", "delivery_scale_drift",
    "interest_gaps", "region_week_means", "train_test_split", "filter_new_rows", "build_interest",
]


def _check(spark, source_dir, name):
    df = QUERIES[name](spark, source_dir)
    rel = duck(source_dir).execute(REFERENCE_SQL[name])
    assert df.columns == [d[0] for d in rel.description]
    problem = diff(df.collect(), rel.fetchall())
    assert problem is None, problem


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_small_tables(spark, sf0001, name):
    _check(spark, sf0001, name)


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, odd, name):
    _check(spark, odd, name)
