"""Reference SQL (DuckDB dialect) by query name.

Each statement states what a query returns over the landed tables registered
as views under their own names; the tests compare the Spark query with it.
Queries whose result SQL cannot state (the fitted models and everything
downstream of them, approximate answers, stored-table side effects) have no
entry and are tested against NumPy or round trips instead.
"""

from panelcast.plans import interest as i
from panelcast.plans import modelling as m

REFERENCE_SQL: dict[str, str] = {
    "scan_interest": i.SCAN_INTEREST_SQL,
    "filter_interest": i.FILTER_INTEREST_SQL,
    "unnest_regions": i.UNNEST_REGIONS_SQL,
    "tag_region": i.TAG_REGION_SQL,
    "series_coverage": i.SERIES_COVERAGE_SQL,
    "build_interest": i.BUILD_INTEREST_SQL,
    "high_water_mark": i.HIGH_WATER_MARK_SQL,
    "filter_new_rows": i.FILTER_NEW_ROWS_SQL,
    "refresh_interest": i.REFRESH_INTEREST_SQL,
    "refresh_interest_per_key": i.REFRESH_INTEREST_PER_KEY_SQL,
    "refresh_interest_drop_partial": i.REFRESH_INTEREST_DROP_PARTIAL_SQL,
    "upsert_interest": i.UPSERT_INTEREST_SQL,
    "interest_gaps": i.INTEREST_GAPS_SQL,
    "delivery_scale_drift": i.DELIVERY_SCALE_DRIFT_SQL,
    "fetch_outcomes": i.FETCH_OUTCOMES_SQL,
    "term_variants": i.TERM_VARIANTS_SQL,
    "region_map_issues": i.REGION_MAP_ISSUES_SQL,
    "combined_panel": m.COMBINED_PANEL_SQL,
    "combined_view": m.COMBINED_PANEL_SQL,
    "state_week_panel": m.STATE_WEEK_PANEL_SQL,
    "region_week_means": m.REGION_WEEK_MEANS_SQL,
    "interest_by_region_week": m.INTEREST_BY_REGION_WEEK_SQL,
    "attach_region_avgs": m.ATTACH_REGION_AVGS_SQL,
    "lag_features": m.LAG_FEATURES_SQL,
    "feature_table": m.FEATURE_TABLE_SQL,
    "feature_table_calendar_lags": m.FEATURE_TABLE_CALENDAR_LAGS_SQL,
    "feature_table_reference_grain": m.FEATURE_TABLE_REFERENCE_GRAIN_SQL,
    "season_cutoffs": m.SEASON_CUTOFFS_SQL,
    "model_grid": m.MODEL_GRID_SQL,
    "train_test_split": m.TRAIN_TEST_SPLIT_SQL,
    "weekly_overlay": m.WEEKLY_OVERLAY_SQL,
    "season_peaks": m.SEASON_PEAKS_SQL,
    "season_onsets": m.SEASON_ONSETS_SQL,
    "term_association": m.TERM_ASSOCIATION_SQL,
    "lead_lag_association": m.LEAD_LAG_ASSOCIATION_SQL,
    "area_term_association": m.AREA_TERM_ASSOCIATION_SQL,
}
