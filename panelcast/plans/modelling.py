"""Queries over the combined panel, the feature tables and the backtest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import backtest as bt
from panelcast.operators import features as feat
from panelcast.operators import forecast as fc
from panelcast.operators import interest as intr
from panelcast.operators import panel as pnl
from panelcast.operators import onsets
from panelcast.operators import reports as rep
from panelcast.operators import surveillance as surv
from panelcast.constants import PANEL_CONTROLS, SYMPTOM_COLUMNS, TARGET
from panelcast.plans import common
from panelcast.plans.interest import WIDE_BY_RUN_SQL, refresh_ctes, run_ids
from panelcast.plans.surveillance import SURVEILLANCE_SQL
from panelcast.session import fresh_dir
from panelcast.sources import sinks, tables


def combined_panel(spark: SparkSession, source_dir: str, view_name: str = "combined_panel") -> DataFrame:
    """Surveillance aligned with area interest on region, area and week; registered as a view."""
    df = common.combined(spark, source_dir)
    df.createOrReplaceTempView(view_name)
    return df


COMBINED_VIEW_SQL = """
CREATE OR REPLACE VIEW {db}.combined_panel AS
SELECT s.region, s.week_start, s.wili, {terms}
FROM {db}.interest i
JOIN (SELECT DISTINCT region_id, area FROM {db}.region_states LATERAL VIEW explode(states) AS area) m ON m.area = i.state
JOIN {db}.surveillance s ON s.region = m.region_id AND s.week_start = to_date(i.date)"""


def create_combined_view(spark: SparkSession, database: str) -> str:
    """Create or replace the permanent view ``combined_panel`` over the database's tables; returns its name.

    It holds :func:`combined_panel`'s definition over ``surveillance``, ``region_states``
    and ``interest``, so rows added to them later show in it.
    """
    spark.sql(COMBINED_VIEW_SQL.format(db=database, terms=", ".join(f"i.{c}" for c in (*SYMPTOM_COLUMNS, *PANEL_CONTROLS))))
    return f"{database}.combined_panel"


def combined_view(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """The combined panel as a catalog view made after the full build and read, from a new session, after the refreshes.

    The tables go to ``database``, a new one by default; it may not hold them yet.
    """
    database = database or f"panel_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    interest = f"{database}.interest"
    common.surveillance(spark, source_dir).write.saveAsTable(f"{database}.surveillance")
    tables.region_states(spark, source_dir).write.saveAsTable(f"{database}.region_states")
    wide = common.materialize(common.interest_by_run(spark, source_dir))
    intr.run_table(wide, 0).write.saveAsTable(interest)
    view = create_combined_view(spark, database)
    for run in run_ids(tables.trend_fetches(spark, source_dir).where("run_id > 0")):
        intr.newer_than_mark(intr.run_table(wide, run), spark.table(interest)).write.mode("append").saveAsTable(interest)
    return spark.newSession().table(view)


def state_week_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The combined panel keyed by region, area and week, with all eight terms."""
    return pnl.state_week_panel(
        common.surveillance(spark, source_dir), common.pairs(spark, source_dir), common.refreshed_interest(spark, source_dir)
    )


def interest_by_region_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region-week means of all eight terms, controls included, over the area-level panel."""
    return pnl.interest_by_region_week(state_week_panel(spark, source_dir))


def region_week_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean illness rate and symptom terms per region and week."""
    return common.means(spark, source_dir)


def attach_region_avgs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each combined-panel row beside its region-week means."""
    return pnl.attach_region_avgs(common.materialize(common.combined(spark, source_dir)))


def lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region-week means with season and row lags, incomplete rows kept."""
    return feat.lag_features(common.means(spark, source_dir))


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The modelling table with row lags, complete rows only."""
    return common.features(spark, source_dir)


def feature_table_calendar_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The modelling table with lags in calendar weeks."""
    return common.features(spark, source_dir, "calendar")


def feature_table_reference_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """The modelling table at the reference grain, controls kept."""
    return common.features(spark, source_dir, "reference")


def season_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season cutoffs of the expanding-window backtest."""
    return bt.season_cutoffs(common.features(spark, source_dir))


def model_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every model of the grid with its features and train and test sizes."""
    return bt.model_grid(common.materialize(common.features(spark, source_dir)))


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feature row's role under every cutoff."""
    return bt.train_test_split(common.materialize(common.features(spark, source_dir)))


def _models(spark: SparkSession, source_dir: str, lags: str = "rows") -> tuple[DataFrame, DataFrame]:
    """Materialised feature table and fitted models (both small next to the raw feeds)."""
    features = common.materialize(common.features(spark, source_dir, lags))
    models = common.materialize(bt.fit_models(features))
    return features, models


def fit_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intercept and coefficient vector of every model of the grid."""
    return bt.fit_models(common.materialize(common.features(spark, source_dir))).select(
        "season_cutoff", "lag_rule", "intercept", "coefs", "n_train"
    )


def backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions of every model on its test seasons, with errors and pooled R²."""
    features, models = _models(spark, source_dir)
    return bt.predictions(features, models)


def backtest_calendar_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The backtest on features with calendar-week lags."""
    features, models = _models(spark, source_dir, "calendar")
    return bt.predictions(features, models)


def backtest_reference_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """The backtest on the reference-grain table, repeated rows included."""
    features, models = _models(spark, source_dir, "reference")
    return bt.predictions(features, models)


def nowcast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The backtest against rates as first published, which measures accuracy in real time."""
    issues = surv.filter_epiweeks(surv.records(tables.issue_responses(spark, source_dir)))
    first = surv.first_rates(surv.clean_records(issues)).withColumnRenamed("first_wili", TARGET)
    rows = feat.lag_features(common.means(spark, source_dir)).drop(TARGET).join(first, ["region", "week_start"])
    features = common.materialize(feat.complete_rows(rows))
    return bt.predictions(features, common.materialize(bt.fit_models(features)))


def season_pair_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Models trained on each single season, tested on every other."""
    return bt.season_pairs(common.materialize(common.features(spark, source_dir)))


def forecast_illness(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """Rates of the weeks after each region's last report, forecast from search interest and stored as a table."""
    path = f"{dest or fresh_dir(spark, 'forecast')}/forecasts"
    interest = common.materialize(common.refreshed_interest(spark, source_dir))
    features = common.materialize(common.features(spark, source_dir, "calendar", interest))
    sinks.publish(fc.forecast(features, common.surveillance(spark, source_dir), interest), path)
    return sinks.read_published(spark, path)


def backtest_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every model's slope for each lagged term feature, in published order."""
    _, models = _models(spark, source_dir)
    return bt.coefficients(models).orderBy("season_cutoff", "lag_rule", F.col("coef").desc())


def model_r2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-sample R² of every model."""
    return bt.model_r2(backtest(spark, source_dir))


def _predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return backtest(spark, source_dir)


def rmse_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE of each model by lead time and training history."""
    return rep.rmse_by_model(_predictions(spark, source_dir))


def rmse_by_test_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE of each model within each test season."""
    return rep.rmse_by_test_season(_predictions(spark, source_dir))


def rmse_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE of each model within each region."""
    return rep.rmse_by_region(_predictions(spark, source_dir))


def weekly_overlay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each week's illness rate beside the five term averages, all regions and seasons."""
    return rep.weekly_overlay(common.means(spark, source_dir))


def season_peaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Height and week of each measure's peak per region and season."""
    return rep.season_peaks(common.means(spark, source_dir))


def season_onsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each region's flu season starts, and how many weeks earlier each search term shows it."""
    return onsets.season_onsets(common.means(spark, source_dir))


def term_association(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of each term with the illness rate, pooled and per region."""
    return rep.term_association(common.means(spark, source_dir))


def area_term_association(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of each area's term interest with its region's illness rate."""
    return rep.area_term_association(state_week_panel(spark, source_dir))


def lead_lag_association(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of each term, 0 to 4 weeks earlier, with the illness rate."""
    return rep.lead_lag_association(feat.lag_features(common.means(spark, source_dir)))


def strongest_predictor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terms ranked within each model by their summed coefficients."""
    _, models = _models(spark, source_dir)
    return rep.strongest_predictor(bt.coefficients(models))


def coefficient_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each coefficient moves as training history grows."""
    _, models = _models(spark, source_dir)
    return rep.coefficient_paths(bt.coefficients(models))


def error_near_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors near each region's seasonal illness peak against errors elsewhere."""
    means = common.materialize(common.means(spark, source_dir))
    features = common.materialize(feat.feature_table(means))
    return rep.error_near_peak(bt.predictions(features, common.materialize(bt.fit_models(features))), means)


def peak_forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each model misses the height and week of every region's seasonal peak."""
    return rep.peak_forecast_error(_predictions(spark, source_dir))


def abs_error_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of absolute error per model."""
    return rep.abs_error_quantiles(_predictions(spark, source_dir))


def export_backtest_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions and coefficients as JSON records, computed on the call; nothing is stored."""
    features, models = _models(spark, source_dir)
    opts = {"ignoreNullFields": "false"}
    preds = bt.predictions(features, models)
    pcols = [F.col(c).alias("Lag Window") if c == "lag_window" else F.col(c) for c in preds.columns]
    coefs = bt.coefficients(models)
    ccols = [F.col(c).alias("Lag Window") if c == "lag_window" else F.col(c) for c in coefs.columns]
    return preds.select(F.lit("prediction").alias("kind"), F.to_json(F.struct(*pcols), opts).alias("json")).unionByName(
        coefs.select(F.lit("coefficient").alias("kind"), F.to_json(F.struct(*ccols), opts).alias("json"))
    )


def _export_names(df: DataFrame) -> DataFrame:
    """Published column names: ``Lag Window`` with a space."""
    return df.withColumnRenamed("lag_window", "Lag Window")


def publish_backtest_job(features: DataFrame, dest: str) -> dict:
    """Replace the stored prediction and coefficient tables under ``dest``; return their row counts.

    Each table becomes visible only once completely written, so a reader sees
    either the old or the new version. With no cutoffs both are replaced by
    empty tables with their schemas.
    """
    models = common.materialize(bt.fit_models(features))
    preds = bt.predictions(features, models)
    coefs = bt.coefficients(models).orderBy("season_cutoff", "lag_rule", F.col("coef").desc())
    pred_rows = sinks.publish(_export_names(preds), f"{dest}/predictions")
    coef_rows = sinks.publish(_export_names(coefs), f"{dest}/coefficients")
    return {"predictions": f"{dest}/predictions", "coefficients": f"{dest}/coefficients",
            "pred_rows": pred_rows, "coef_rows": coef_rows}


def publish_backtest(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """Run the backtest on current inputs, replace both result tables and report their counts."""
    dest = dest or fresh_dir(spark, "backtest")
    features = common.materialize(common.features(spark, source_dir))
    out = publish_backtest_job(features, dest)
    return spark.createDataFrame([(out["pred_rows"], out["coef_rows"])], "pred_rows bigint, coef_rows bigint")


# ---------------------------------------------------------------- reference SQL (DuckDB)


_SYM = ["flu", "fever", "cough", "flu_symptoms", "sore_throat"]
_MEAS = ["wili"] + _SYM
_LAG_COLS = [f"{t}_region_avg_lag{k}" for k in (1, 2, 3, 4) for t in _SYM]
_AVG_COLS = [f"{m}_region_avg" for m in _MEAS]

# The combined panel over the surveillance table and the refreshed interest table (t3).
PANEL_SQL = SURVEILLANCE_SQL + "," + refresh_ctes(WIDE_BY_RUN_SQL) + """,
combined AS (
  SELECT s.region, s.week_start, s.wili, i.flu, i.fever, i.cough, i.flu_symptoms, i.sore_throat, i.food_delivery, i.takeout
  FROM surveillance s JOIN pairs p ON s.region = p.region
  JOIN t3 i ON i.state = p.state AND CAST(i.date AS DATE) = s.week_start
),
means AS (
  SELECT region, week_start, """ + ", ".join(f"avg(CASE WHEN isnan({m}) THEN NULL ELSE {m} END) AS {m}_region_avg" for m in _MEAS) + """
  FROM combined GROUP BY region, week_start
),
lagged AS (
  SELECT *, CAST(CASE WHEN month(week_start) >= 8 THEN year(week_start) ELSE year(week_start) - 1 END AS INTEGER) AS season,
  """ + ",\n  ".join(
    f"lag({t}_region_avg, {k}) OVER (PARTITION BY region ORDER BY week_start) AS {t}_region_avg_lag{k}"
    for k in (1, 2, 3, 4) for t in _SYM
) + """
  FROM means
),
features AS (
  SELECT * FROM lagged WHERE """ + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _AVG_COLS + _LAG_COLS) + """
)"""

COMBINED_PANEL_SQL = "WITH" + PANEL_SQL + "\nSELECT * FROM combined"

STATE_WEEK_PANEL_SQL = "WITH" + PANEL_SQL + """
SELECT s.region, p.state, s.week_start, s.wili, i.flu, i.fever, i.cough, i.flu_symptoms, i.sore_throat,
       i.food_delivery, i.grocery_delivery, i.takeout
FROM surveillance s JOIN pairs p ON s.region = p.region JOIN t3 i ON i.state = p.state AND CAST(i.date AS DATE) = s.week_start"""

REGION_WEEK_MEANS_SQL = "WITH" + PANEL_SQL + "\nSELECT * FROM means"

ATTACH_REGION_AVGS_SQL = "WITH" + PANEL_SQL + "\nSELECT c.*, " + ", ".join(f"m.{c}" for c in _AVG_COLS) + """
FROM combined c JOIN means m ON c.region = m.region AND c.week_start = m.week_start"""

LAG_FEATURES_SQL = "WITH" + PANEL_SQL + "\nSELECT * FROM lagged"

FEATURE_TABLE_SQL = "WITH" + PANEL_SQL + "\nSELECT * FROM features"

FEATURE_TABLE_CALENDAR_LAGS_SQL = "WITH" + PANEL_SQL + """,
cal AS (
  SELECT m.*, CAST(CASE WHEN month(m.week_start) >= 8 THEN year(m.week_start) ELSE year(m.week_start) - 1 END AS INTEGER) AS season,
  """ + ",\n  ".join(
    f"(SELECT p.{t}_region_avg FROM means p WHERE p.region = m.region AND p.week_start = m.week_start - {7 * k}) AS {t}_region_avg_lag{k}"
    for k in (1, 2, 3, 4) for t in _SYM
) + """
  FROM means m
)
SELECT * FROM cal WHERE """ + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _AVG_COLS + _LAG_COLS)

FEATURE_TABLE_REFERENCE_GRAIN_SQL = "WITH" + PANEL_SQL + """,
att AS (
  SELECT DISTINCT c.region, c.week_start, c.food_delivery, c.takeout, """ + ", ".join(f"m.{c}" for c in _AVG_COLS) + """
  FROM combined c JOIN means m ON c.region = m.region AND c.week_start = m.week_start
),
rl AS (
  SELECT *, CAST(CASE WHEN month(week_start) >= 8 THEN year(week_start) ELSE year(week_start) - 1 END AS INTEGER) AS season,
  """ + ",\n  ".join(
    f"lag({t}_region_avg, {k}) OVER (PARTITION BY region ORDER BY week_start, food_delivery ASC NULLS FIRST, takeout ASC NULLS FIRST) AS {t}_region_avg_lag{k}"
    for k in (1, 2, 3, 4) for t in _SYM
) + """
  FROM att
)
SELECT region, week_start, """ + ", ".join(_AVG_COLS) + ", season, " + ", ".join(_LAG_COLS) + """, food_delivery, takeout
FROM rl WHERE """ + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _AVG_COLS + _LAG_COLS + ["food_delivery", "takeout"])

SEASON_CUTOFFS_SQL = "WITH" + PANEL_SQL + """
SELECT CAST(c AS INTEGER) AS season_cutoff
FROM (SELECT min(season) AS lo, max(season) AS hi FROM features) s, range(s.lo + 1, s.hi + 1) AS r(c)"""

MODEL_GRID_SQL = "WITH" + PANEL_SQL + """,
cutoffs AS (
  SELECT CAST(c AS INTEGER) AS season_cutoff
  FROM (SELECT min(season) AS lo, max(season) AS hi FROM features) s, range(s.lo + 1, s.hi + 1) AS r(c)
),
rules AS (
  SELECT * FROM (VALUES ('lag4', '4 Weeks Before', 4), ('lag3+lag4', '3-4 Weeks Before', 3),
                        ('lag2+lag3+lag4', '2-4 Weeks Before', 2), ('lag1+lag2+lag3+lag4', '1-4 Weeks Before', 1))
    AS t(lag_rule, lag_window, min_lag)
)
SELECT c.season_cutoff, r.lag_rule, r.lag_window,
  list_transform(range(r.min_lag * 5 - 5, 20), lambda i: ['flu', 'fever', 'cough', 'flu_symptoms', 'sore_throat'][i % 5 + 1]
                 || '_region_avg_lag' || CAST(i // 5 + 1 AS VARCHAR)) AS features,
  (SELECT count(*) FROM features f WHERE f.season < c.season_cutoff) AS n_train,
  (SELECT count(*) FROM features f WHERE f.season >= c.season_cutoff) AS n_test
FROM cutoffs c, rules r"""

TRAIN_TEST_SPLIT_SQL = "WITH" + PANEL_SQL + """,
cutoffs AS (
  SELECT CAST(c AS INTEGER) AS season_cutoff
  FROM (SELECT min(season) AS lo, max(season) AS hi FROM features) s, range(s.lo + 1, s.hi + 1) AS r(c)
)
SELECT c.season_cutoff, f.region, f.week_start, f.season,
       CASE WHEN f.season < c.season_cutoff THEN 'train' ELSE 'test' END AS role
FROM features f, cutoffs c"""

_MEAS_UNPIVOT = "UNPIVOT means ON " + ", ".join(f"{m}_region_avg AS '{m}'" for m in _MEAS) + " INTO NAME measure VALUE value"

WEEKLY_OVERLAY_SQL = "WITH" + PANEL_SQL + f""",
long AS (SELECT region, week_start, measure, value FROM ({_MEAS_UNPIVOT}))
SELECT CAST(CASE WHEN month(week_start) >= 8 THEN year(week_start) ELSE year(week_start) - 1 END AS INTEGER) AS season,
       week_start, measure, avg(value) AS value, count(value) AS n_regions
FROM long GROUP BY week_start, measure"""

SEASON_PEAKS_SQL = "WITH" + PANEL_SQL + f""",
long AS (
  SELECT region, week_start, measure, value,
         CAST(CASE WHEN month(week_start) >= 8 THEN year(week_start) ELSE year(week_start) - 1 END AS INTEGER) AS season
  FROM ({_MEAS_UNPIVOT}) WHERE value IS NOT NULL
)
SELECT region, season, measure, max(value) AS peak_value, arg_min(week_start, struct_pack(neg := -value, w := week_start)) AS peak_week,
       count(*) AS n_weeks
FROM long GROUP BY region, season, measure"""

SEASON_ONSETS_SQL = "WITH" + PANEL_SQL + f""",
long AS (
  SELECT region, week_start, measure, value,
         CAST(CASE WHEN month(week_start) >= 8 THEN year(week_start) ELSE year(week_start) - 1 END AS INTEGER) AS season
  FROM ({_MEAS_UNPIVOT}) WHERE value IS NOT NULL
),
thresholds AS (
  SELECT s.region, s.measure, s.season, CASE WHEN count(w.value) >= 2 THEN avg(w.value) + 2 * stddev_pop(w.value) END AS threshold
  FROM (SELECT DISTINCT region, measure, season FROM long) s
  LEFT JOIN long w ON w.region = s.region AND w.measure = s.measure AND month(w.week_start) BETWEEN 5 AND 9 AND w.week_start < make_date(s.season, 8, 1)
  GROUP BY ALL
),
high AS (SELECT l.* FROM long l JOIN thresholds t USING (region, measure, season) WHERE l.value - t.threshold > 1e-9 * abs(t.threshold)),
found AS (
  SELECT a.region, a.measure, a.season, min(a.week_start) AS onset_week
  FROM high a JOIN high b USING (region, measure, season) JOIN high c USING (region, measure, season)
  WHERE b.week_start = a.week_start + 7 AND c.week_start = a.week_start + 14 GROUP BY ALL
)
SELECT t.region, t.season, t.measure, t.threshold, f.onset_week, CAST((i.onset_week - f.onset_week) // 7 AS INTEGER) AS lead_weeks
FROM thresholds t LEFT JOIN found f USING (region, measure, season)
LEFT JOIN found i ON i.region = t.region AND i.season = t.season AND i.measure = 'wili'"""

_PAIRS_FOR = " UNION ALL ".join(
    f"SELECT region, '{t}' AS term, {t}_region_avg AS x, wili_region_avg AS y FROM means" for t in _SYM
)
_R = "CASE WHEN count(*) >= 2 AND stddev_pop(x) * stddev_pop(y) > 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END"

TERM_ASSOCIATION_SQL = "WITH" + PANEL_SQL + f""",
p AS (SELECT * FROM ({_PAIRS_FOR}) WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT CAST(NULL AS BIGINT) AS region, term, count(*) AS n, {_R} AS r FROM p GROUP BY term
UNION ALL SELECT region, term, count(*) AS n, {_R} AS r FROM p GROUP BY region, term"""

LEAD_LAG_ASSOCIATION_SQL = "WITH" + PANEL_SQL + """,
p AS (SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS term, {k} AS k, {t}_region_avg{'' if k == 0 else f'_lag{k}'} AS x, wili_region_avg AS y FROM lagged"
    for t in _SYM for k in (0, 1, 2, 3, 4)
) + f""") WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT term, CAST(k AS INTEGER) AS k, count(*) AS n, {_R} AS r FROM p GROUP BY term, k"""

_ALL_TERMS = ["flu", "fever", "cough", "flu_symptoms", "sore_throat", "food_delivery", "grocery_delivery", "takeout"]

INTEREST_BY_REGION_WEEK_SQL = "WITH" + PANEL_SQL + """,
swp AS (
  SELECT s.region, p.state, s.week_start, i.* EXCLUDE (date, state, region)
  FROM surveillance s JOIN pairs p ON s.region = p.region JOIN t3 i ON i.state = p.state AND CAST(i.date AS DATE) = s.week_start
)
SELECT region, week_start, """ + ", ".join(f"avg(CASE WHEN isnan({t}) THEN NULL ELSE {t} END) AS {t}_region_avg" for t in _ALL_TERMS) + """
FROM swp GROUP BY region, week_start"""

AREA_TERM_ASSOCIATION_SQL = "WITH" + PANEL_SQL + """,
swp AS (
  SELECT s.region, p.state, s.wili, i.* EXCLUDE (date, state, region)
  FROM surveillance s JOIN pairs p ON s.region = p.region JOIN t3 i ON i.state = p.state AND CAST(i.date AS DATE) = s.week_start
),
pr AS (SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT region, state, '{t}' AS term, {t} AS x, wili AS y FROM swp" for t in _SYM
) + f""") WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT region, state, term, count(*) AS n, {_R} AS r FROM pr GROUP BY region, state, term"""
