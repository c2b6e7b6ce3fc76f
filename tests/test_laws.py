"""Invariances the cleaned tables must have."""

from pyspark.sql import functions as F

from compare import diff
from panelcast.operators import interest as intr
from panelcast.operators import surveillance as surv
from panelcast.operators.regions import region_pairs
from panelcast.sources import tables


def test_surveillance_ignores_relanding_and_lower_issues(spark, sf0001):
    responses = tables.responses(spark, sf0001)
    base = surv.surveillance(responses).collect()
    relanded = responses.withColumn("response_id", F.col("response_id") + 1_000_000)
    assert diff(surv.surveillance(responses.unionByName(relanded)).collect(), base) is None
    older = responses.where("result = 1 AND epidata IS NOT NULL").select(
        (F.col("response_id") + 2_000_000).alias("response_id"), "run_id", "requested_at", "request_regions",
        "epiweek_from", "epiweek_to", "result", "message",
        F.transform("epidata", lambda e: e.withField("issue", e["issue"] - 100).withField("wili", F.lit(-1.0))).alias("epidata"),
    )
    assert diff(surv.surveillance(responses.unionByName(older)).collect(), base) is None


def test_built_table_ignores_order_copies_and_term_spelling(spark, sf0001):
    points = tables.trend_points(spark, sf0001)
    fetches = tables.trend_fetches(spark, sf0001)
    pairs = region_pairs(tables.region_states(spark, sf0001))
    base = intr.run_table(intr.wide_by_run(points, fetches, pairs), 0).collect()
    respelled = points.withColumn("term", F.concat(F.lit(" "), F.upper("term"), F.lit("\t")))
    noisy = respelled.unionByName(points.sample(0.2, seed=5)).orderBy(F.rand(11)).repartition(7)
    again = intr.run_table(intr.wide_by_run(noisy, fetches, pairs), 0).collect()
    assert diff(again, base) is None


def test_empty_record_list_is_not_a_failure(spark):
    from panelcast.sources.tables import RESPONSES_SCHEMA
    import datetime as dt

    at = dt.datetime(2025, 3, 3, 3)
    responses = spark.createDataFrame(
        [(1, 0, at, "hhs1", 202001, 999999, 1, "success", []), (2, 0, at, "hhs2", 202001, 999999, 1, "success", None),
         (3, 0, at, "nat", 202001, 999999, -2, "no results", None)],
        RESPONSES_SCHEMA,
    )
    assert sorted(r.response_id for r in surv.failed_responses(responses).collect()) == [2, 3]
    assert surv.records(responses).count() == 0
