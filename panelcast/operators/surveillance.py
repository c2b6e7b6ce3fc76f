"""Surveillance responses: envelope checks, record flattening, cleaning, latest issue.

A response carries an ``epidata`` array of records. A region-week is reported
again under later issues with revised counts, so cleaning keeps every issue
and :func:`latest_issue` picks the one the published table shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.constants import FIRST_EPIWEEK, LAST_EPIWEEK
from panelcast.functions.calendar import epiweek_start, epiweek_valid

REGION_CODE = r"^hhs([0-9]+)\z"

RECORD_FIELDS = (
    "release_date", "region", "issue", "epiweek", "lag",
    "num_ili", "num_patients", "num_providers", "wili", "ili",
)

CLEAN_COLUMNS = ("region", "week_start", "release_date", "num_patients", "num_ili", "ili", "wili")


def _ok(responses: DataFrame):
    return (F.col("result") == 1) & F.col("epidata").isNotNull()


def failed_responses(responses: DataFrame) -> DataFrame:
    """Responses whose result is not 1, or that carry no record array, with the source's message."""
    return responses.where(~_ok(responses)).select(
        "response_id", "run_id", "request_regions", "result", "message"
    )


def require_success(responses: DataFrame) -> None:
    """Fail with the source's message if any response failed (result not 1, or no record array).

    The check runs on the executors: the first failed response raises its
    message through ``raise_error``; nothing is collected.
    """
    failed = responses.where(~_ok(responses)).select(
        F.raise_error(F.concat(F.lit("surveillance response failed: "), F.coalesce(F.col("message"), F.lit("no message"))))
    )
    failed.limit(1).collect()


def records(responses: DataFrame) -> DataFrame:
    """One row per record of a successful response, raw fields untouched.

    Failed responses contribute nothing; an empty record array gives no rows.
    """
    return responses.where(_ok(responses)).select(
        "response_id", "requested_at", F.inline("epidata")
    )


def filter_epiweeks(recs: DataFrame, first: int = FIRST_EPIWEEK, last: int = LAST_EPIWEEK) -> DataFrame:
    """Records of region codes ``hhs<number>`` within an inclusive range of raw epiweek codes."""
    return recs.where(F.col("region").rlike(REGION_CODE) & F.col("epiweek").between(first, last))


def _validity(recs: DataFrame) -> DataFrame:
    region_ok = F.coalesce(F.col("region").rlike(REGION_CODE), F.lit(False))
    week_ok = F.coalesce(epiweek_valid("epiweek"), F.lit(False))
    return recs.withColumn("_region_ok", region_ok).withColumn("_week_ok", week_ok)


def clean_records(recs: DataFrame) -> DataFrame:
    """Valid records in cleaned form, every issue kept.

    Valid means a region code ``hhs<number>`` and an epiweek that exists.
    Keeps ``issue``, ``response_id`` and ``requested_at`` so that callers can
    choose among issues.
    """
    return (
        _validity(recs)
        .where("_region_ok AND _week_ok")
        .select(
            F.regexp_extract("region", REGION_CODE, 1).cast("bigint").alias("region"),
            epiweek_start("epiweek").alias("week_start"),
            F.to_timestamp_ntz(F.col("release_date"), F.lit("yyyy-MM-dd")).alias("release_date"),
            "num_patients", "num_ili", "ili", "wili",
            "issue", "response_id", "requested_at", "lag",
        )
    )


def quarantined_records(recs: DataFrame) -> DataFrame:
    """Records that cleaning rejects, with the reason: a bad region code or a week that does not exist."""
    reason = F.when(~F.col("_region_ok"), F.lit("bad_region_code")).otherwise(F.lit("nonexistent_epiweek"))
    return (
        _validity(recs)
        .where(~(F.col("_region_ok") & F.col("_week_ok")))
        .select("response_id", "requested_at", *RECORD_FIELDS, reason.alias("reason"))
    )


def _issue_order(issue_sign: int = 1):
    """Ordering that picks a record: issue, then later request, then larger response id."""
    issue = F.col("issue") if issue_sign > 0 else -F.col("issue")
    return [issue.alias("k_issue"), F.col("requested_at").alias("k_requested"), F.col("response_id").alias("k_response")]


def latest_issue(clean: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per region and week: the record of the highest issue.

    Ties go to the later request, then the larger response id. Written as a
    single ``max`` over a struct, so the choice is made in a partial
    (map-side) aggregation and never sorts a whole region-week group.
    With ``keep_order`` the ordering fields stay as ``k_*`` columns, which an
    incremental upsert needs to merge later batches.
    """
    payload = [c for c in CLEAN_COLUMNS if c not in ("region", "week_start")]
    order = ["k_issue", "k_requested", "k_response"] if keep_order else []
    best = F.max(F.struct(*_issue_order(), *[F.col(c) for c in payload])).alias("best")
    return (
        clean.groupBy("region", "week_start")
        .agg(best)
        .select("region", "week_start", *[F.col(f"best.{c}").alias(c) for c in payload + order])
        .select(*CLEAN_COLUMNS, *order)
    )


def surveillance(responses: DataFrame, first: int = FIRST_EPIWEEK, last: int = LAST_EPIWEEK) -> DataFrame:
    """The cleaned surveillance table: one row per region and week, latest issue winning."""
    return latest_issue(clean_records(filter_epiweeks(records(responses), first, last)))


def first_rates(clean: DataFrame) -> DataFrame:
    """The illness rate first published for each region and week: that of the record with lag 0.

    Of several, the later request counts, then the larger response id.
    """
    first = F.max(F.struct("requested_at", "response_id", "wili")).getField("wili")
    return clean.where("lag = 0").groupBy("region", "week_start").agg(first.alias("first_wili"))


def revisions(clean: DataFrame) -> DataFrame:
    """How each region-week's ``wili`` moved from its first to its latest issue."""
    first = F.max(F.struct(*_issue_order(-1), F.col("wili"))).alias("first")
    last = F.max(F.struct(*_issue_order(), F.col("wili"))).alias("last")
    return (
        clean.groupBy("region", "week_start")
        .agg(
            F.countDistinct("issue").alias("n_issues"),
            F.min("issue").alias("first_issue"),
            F.max("issue").alias("last_issue"),
            first,
            last,
        )
        .select(
            "region", "week_start", "n_issues", "first_issue", "last_issue",
            F.col("first.wili").alias("wili_first"),
            F.col("last.wili").alias("wili_last"),
            (F.col("last.wili") - F.col("first.wili")).alias("wili_change"),
        )
    )


VALUES = ("num_patients", "num_ili", "ili", "wili")


def history(clean: DataFrame) -> DataFrame:
    """Every published version of each region-week, with the issues from and until which it was valid.

    ``clean`` holds valid records of all issues. Of an issue's records the later request counts, then the
    larger response id; an issue that changes none of the values belongs to the version before it.
    ``valid_to`` is the next version's first issue, null for the last one.
    """
    one = F.max(F.struct("requested_at", "response_id", *VALUES)).alias("best")
    issues = clean.where("issue IS NOT NULL").groupBy("region", "week_start", "issue").agg(one)
    issues = issues.select("region", "week_start", F.col("issue").alias("valid_from"), F.struct(*[F.col(f"best.{c}").alias(c) for c in VALUES]).alias("now"))
    order = Window.partitionBy("region", "week_start").orderBy("valid_from")
    changed = issues.withColumn("before", F.lag("now").over(order)).where(~F.col("now").eqNullSafe(F.col("before")))
    return changed.select("region", "week_start", "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "now.*")


def as_of(history: DataFrame, issue: int) -> DataFrame:
    """The surveillance table as it stood after ``issue``, from :func:`history`."""
    valid = (F.col("valid_from") <= issue) & (F.col("valid_to").isNull() | (F.col("valid_to") > issue))
    return history.where(valid).drop("valid_from", "valid_to")


def gaps(surv: DataFrame, region_ids: DataFrame) -> DataFrame:
    """Region-weeks with no surveillance row, between the table's first and last week.

    ``region_ids`` has a ``region`` column; regions without any row report every
    week. The week range is one scalar subquery, and each region's weeks
    come from ``sequence``, so the grid is generated per region, not joined.
    """
    span = surv.agg(F.struct(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))).scalar()
    weeks = region_ids.select("region").distinct().select(
        "region",
        F.explode(F.sequence(span.getField("lo"), span.getField("hi"), F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    return weeks.join(surv.select("region", "week_start"), ["region", "week_start"], "left_anti")


def by_state(surv: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each surveillance row fanned out to every area of its region."""
    return surv.join(pairs, "region").select("region", "state", "week_start", "wili", "ili")


def backfill_by_lag(valid: DataFrame) -> DataFrame:
    """How far each report lag's illness rate sits from the region-week's final (latest-issue) rate.

    ``valid`` holds valid records with their ``lag`` (weeks from epiweek to
    issue). Repeated records count once. Per region and lag: ``n`` records
    with a rate, ``mean_revision`` = mean(final - reported) and
    ``mean_abs_revision``. The final rate is a partial aggregation per
    region-week joined back on (region, week_start).
    """
    keyed = valid.select("region", "week_start", "lag", "wili", "issue", "requested_at", "response_id").dropDuplicates()
    final = keyed.groupBy("region", "week_start").agg(
        F.max(F.struct(*_issue_order(), F.col("wili"))).getField("wili").alias("final_wili")
    )
    diffs = keyed.join(final, ["region", "week_start"]).where(
        F.col("wili").isNotNull() & F.col("final_wili").isNotNull()
    ).withColumn("rev", F.col("final_wili") - F.col("wili"))
    return diffs.groupBy("region", "lag").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rev").alias("mean_revision"),
        F.avg(F.abs("rev")).alias("mean_abs_revision"),
    )
