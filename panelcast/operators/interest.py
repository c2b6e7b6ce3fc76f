"""Search interest: landed points, the wide weekly table, and its weekly refresh.

Points arrive long (one row per fetch, week and value); the stored table is
wide (one row per area and week, one column per term). Every weekly run
re-delivers the whole five-year window on a slightly different scale, so a
refresh appends only weeks newer than the stored table's high-water mark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.constants import INTEREST_AS_OF, TERMS, term_column
from panelcast.functions.text import normalize_term, term_key


def term_columns(terms: Sequence[str] = TERMS) -> list[str]:
    return [term_column(t) for t in terms]


def with_run(points: DataFrame, fetches: DataFrame) -> DataFrame:
    """Points tagged with their fetch's weekly run; points of unknown fetches are dropped.

    The fetches of each partition are hashed, so the points are never sorted.
    """
    return points.join(fetches.select("fetch_id", "run_id").hint("shuffle_hash"), "fetch_id")


def with_run_and_term(points: DataFrame, fetches: DataFrame, normalize=term_key) -> DataFrame:
    """Points with their fetch's run and their term normalised by ``normalize``.

    The fetch table has one row per fetch, so its term is normalised once per
    fetch there; a point reuses that result whenever its own term text equals
    its fetch's, and only a point whose text differs is normalised itself.
    String case mapping is costly per row, and a point usually repeats its
    fetch's term. The fetches of each partition are hashed, so the points are
    never sorted.
    """
    f = fetches.select(
        "fetch_id", "run_id", F.col("term").alias("_fetch_term"), normalize("term").alias("_fetch_norm")
    )
    norm = F.when(F.col("term") == F.col("_fetch_term"), F.col("_fetch_norm")).otherwise(normalize("term"))
    return points.join(f.hint("shuffle_hash"), "fetch_id").withColumn("term", norm).drop("_fetch_term", "_fetch_norm")


def scan_points(points: DataFrame, fetches: DataFrame) -> DataFrame:
    """Clean long points: normalised term key, run, one row per (fetch_id, date).

    Landed copies are exact, so equal rows are copies; hashing whole rows needs no sort.
    """
    return (
        with_run_and_term(points, fetches)
        .select("fetch_id", "run_id", "state", "term", "date", "value", "is_partial")
        .distinct()
    )


def filter_interest(points: DataFrame, terms: Sequence[str] = TERMS, as_of: str = INTEREST_AS_OF) -> DataFrame:
    """Points of the listed terms within the 60 months up to ``as_of``, both ends included."""
    as_of_ts = F.to_timestamp_ntz(F.lit(as_of))
    wanted = [t.strip().lower() for t in terms]
    return (
        points.withColumn("term", normalize_term("term"))
        .where(F.col("term").isin(wanted) & F.col("date").between(F.add_months(as_of_ts, -60), as_of_ts))
        .select("fetch_id", "state", "term", "date", "value")
    )


def tag_region(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Points of mapped areas with the area's region; other areas are dropped."""
    return points.join(pairs, "state").select("fetch_id", "state", "term", "date", "value", "region")


def _term_points(points: DataFrame, fetches: DataFrame, terms: Sequence[str], drop_partial: bool) -> DataFrame:
    """``(fetch_id, state, term, date, value, run_id)`` of the points of listed terms, the term as its column name."""
    p = points
    if drop_partial:
        p = p.where(~F.coalesce(F.col("is_partial"), F.lit(False)))
    tagged = with_run_and_term(p.select("fetch_id", "state", "term", "date", "value"), fetches)
    return tagged.where(F.col("term").isin(term_columns(terms)))


def _pivot_max(value, keys: Sequence[str]) -> list:
    """One column per term: the largest ``value`` among the group's points of that term.

    Written as conditional aggregates so the whole pivot is a single hash
    aggregation (one shuffle); ``DataFrame.pivot`` over many values plans a
    second aggregation and a second shuffle of the largest table.
    """
    return [F.max(F.when(F.col("term") == k, value)).alias(k) for k in keys]


def delivery_partials(
    points: DataFrame,
    fetches: DataFrame,
    terms: Sequence[str] = TERMS,
    drop_partial: bool = False,
    kept: Callable[[DataFrame], DataFrame] = lambda tagged: tagged,
) -> DataFrame:
    """Per (run_id, state, date), the largest value of each term among ``points`` (ints, nulls kept).

    ``max`` is idempotent and associative, so partials of any split of the
    points, with copies or replays, combine to the same wide rows. The points are
    dealt by area first, since they take less room than the wide rows they make.
    ``kept`` may drop points by their run, area and date before that.
    """
    keys = term_columns(terms)
    return (
        kept(_term_points(points, fetches, terms, drop_partial))
        .repartition("run_id", "state")
        .groupBy("run_id", "state", "date")
        .agg(*_pivot_max(F.col("value"), keys))
    )


def wide_by_run(
    points: DataFrame,
    fetches: DataFrame,
    pairs: DataFrame,
    terms: Sequence[str] = TERMS,
    drop_partial: bool = False,
    kept: Callable[[DataFrame], DataFrame] = lambda tagged: tagged,
) -> DataFrame:
    """Each run's delivery as a wide table: one row per (run_id, state, date).

    A term column holds the largest delivered value (null if none). The pivot
    is one partial aggregation, and ``max`` makes landed copies harmless, so
    the points are never de-duplicated separately. Areas outside the region
    map are dropped; an area's region comes from the map.
    """
    return wide_rows(delivery_partials(points, fetches, terms, drop_partial, kept), pairs, terms)


def wide_rows(partials: DataFrame, pairs: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """Wide rows with doubles and the map's region, from (already combined) delivery partials."""
    keys = term_columns(terms)
    return partials.join(pairs, "state").select(
        "run_id", "date", *[F.col(k).cast("double").alias(k) for k in keys], "state", "region"
    )


def run_latest_dates(
    points: DataFrame,
    fetches: DataFrame,
    pairs: DataFrame,
    terms: Sequence[str] = TERMS,
    drop_partial: bool = False,
    per_key: bool = False,
) -> DataFrame:
    """Latest date of each run's wide rows (per area with ``per_key``), straight from the points.

    A wide row exists exactly where a mapped area has a point of a listed
    term, so each fetch's latest date is enough, which is aggregated map-side
    before the fetch's run is looked up.
    """
    part = ["state"] if per_key else []
    if drop_partial:
        points = points.where(~F.coalesce(F.col("is_partial"), F.lit(False)))
    latest = points.groupBy("fetch_id", "state", "term").agg(F.max("date").alias("date"))
    listed = with_run_and_term(latest, fetches).where(F.col("term").isin(term_columns(terms)))
    mapped = listed.join(pairs.select("state").distinct(), "state")  # a semi join would be planned before the aggregation, on all points
    return mapped.groupBy("run_id", *part).agg(F.max("date").alias("run_latest"))


def stack_wide(frames: Sequence[DataFrame], terms: Sequence[str] = TERMS) -> DataFrame:
    """Stack wide tables by column name; a term column one of them lacks is null there.

    For feeds that land one wide table per area (a term is absent when its
    fetch failed). The result has every term column as a double, in term order.
    """
    if not frames:
        raise ValueError("no tables to stack")
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    keys = term_columns(terms)
    for k in keys:
        if k not in stacked.columns:
            stacked = stacked.withColumn(k, F.lit(None).cast("double"))
    rest = [c for c in stacked.columns if c not in keys and c != "date"]
    return stacked.select("date", *[F.col(k).cast("double").alias(k) for k in keys], *rest)


def run_table(wide: DataFrame, run_id: int) -> DataFrame:
    """One run's wide rows, without the run column."""
    return wide.where(F.col("run_id") == run_id).drop("run_id")


def apply_refreshes(wide: DataFrame, per_key: bool = False, run_latest: DataFrame | None = None) -> DataFrame:
    """The stored table after the full build and every weekly refresh, in run order.

    A refresh appends the rows of its run newer than the latest date stored so
    far. Since the stored maximum after a run is the larger of the previous
    mark and that run's own latest date, the mark each run faces is the
    running maximum of earlier runs' latest dates. That turns the sequential
    update into one pass: a small table of marks, joined back. With
    ``per_key`` each area keeps its own mark.

    ``run_latest`` (from :func:`run_latest_dates`) saves re-aggregating
    ``wide``. The global marks have one row per weekly run, so they are
    broadcast; joining on the run id alone would otherwise hash a whole run
    into one task.
    """
    part = ["state"] if per_key else []
    if run_latest is None:
        run_latest = wide.groupBy("run_id", *part).agg(F.max("date").alias("run_latest"))
    return newer_than_earlier_runs(wide, run_latest, per_key).drop("run_id")


def newer_than_earlier_runs(rows: DataFrame, run_latest: DataFrame, per_key: bool = False) -> DataFrame:
    """Rows (of any table with run, area and date) that a refresh of their run appends, see :func:`apply_refreshes`."""
    part = ["state"] if per_key else []
    earlier = Window.partitionBy(*part).orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = run_latest.select("run_id", *part, F.max("run_latest").over(earlier).alias("mark"))
    marks = marks.hint("shuffle_hash") if per_key else F.broadcast(marks)
    kept = rows.join(marks, ["run_id", *part]).where(F.col("mark").isNull() | (F.col("date") > F.col("mark")))
    return kept.select(*rows.columns)


def delivered_terms(points: DataFrame, fetches: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """Per (run_id, state, date): each term's largest value, and in ``{term}__run`` the run if it delivered the term.

    The run tells a delivered null (which replaces an older value) from a
    term that was not fetched (which leaves the older value alone).
    """
    keys = term_columns(terms)
    wide = _term_points(points, fetches, terms, False).repartition("state").groupBy("run_id", "state", "date").agg(
        *_pivot_max(F.col("value").cast("double"), keys), *[F.max(F.when(F.col("term") == k, F.col("run_id"))).alias(f"{k}__run") for k in keys]
    )
    return wide.select("state", "date", *keys, *[f"{k}__run" for k in keys])


def merge_deliveries(*parts: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """One row per area and week from deliveries and merged tables: each term's value from its highest run.

    The choice is a maximum, so neither the order of merging nor merging
    something twice changes the result. A delivered null wins over older values.
    """
    keys = term_columns(terms)
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    newest = [F.max(F.when(F.col(f"{k}__run").isNotNull(), F.struct(F.col(f"{k}__run").alias("run"), F.col(k).alias("value")))).alias(k) for k in keys]
    return stacked.groupBy("state", "date").agg(*newest).select(
        "state", "date", *[F.col(k)["value"].alias(k) for k in keys], *[F.col(k)["run"].alias(f"{k}__run") for k in keys]
    )


#: Bits by which fetches are told apart before points are moved: 8 MB, however many fetches there are.
FETCH_BITS = 2**26


def without_stored_weeks(points: DataFrame, fetches: DataFrame, run_latest: DataFrame) -> DataFrame:
    """Points without most of those whose week the first run has stored; ``newer_than_earlier_runs`` drops the rest.

    Up to the first run's latest date only its own points count. Each of its fetches sets a
    bit in a small broadcast table, so most other points go where they are read, before
    the fetches are joined. A point whose fetch shares a bit with one of them stays until then.
    """
    first = run_latest.agg(F.min(F.struct("run_id", "run_latest"))).scalar()
    place = F.pmod(F.xxhash64("fetch_id"), F.lit(FETCH_BITS))
    word, bit = F.floor(place / 64).alias("_word"), (place % 64).cast("int")
    bits = fetches.where(F.col("run_id") == first.getField("run_id")).select(word, bit.alias("_bit"))
    bits = bits.groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    stored = F.coalesce(F.col("date") <= first.getField("run_latest"), F.lit(False))
    found = points.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    return found.where(~stored | (F.getbit("_bits", bit) == 1)).select(*points.columns)


def high_water_mark(table: DataFrame) -> DataFrame:
    """Latest stored date (null for an empty table) and the row count."""
    return table.agg(F.max("date").alias("mark"), F.count(F.lit(1)).alias("n_rows"))


def newer_than_mark(delivery: DataFrame, history: DataFrame, per_key: bool = False) -> DataFrame:
    """Delivery rows strictly newer than the history's mark; all rows when history is empty.

    The global mark is a scalar subquery, evaluated once and inlined; a
    per-area mark is a grouped aggregate joined back on the area.
    """
    if per_key:
        marks = history.groupBy("state").agg(F.max("date").alias("mark"))
        joined = delivery.join(marks, "state", "left")
        return joined.where(F.col("mark").isNull() | (F.col("date") > F.col("mark"))).select(*delivery.columns)
    mark = history.agg(F.max("date")).scalar()
    return delivery.where(mark.isNull() | (F.col("date") > mark))


def series_coverage(
    pairs: DataFrame, points: DataFrame, fetches: DataFrame, terms: Sequence[str] = TERMS
) -> DataFrame:
    """Expected (run, region, state, term) series that no point of that run delivered."""
    wanted = [t.strip().lower() for t in terms]
    runs = fetches.agg(F.array_sort(F.collect_set("run_id"))).scalar()
    expected = pairs.select(
        F.explode(runs).alias("run_id"), "region", "state", F.explode(F.array(*[F.lit(t) for t in wanted])).alias("term")
    )
    delivered = (
        with_run_and_term(points.select("fetch_id", "state", "term"), fetches, normalize_term)
        .select("run_id", "state", "term")
        .distinct()
    )
    return expected.join(delivered, ["run_id", "state", "term"], "left_anti").select("run_id", "region", "state", "term")


def interest_gaps(table: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """Area, term and week cells missing from a wide table, with the cause.

    Weeks run from the table's first to last date. ``no_row``: the area has no
    row that week; ``null_value``: the row exists but the term is null.
    """
    keys = term_columns(terms)
    span = table.agg(F.struct(F.min("date").alias("lo"), F.max("date").alias("hi"))).scalar()
    grid = table.select("state", "region").distinct().select(
        "state", "region",
        F.explode(F.sequence(span.getField("lo"), span.getField("hi"), F.expr("INTERVAL 7 DAYS"))).alias("date"),
    )
    rows = table.select("state", "region", "date", F.lit(True).alias("_present"), *keys)
    cells = grid.join(rows, ["state", "region", "date"], "left").select(
        "state", "region", "date", "_present",
        F.explode(F.array(*[F.struct(F.lit(k).alias("term"), F.col(k).alias("value")) for k in keys])).alias("cell"),
    )
    return cells.where(F.col("_present").isNull() | F.col("cell.value").isNull()).select(
        "state", "region", F.col("cell.term").alias("term"), "date",
        F.when(F.col("_present").isNull(), F.lit("no_row")).otherwise(F.lit("null_value")).alias("cause"),
    )


def distinct_areas_per_week(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of areas with any non-null value, per week.

    HyperLogLog++ sketches merge map-side, so even a week holding most of the
    rows never gathers its states in one task.
    """
    area = F.when(F.col("value").isNotNull(), F.col("state"))
    return points.groupBy("date").agg(F.approx_count_distinct(area, rsd).alias("n_areas"))


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Per run and status: fetches, distinct areas, and fetches that ran after the next run began."""
    next_start = (
        fetches.groupBy("run_id").agg(F.min("requested_at").alias("next_start"))
        .select((F.col("run_id") - 1).alias("run_id"), "next_start")
    )
    late = F.when(F.col("requested_at") > F.col("next_start"), 1).otherwise(0)
    return (
        fetches.join(next_start, "run_id", "left")
        .groupBy("run_id", "status")
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.countDistinct("state").alias("n_states"),
            F.sum(late).cast("bigint").alias("n_late"),
        )
    )


def term_variants(fetches: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Fetched term spellings that differ from their normal form or are not in the vocabulary."""
    vocab = search_terms.select(F.col("term").alias("normalized"), F.lit(True).alias("in_vocabulary")).distinct()
    raw = fetches.groupBy(F.col("term").alias("raw_term")).agg(F.count(F.lit(1)).alias("n_fetches"))
    out = (
        raw.withColumn("normalized", normalize_term("raw_term"))
        .join(F.broadcast(vocab), "normalized", "left")
        .withColumn("in_vocabulary", F.coalesce("in_vocabulary", F.lit(False)))
    )
    return out.where((F.col("raw_term") != F.col("normalized")) | ~F.col("in_vocabulary")).select(
        "raw_term", "normalized", "in_vocabulary", "n_fetches"
    )


def scale_factors(wide: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """Per run and area, the factor that puts each term's delivery on the scale of its first delivery.

    ``wide`` holds every run's delivery (:func:`wide_by_run`). Each delivery is normalised on its own, so
    it is fitted to the one before it by least squares over the weeks that both hold, and the
    factors are multiplied up from the first. A delivery that shares no weeks, or only zeros, keeps the factor
    of the one before. A term that a run does not deliver has no factor.
    """
    keys = term_columns(terms)
    earlier = Window.partitionBy("state", "date").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    last = lambda k: F.last(F.when(F.col(k).isNotNull(), F.struct("run_id", F.col(k).alias("value"))), ignorenulls=True).over(earlier)
    # dealt by area once, which serves all that follows
    weeks = wide.repartition("state").select("run_id", "state", *keys, *[last(k).alias(f"{k}__last") for k in keys])
    cells = F.array(*[F.struct(F.lit(k).alias("term"), F.col(k).alias("value"), F.col(f"{k}__last").alias("last")) for k in keys])
    long = weeks.select("run_id", "state", F.inline(cells)).where(F.col("value").isNotNull()).select(
        "state", "term", "run_id", "value", F.col("last.run_id").alias("before"), F.col("last.value").alias("old")
    )
    own, old = F.sum(F.when(F.col("before").isNotNull(), F.col("value") * F.col("value"))), F.sum(F.col("old") * F.col("old"))
    fitted = long.groupBy("state", "term", "run_id", "before").agg(
        F.when((own > 0) & (old > 0), F.sum(F.col("value") * F.col("old")) / own).alias("step")
    )
    by_run = Window.partitionBy("state", "term").orderBy("run_id")
    previous = F.max("run_id").over(by_run.rangeBetween(Window.unboundedPreceding, -1))
    steps = fitted.withColumn("previous", previous).groupBy("state", "term", "run_id").agg(
        F.max(F.when(F.col("before") == F.col("previous"), F.col("step"))).alias("step")
    )
    factors = steps.withColumn("factor", F.product(F.coalesce("step", F.lit(1.0))).over(by_run))
    return factors.groupBy("state", "run_id").agg(*[F.max(F.when(F.col("term") == k, F.col("factor"))).alias(f"{k}__factor") for k in keys])


def rescale(rows: DataFrame, factors: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """Wide rows with each term multiplied by its factor for the row's area and ``run_id``."""
    keys = term_columns(terms)
    scaled = {k: F.col(k) * F.coalesce(f"{k}__factor", F.lit(1.0)) for k in keys}
    return rows.join(factors, ["state", "run_id"], "left").withColumns(scaled).select(*rows.columns)


def delivery_scale_drift(points: DataFrame, fetches: DataFrame, terms: Sequence[str] = TERMS) -> DataFrame:
    """How much each weekly re-delivery rescales the weeks it shares with the previous run.

    Each run re-delivers the whole five-year window normalised on its own, so
    a stored week and the same week in a later delivery differ by a scale
    factor. Per run (from the second on), area and term: ``n_shared`` weeks
    with a value in both runs, ``scale`` the least-squares factor mapping the
    previous run's values onto this run's (sum(x*y) / sum(x*x), null when the
    previous values are all zero) and ``mean_abs_change``. Every point counts
    for its own run and as the earlier value of the next, so the runs meet in
    one aggregation, without a join; the points are dealt by area once.
    """
    value, none = F.col("value"), F.lit(None).cast("int")
    both = F.inline(F.array(
        F.struct(F.col("run_id"), value.alias("value"), none.alias("prev")),
        F.struct((F.col("run_id") + 1).alias("run_id"), none.alias("value"), value.alias("prev")),
    ))
    shared = (
        _term_points(points, fetches, terms, False).repartition("state").select("state", "term", "date", both)
        .groupBy("run_id", "state", "term", "date")
        .agg(F.max("value").cast("double").alias("value"), F.max("prev").cast("double").alias("prev"))
        .where(F.col("value").isNotNull() & F.col("prev").isNotNull())
    )
    sxx = F.sum(F.col("prev") * F.col("prev"))
    return shared.groupBy("run_id", "state", "term").agg(
        F.count(F.lit(1)).alias("n_shared"),
        F.when(sxx > 0, F.sum(F.col("value") * F.col("prev")) / sxx).alias("scale"),
        F.avg(F.abs(F.col("value") - F.col("prev"))).alias("mean_abs_change"),
    )
