"""Labels of lag rules and features, as shown in published results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lag_rule_label(lags) -> Column:
    """Ascending lags as text, such as ``lag3+lag4``, from an array of ints."""
    return F.array_join(F.transform(F.array_sort(_col(lags)), lambda k: F.concat(F.lit("lag"), k.cast("string"))), "+")


def lag_window_label(min_lag, max_lag=4) -> Column:
    """``k-4 Weeks Before`` for a rule whose smallest lag is k, ``4 Weeks Before`` for lag 4 alone."""
    lo = _col(min_lag).cast("string")
    hi = F.lit(max_lag).cast("string") if not isinstance(max_lag, Column) else max_lag.cast("string")
    return F.when(lo == hi, F.concat(hi, F.lit(" Weeks Before"))).otherwise(
        F.concat(lo, F.lit("-"), hi, F.lit(" Weeks Before"))
    )


def feature_label(feature) -> Column:
    """Term of a feature name, with spaces for underscores and each word capitalised.

    ``sore_throat_region_avg_lag3`` gives ``Sore Throat``.
    """
    term = F.substring_index(_col(feature), "_region", 1)
    return F.initcap(F.regexp_replace(term, "_", " "))


def lag_of_feature(feature) -> Column:
    """Lag number at the end of a feature name, as an int."""
    return F.substring_index(_col(feature), "lag", -1).cast("int")
