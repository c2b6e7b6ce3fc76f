"""Column expressions: the epidemiological calendar, seasons, labels and term text."""

from panelcast.functions.calendar import (
    epiweek_of,
    epiweek_start,
    epiweek_valid,
    season_of,
    weeks_in_epiyear,
)
from panelcast.functions.labels import (
    feature_label,
    lag_of_feature,
    lag_rule_label,
    lag_window_label,
)
from panelcast.functions.text import normalize_term, term_key

__all__ = [
    "epiweek_of",
    "epiweek_start",
    "epiweek_valid",
    "season_of",
    "weeks_in_epiyear",
    "feature_label",
    "lag_of_feature",
    "lag_rule_label",
    "lag_window_label",
    "normalize_term",
    "term_key",
]
