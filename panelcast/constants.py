"""Defaults shared by the operators: term lists, lag rules, column names."""

from __future__ import annotations

# The eight search terms fetched for every area, in output column order.
TERMS: tuple[str, ...] = (
    "flu",
    "fever",
    "cough",
    "flu symptoms",
    "sore throat",
    "food delivery",
    "grocery delivery",
    "takeout",
)

# The five symptom terms that the models use, as column names.
SYMPTOM_COLUMNS: tuple[str, ...] = ("flu", "fever", "cough", "flu_symptoms", "sore_throat")

# Control terms that the combined panel keeps (grocery delivery is left out).
PANEL_CONTROLS: tuple[str, ...] = ("food_delivery", "takeout")

# Measures averaged per region and week: the illness rate, then the symptom terms.
MEASURES: tuple[str, ...] = ("wili",) + SYMPTOM_COLUMNS

# Lags in weeks and the expanding lag rules of the model grid.
LAGS: tuple[int, ...] = (1, 2, 3, 4)
LAG_RULES: tuple[tuple[int, ...], ...] = ((4,), (3, 4), (2, 3, 4), (1, 2, 3, 4))

# Default surveillance request window; 999999 only means open-ended.
FIRST_EPIWEEK = 200920
LAST_EPIWEEK = 999999

# Default as-of date of the trailing five-year interest window.
INTEREST_AS_OF = "2025-03-23"

TARGET = "wili_region_avg"


def term_column(term: str) -> str:
    """Column name of a term: spaces become underscores."""
    return term.strip().lower().replace(" ", "_")


def avg_column(measure: str) -> str:
    return f"{measure}_region_avg"


def lag_column(measure: str, k: int) -> str:
    return f"{measure}_region_avg_lag{k}"


def feature_columns(lags=LAGS, terms=SYMPTOM_COLUMNS) -> list[str]:
    """Lag features in model order: lags ascending, then terms in order."""
    return [lag_column(t, k) for k in lags for t in terms]
