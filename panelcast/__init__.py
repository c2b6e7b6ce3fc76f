"""panelcast: weekly panel analytics on Spark.

Cleans and refreshes two weekly feeds (regional illness surveillance and
area-level search interest), aligns them on a region/area hierarchy and an
epidemiological calendar, builds lagged features and backtests an
expanding-window grid of linear models. Every operator is a plain function
from DataFrames to DataFrames, usable with ``DataFrame.transform``; nothing
runs at import time.
"""

__all__ = ["constants"]
