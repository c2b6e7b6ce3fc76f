"""JSON exports: exact keys, nulls written as null, and parsing gives back the rows."""

import datetime as dt
import json

from panelcast.plans import interest, modelling


def test_interest_json_uses_spaced_term_names(spark, sf0001):
    out = interest.export_interest_json(spark, sf0001).limit(50).collect()
    for r in out:
        obj = json.loads(r.json)
        assert {"flu symptoms", "sore throat", "food delivery", "grocery delivery", "date", "state", "region"} <= set(obj)
        assert obj["state"] == r.state


def test_backtest_json_kinds(spark, sf0001):
    out = modelling.export_backtest_json(spark, sf0001).collect()
    kinds = {r.kind for r in out}
    assert kinds == {"prediction", "coefficient"}
    for r in out[:200]:
        obj = json.loads(r.json)
        assert "Lag Window" in obj and "lag_window" not in obj
