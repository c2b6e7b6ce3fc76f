"""Readers with declared schemas over other landed formats, and stacking per-area wide tables."""

import datetime as dt

from panelcast.operators import interest as intr
from panelcast.operators import surveillance as surv
from panelcast.operators.regions import region_pairs
from panelcast.sources import tables


def test_json_responses_read_like_parquet(spark, sf0001, scratch):
    tables.responses(spark, sf0001).write.json(f"{scratch}/responses")
    from_json = tables.read_table(spark, f"{scratch}/responses", "ili_responses", fmt="json")
    a = surv.surveillance(from_json).collect()
    b = surv.surveillance(tables.responses(spark, sf0001)).collect()
    assert sorted(a) == sorted(b)


def test_region_map_from_json_lines_skips_blank_lines(spark, scratch):
    import os

    os.makedirs(f"{scratch}/map", exist_ok=True)
    with open(f"{scratch}/map/regions.json", "w") as fh:
        fh.write('{"region_id": 1, "states": ["CT", "ME", "CT"]}\n\n{"region_id": 2, "states": ["NJ"]}\n')
    pairs = region_pairs(tables.read_table(spark, f"{scratch}/map", "region_states", fmt="json"))
    assert sorted((r.region, r.state) for r in pairs.collect()) == [(1, "CT"), (1, "ME"), (2, "NJ")]


def test_stack_wide_fills_missing_terms(spark):
    d = dt.datetime(2024, 1, 7)
    ct = spark.createDataFrame([(d, 3.0, 5.0, "CT", 1)], "date timestamp_ntz, flu double, fever double, state string, region bigint")
    nj = spark.createDataFrame([(d, 4, "NJ", 2)], "date timestamp_ntz, flu int, state string, region bigint")
    out = intr.stack_wide([ct, nj], ("flu", "fever", "cough"))
    assert out.columns == ["date", "flu", "fever", "cough", "state", "region"]
    assert sorted((r.state, r.flu, r.fever, r.cough) for r in out.collect()) == [("CT", 3.0, 5.0, None), ("NJ", 4.0, None, None)]
