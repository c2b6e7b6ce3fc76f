"""Versions of the interest table, and surveillance tables restored as of past issues."""

import pytest
from panelcast.plans.interest import interest_versions, refresh_interest
from panelcast.sources import tables, versions


def rows(df):
    return sorted(map(repr, df.collect()))


def test_versions_are_kept_read_restored_and_dropped(spark, sf0001, scratch):
    listed = interest_versions(spark, sf0001, scratch, keep=2).orderBy("version").collect()
    base = f"{scratch}/interest"
    final = refresh_interest(spark, sf0001)
    assert len(listed) == 2 and listed[1].n_rows == listed[0].n_rows + listed[1].n_added
    assert rows(versions.read_version(spark, base)) == rows(final.select(versions.read_version(spark, base).columns))
    earlier = versions.read_version(spark, base, listed[0].version)
    expected = rows(earlier)
    assert len(expected) == listed[0].n_rows == earlier.select("state", "date").distinct().count()
    versions.restore_version(spark, base, listed[0].version)
    assert rows(versions.read_version(spark, base)) == expected
    lost = earlier.limit(0)
    assert versions.add_version(lost, base, 9) == 0
    versions.add_version(earlier.limit(1), base, 9, keep=1)
    assert rows(earlier) == expected  # a reader that began before its version was dropped
    assert versions.list_versions(spark, base).count() == 1
    with pytest.raises(ValueError):
        versions.restore_version(spark, base, listed[0].version)
