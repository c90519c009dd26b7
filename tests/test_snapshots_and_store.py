"""Versioned store and snapshots: all-or-nothing publishing and exact round trips."""

from __future__ import annotations
from rowsmith.sources.store import TableStore


def test_unpublished_writes_stay_invisible_and_appends_add(spark, scratch):
    store = TableStore(spark, scratch + "/store")
    commit = store.begin()
    commit.write("t", spark.range(3))
    assert not store.has("t")
    commit.publish()
    assert store.read("t").count() == 3
    more = store.begin()
    more.append("t", spark.range(2))
    more.publish()
    assert store.read("t").count() == 5
    assert store.committed_versions() == {1, 2}
