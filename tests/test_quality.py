"""Reports on the feeds, on small tables made for the test."""

from feeds import feed
from rillet.operators import quality


def test_larger_feeds_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 20)
    large, small = feed(spark, ["x"] * 200, copies=[3, 3, 150]), feed(spark, ["1", "2"], copies=[1])
    found = quality.duplicate_deliveries({"large": large, "small": small, "empty": small.limit(0)})
    assert {tuple(r) for r in found.collect()} == {("large", 3, 3), ("large", 150, 2), ("small", 1, 2)}
    assert found.rdd.getNumPartitions() == 11 + 1
