"""The insight feed and the whole insight run over stored tables."""

from __future__ import annotations

import json

from conftest import data_dir
from tablewright.plans import insights


def test_feed_and_run_hold_every_trend(spark):
    folder = data_dir("sf0.001")
    facts = insights._facts(spark, folder)
    moving = {r.series_key: r.direction for r in facts["trends"].collect()}
    feed = insights.insight_feed(spark, folder).collect()
    assert [r["rank"] for r in feed] == list(range(1, len(feed) + 1))
    order = ["high", "medium", "low"]
    assert [order.index(r.priority) for r in feed] == sorted(order.index(r.priority) for r in feed)
    for p in order:
        assert {r.priority_count for r in feed if r.priority == p} <= {sum(r.priority == p for r in feed)}
    assert {r.title for r in feed if r.category == "trend"} == {
        f"{k} is {d}" for k, d in moving.items() if d in ("upward", "downward")}
    run = insights.full_insight_run(spark, folder).collect()
    trends = [r for r in run if r.section == "trends"]
    assert [r.item for r in sorted(trends, key=lambda r: r["rank"])] == sorted(moving)
    assert all(json.loads(r.detail)["direction"] == moving[r.item] for r in trends)
    assert {r.section for r in run} == {"summary", "trends", "anomalies", "root_causes", "recommendations"}
