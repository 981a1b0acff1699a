"""Known answers for score evaluation on small made-up rows."""

from __future__ import annotations

from tablewright.operators.evaluate import roc_curve


def test_roc_keeps_the_first_threshold_point(spark):
    """The first threshold lies on a line from the origin to the second, and stays."""
    rows = [("m", 0.9, 1), ("m", 0.8, 1), ("m", 0.7, 0), ("m", 0.6, 1), ("m", 0.5, 0)]
    df = spark.createDataFrame(rows, "model string, score double, actual int")
    found = roc_curve(df, ["model"], "actual", "score").orderBy("pos").collect()
    third = 1 / 3
    expected = [(0, 0), (0, third), (0, 2 * third), (0.5, 2 * third), (0.5, 1), (1, 1)]
    assert [(round(r.fpr, 9), round(r.tpr, 9)) for r in found] == [(round(a, 9), round(b, 9)) for a, b in expected]
    assert abs(found[0].auc - 5 / 6) < 1e-9
