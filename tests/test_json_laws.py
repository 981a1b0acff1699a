"""JSON bodies of any shape. All bodies are made up for the tests."""

from __future__ import annotations

import json

import pytest
from tablewright.sources import json_bodies

BODIES = [
    ('[{"a": 1, "b": {"c": "x", "d": {}}}, {"a": 2.50, "A": null}]', [{"a": "1", "b.c": "x"}, {"a": "2.50"}]),
    ('{"meta": {"n": 1}, "data": [], "more": [{"a": 1}]}', []),
    ('{"error": "limit", "code": 429}', [{"error": "limit", "code": "429"}]),
    ('{"a": true}\n\n {"a": "é\\u0041"}\r\n', [{"a": True}, {"a": "éA"}]),
    ('{"a": 1, "a": 12345678901234567890}', [{"a": "12345678901234567890"}]),
    ('{"a": {"b": 1}, "a.b": 2}', [{"a.b": "2"}]),
    ('{"a": 1', "no_json"), ("", "no_json"), (None, "no_json"), ("7", "no_records"), ("[1, 2]", "record_is_no_object"),
    ('{"a": NaN}', "no_json"), ('{"data": [{"a": 1}, 3]}', "record_is_no_object"),
]


@pytest.mark.parametrize("body, expected", BODIES)
def test_records_of_a_body(body, expected):
    if isinstance(expected, str):
        with pytest.raises(ValueError, match=expected):
            json_bodies.records_of(body)
    else:
        assert [json_bodies.flattened(r) for r in json_bodies.records_of(body)] == expected


def test_cells_and_table_hold_every_value(spark):
    deep = "[" * 100_000
    bodies = [b for b, _ in BODIES] + [deep, '[{"x": [1, {"y": 2.0}], "half": "\\ud800"}, {"x": 3, "B": false, "b": 0.5}]']
    df = spark.createDataFrame([(i // 2, b) for i, b in enumerate(bodies)], "n long, body string").repartition(3)
    found = json_bodies.cells(df, "n", "body").cache()
    assert found.where("reason is not null").count() == 8
    types = json_bodies.column_types(found)
    assert types == {"a": "STRING", "a.b": "BIGINT", "b.c": "STRING", "code": "BIGINT", "error": "STRING", "x": "STRING",
                     "half": "STRING", "B": "BOOLEAN", "b": "DOUBLE"}
    table = json_bodies.as_table(found, types)
    assert len({c.lower() for c in table.columns}) == len(table.columns) == len(types) + 2
    rows = table.collect()
    assert len(rows) == 9 and sum(v is not None for r in rows for v in r[2:]) == found.where("reason is null").count()
    assert {r.x for r in rows} == {None, '[1,{"y":2.0}]', "3"}
