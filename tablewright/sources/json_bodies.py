"""Landed JSON of any shape as a table whose columns come from the data.

Each body gives its records: the elements of an array, those of an object's first
list, the object itself, or one object a line. Nested objects are flattened, their
names joined by dots. All values are first written as cells, one row each, since the
columns are known only once every body is read. One aggregate over the cells then
finds the type that holds all values of a column, and the table is built from that.

Defined cases: numbers are kept as written, so none loses digits; of equal names in a
record the last counts; nulls and empty objects give no cell; a body that is no JSON,
nests too deep or holds a record that is no object is set aside with the reason.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = "record_pos int, column_name string, kind string, value string, items int, list string, reason string"


class Number(str):
    """A JSON number as written."""


def _no_json(name: str):
    raise ValueError(f"{name} is not JSON")


def _parsed(text: str):
    return json.loads(text, parse_int=Number, parse_float=Number, parse_constant=_no_json)


def _written(value) -> str:
    """JSON text of a value, numbers as they came."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(_written, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_written(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def records_of(body: str | None) -> list[dict]:
    """The records of a body; raises ValueError with the reason if it has none to offer."""
    try:
        found = _parsed(body or "")
    except ValueError:
        lines = [line for line in (body or "").split("\n") if line.strip()]
        try:
            found = [_parsed(line) for line in lines]
        except ValueError:
            found = None
        if not found or not all(isinstance(r, dict) for r in found):
            raise ValueError("no_json") from None
        return found
    if isinstance(found, dict):
        found = next((v for v in found.values() if isinstance(v, list)), [found])
    if not isinstance(found, list):
        raise ValueError("no_records")
    if not all(isinstance(r, dict) for r in found):
        raise ValueError("record_is_no_object")
    return found


def flattened(record: dict, before: str = "") -> dict:
    """{column name: value} of a record, without nulls."""
    out = {}
    for name, value in record.items():
        if isinstance(value, dict):
            out |= flattened(value, f"{before}{name}.")
        elif value is None:
            out.pop(before + name, None)
        else:
            out[before + name] = value
    return out


def _clean(text: str) -> str:
    """Half characters, which JSON can spell but no text can hold, become question marks."""
    return text.encode("utf-8", "replace").decode()


def _cells_of(body: str | None) -> list[tuple]:
    try:
        rows = [flattened(r) for r in records_of(body)]
    except (ValueError, RecursionError) as error:
        return [(None, None, None, None, None, None, str(error) if isinstance(error, ValueError) else "too_deep")]
    out = []
    for at, row in enumerate(rows):
        for name, v in row.items():
            cell = (("list", None, len(v), _clean(_written(v))) if isinstance(v, list) else ("number", str(v), None, None)
                    if isinstance(v, Number) else ("boolean", str(v).lower(), None, None) if isinstance(v, bool)
                    else ("text", _clean(v), None, None))
            out.append((at, _clean(name), *cell, None))
    return out


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in CELLS.split(", ")]
    kinds = [pa.int32() if c.endswith(" int") else pa.string() for c in CELLS.split(", ")]
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            rows, source = [], []
            for i, body in enumerate(part.column(2).to_pylist()):
                cells = _cells_of(body)
                rows += cells
                source += [i] * len(cells)
            columns = list(zip(*rows)) or [[]] * len(names)
            take = pa.array(source, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(take), part.column(1).take(take), *[pa.array(list(c), k) for c, k in zip(columns, kinds)]],
                [*batch.schema.names[:2], *names])


def cells(df: DataFrame, id_col: str, body_col: str) -> DataFrame:
    """(body, id, record_pos, column_name, kind, value, items, list, reason): a row for each value, or for an unreadable body.

    ``body`` numbers the rows of ``df``, so that bodies under one id stay apart.
    """
    rows = df.select(F.monotonically_increasing_id().alias("body"), F.col(id_col).cast("long").alias("id"), F.col(body_col).alias("text"))
    return rows.mapInArrow(_read, f"body long, id long, {CELLS}")


def column_types(found: DataFrame) -> dict[str, str]:
    """For each column the narrowest of BOOLEAN, BIGINT, DOUBLE and STRING that holds all its values."""
    digits = F.length(F.regexp_replace(F.regexp_replace("value", "[eE].*", ""), "^-?[0.]*|[.]", ""))
    fits = F.when(F.col("kind") == "boolean", 0).when(F.col("kind") != "number", 3).when(
        F.col("value").rlike("^-?[0-9]+$") & F.col("value").try_cast("bigint").isNotNull(), 1).when(
        (digits <= 15) & (F.abs(F.col("value").try_cast("double")) < float("inf")), 2).otherwise(3)
    # a long beside doubles must be exact as a double too
    wide = F.max(F.when(fits == 1, digits)) > 15
    rows = found.where("column_name is not null").groupBy("column_name").agg(
        F.min(fits).alias("low"), F.max(fits).alias("high"), F.coalesce(wide, F.lit(False)).alias("wide")).orderBy("column_name").collect()
    kinds = ["BOOLEAN", "BIGINT", "DOUBLE", "STRING"]
    return {r.column_name: "STRING" if (r.low == 0 < r.high) or (r.high == 2 and r.wide) else kinds[r.high] for r in rows}


def as_table(found: DataFrame, types: dict[str, str]) -> DataFrame:
    """One row a record with a column for each name; lists as JSON text. Names equal but for case get a number."""
    used, columns = {"id", "record_pos"}, []
    for name, kind in types.items():
        shown, n = name, 1
        while shown.lower() in used:
            n += 1
            shown = f"{name}_{n}"
        used.add(shown.lower())
        value = F.max(F.when(F.col("column_name") == name, F.coalesce("value", "list")))
        columns.append(value.cast(kind).alias(shown))
    rows = found.where("record_pos is not null").groupBy("body", "id", "record_pos")
    return (rows.agg(*columns) if columns else rows.count().drop("count")).drop("body")
