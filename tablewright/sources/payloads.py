"""Landed credit-bureau API payloads: body classification, record extraction
and flattening, as column expressions on the JSON text.

Every body is handled on its own row, so the same transformation serves a
batch table and a stream of landed payloads. A body yields records when it
is a JSON array (its elements), a JSON object (the elements of its first
list-valued key in document order, else its ``report`` object), or JSON Lines
(several non-blank lines, each an object). Non-200 responses, error objects
and text that is not JSON are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_SCHEMA = (
    "applicant_ref string, bureau struct<name: string, score: double, inquiries_6m: double>, "
    "accounts array<struct<type: string, balance: double, past_due: boolean>>, "
    "flags array<string>, reported_at string"
)

FLAT_COLUMNS = ["payload_id", "record_pos", "applicant_ref", "bureau_name", "bureau_score", "inquiries_6m",
                "n_accounts", "total_balance", "past_due_accounts", "flags", "reported_at"]


def _valid(text: Column) -> Column:
    return F.try_parse_json(text).isNotNull()


def classify(df: DataFrame, body: str = "body", status: str = "http_status") -> DataFrame:
    """Add ``_kind`` (array, object, lines, or NULL) and ``_reason`` (why a body is
    quarantined, NULL when it is not)."""
    text = F.col(body)
    lines = F.filter(F.transform(F.split(text, "\n"), lambda s: F.trim(s)), lambda s: s != "")
    n_lines = F.size(lines)
    all_objects = F.forall(lines, lambda s: s.startswith("{") & _valid(s))
    is_lines = (n_lines >= 2) & all_objects
    first_alone = (n_lines >= 2) & _valid(F.get(lines, 0))
    single = ~is_lines & _valid(text) & ~first_alone
    start = F.substring(F.ltrim(text), 1, 1)
    entries = F.map_entries(F.from_json(text, "map<string,string>"))
    is_error = single & (start == "{") & F.exists(entries, lambda e: e["key"] == "error")
    kind = (F.when(is_lines, "lines").when(single & (start == "["), "array")
            .when(single & (start == "{"), "object"))
    reason = (F.when(F.col(status) != 200, "http_status").when(kind.isNull(), "unparseable")
              .when(is_error, "error_object"))
    return df.withColumn("_kind", kind).withColumn("_reason", reason)


def records(df: DataFrame, body: str = "body") -> DataFrame:
    """(…, record_pos, _record): the raw JSON text of each record of usable bodies."""
    text = F.col(body)
    entries = F.map_entries(F.from_json(text, "map<string,string>"))
    first_list = F.get(F.filter(entries, lambda e: F.ltrim(e["value"]).startswith("[")), 0)["value"]
    report = F.from_json(text, "map<string,string>")["report"]
    from_object = F.when(first_list.isNotNull(), F.from_json(first_list, "array<string>")) \
        .when(F.ltrim(report).startswith("{"), F.array(report))
    recs = (F.when(F.col("_kind") == "array", F.from_json(text, "array<string>"))
            .when(F.col("_kind") == "object", from_object)
            .when(F.col("_kind") == "lines",
                  F.filter(F.transform(F.split(text, "\n"), lambda s: F.trim(s)), lambda s: s != "")))
    usable = df.where(F.col("_reason").isNull())
    return usable.select("*", F.posexplode(F.coalesce(recs, F.array().cast("array<string>")))
                         .alias("record_pos", "_record"))


def flatten(df: DataFrame, body: str = "body") -> tuple[DataFrame, DataFrame]:
    """Flattened bureau records (one row per record) and the quarantine
    (payload_id, reason) of a payload table or stream."""
    classified = classify(df, body)
    quarantine = classified.where(F.col("_reason").isNotNull()).select(
        "payload_id", F.col("_reason").alias("reason"))
    rec = records(classified, body)
    parsed = rec.select("payload_id", F.col("record_pos").cast("int").alias("record_pos"),
                        F.from_json("_record", RECORD_SCHEMA).alias("r"))
    accounts = F.coalesce(F.col("r.accounts"), F.array())
    flat = parsed.select(
        "payload_id", "record_pos",
        F.trim(F.col("r.applicant_ref")).try_cast("long").alias("applicant_ref"),
        F.col("r.bureau.name").alias("bureau_name"),
        F.col("r.bureau.score").cast("int").alias("bureau_score"),
        F.col("r.bureau.inquiries_6m").cast("int").alias("inquiries_6m"),
        F.size(accounts).cast("int").alias("n_accounts"),
        F.aggregate(accounts, F.lit(0.0), lambda acc, a: acc + F.coalesce(a["balance"], F.lit(0.0)))
        .alias("total_balance"),
        F.size(F.filter(accounts, lambda a: F.coalesce(a["past_due"], F.lit(False)))).cast("int")
        .alias("past_due_accounts"),
        F.col("r.flags").alias("flags"),
        F.try_to_timestamp(F.col("r.reported_at")).alias("reported_at"),
    )
    return flat, quarantine


def latest_reports(flat: DataFrame) -> DataFrame:
    """One row per applicant: the report with the latest ``reported_at`` (none is
    oldest), then the greatest payload and position."""
    cols = ["bureau_name", "bureau_score", "inquiries_6m", "total_balance", "past_due_accounts", "reported_at"]
    newest = F.max_by(F.struct(*cols), F.struct("reported_at", "payload_id", "record_pos"))
    return flat.where(F.col("applicant_ref").isNotNull()).groupBy("applicant_ref").agg(newest.alias("_r")) \
        .select("applicant_ref", "_r.*")
