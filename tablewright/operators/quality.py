"""Data quality: consistency checks, type mixing, interquartile outliers,
problem lists, the 0–100 quality score, rule suggestion and rule validation.

Per-column statistics are computed in one fused pass and come back as a
table of at most one row per column; those few rows are the only thing read
on the Spark driver, to build the row-level predicates of the next pass.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import (
    DECIMAL_PATTERN,
    ISO_DATE_PATTERN,
    ISO_DATETIME_PATTERN,
    as_text,
    columns_of,
    parse_decimal,
    parse_iso_timestamp,
)
from tablewright.operators.profile import distinct_rows, missing_counts, moments
from tablewright.operators.stats import quantiles

# Name fragments that mark a column's meaning for the consistency checks
AGE_WORDS = ("age",)
MONEY_WORDS = ("price", "cost", "salary", "income")
PERCENT_WORDS = ("percent", "rate", "ratio")


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """(column_name, n, q1, q3, iqr, lower, upper) over each column's non-null values."""
    q = quantiles(df, columns, [0.25, 0.75])
    counts = df.agg(*[F.count(c).alias(c) for c in columns])
    n = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in columns])))
    return n.join(q, "column_name", "left").select(
        "column_name", "n",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"),
        (F.col("q")[1] - F.col("q")[0]).alias("iqr"),
        (F.col("q")[0] - k * (F.col("q")[1] - F.col("q")[0])).alias("lower"),
        (F.col("q")[1] + k * (F.col("q")[1] - F.col("q")[0])).alias("upper"),
    )


def fence_map(fences: DataFrame) -> dict[str, dict]:
    """Per-column fences as a small dict (one entry per column)."""
    return {r["column_name"]: r.asDict() for r in fences.collect()}


def consistency_checks(df: DataFrame, now: Column | None = None) -> DataFrame:
    """(column_name, check, violations) for each check that some row violates.

    ``df`` is the table as loaded: NaN never violates, −Infinity never
    violates, +Infinity counts as above any upper limit.
    """
    now = now if now is not None else F.current_timestamp()
    checks: list[tuple[str, str, Column]] = []
    for c in columns_of(df, "numeric"):
        x = F.col(c).cast("double")
        low = (x < 0) & ~F.isnan(x) & (x != float("-inf"))
        above_120 = (x > 120) & ~F.isnan(x)
        above_100 = (x > 100) & ~F.isnan(x)
        name = c.lower()
        if any(w in name for w in AGE_WORDS):
            checks += [(c, "negative_age", low), (c, "age_over_120", above_120)]
        if any(w in name for w in MONEY_WORDS):
            checks.append((c, "negative_value", low))
        if any(w in name for w in PERCENT_WORDS):
            checks += [(c, "over_100_percent", above_100), (c, "negative_percent", low)]
    for c in columns_of(df, "datetime"):
        checks.append((c, "future_date", F.col(c).cast("timestamp") > now))
    if not checks:
        return df.sparkSession.createDataFrame([], "column_name string, check string, violations long")
    wide = df.agg(*[F.sum(F.when(cond, 1).otherwise(0)).alias(f"_v{i}")
                    for i, (_, _, cond) in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(chk).alias("check"),
                 F.coalesce(F.col(f"_v{i}"), F.lit(0)).cast("long").alias("violations"))
        for i, (c, chk, _) in enumerate(checks)
    ])
    return wide.select(F.inline(rows)).where("violations > 0")


def mixed_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """How many trimmed values of each text column read as number, ISO
    timestamp, boolean or only text; ``mixed`` when two kinds occur."""
    columns = list(columns or columns_of(df, "categorical"))
    aggs = []
    for i, c in enumerate(columns):
        v = F.trim(F.col(c))
        is_num = v.rlike(DECIMAL_PATTERN)
        is_ts = ~is_num & parse_iso_timestamp(v).isNotNull()
        is_bool = ~is_num & ~is_ts & F.lower(v).isin("true", "false")
        present = F.col(c).isNotNull()
        aggs += [
            F.count_if(present & is_num).alias(f"_n{i}"),
            F.count_if(present & is_ts).alias(f"_t{i}"),
            F.count_if(present & is_bool).alias(f"_b{i}"),
            F.count_if(present & ~is_num & ~is_ts & ~is_bool).alias(f"_x{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_number"),
                 F.col(f"_t{i}").alias("n_timestamp"), F.col(f"_b{i}").alias("n_boolean"),
                 F.col(f"_x{i}").alias("n_text"))
        for i, c in enumerate(columns)
    ])
    out = wide.select(F.inline(rows))
    kinds = sum((F.col(k) > 0).cast("int") for k in ("n_number", "n_timestamp", "n_boolean", "n_text"))
    return out.withColumn("mixed", kinds >= 2)


def outlier_report(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                   min_count: int = 10, samples: int = 10) -> DataFrame:
    """Interquartile outliers per column with at least ``min_count`` values and
    non-zero iqr: fences, count, share, extremes and the smallest distinct values."""
    fences = fence_map(iqr_fences(df, columns, k))
    keep = [c for c in columns
            if fences[c]["n"] >= min_count and fences[c]["iqr"] not in (None, 0.0)]
    spark = df.sparkSession
    schema = ("column_name string, lower double, upper double, count long, pct double, "
              "min_outlier double, max_outlier double, samples array<double>")
    if not keep:
        return spark.createDataFrame([], schema)
    long = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
                 F.lit(fences[c]["lower"]).alias("lower"), F.lit(fences[c]["upper"]).alias("upper"))
        for c in keep
    ])
    out = (df.select(F.inline(long))
           .where(F.col("value").isNotNull() & ((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))))
    per_col = out.groupBy("column_name").agg(F.count("*").alias("count"), F.min("value").alias("min_outlier"),
                                             F.max("value").alias("max_outlier"))
    w = Window.partitionBy("column_name").orderBy("value")
    smallest = (out.select("column_name", "value").distinct()
                .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= samples)
                .groupBy("column_name")
                .agg(F.transform(F.array_sort(F.collect_list(F.struct("_r", "value"))),
                                 lambda s: s["value"]).alias("samples")))
    base = spark.createDataFrame(
        [(c, i, float(fences[c]["lower"]), float(fences[c]["upper"]), int(fences[c]["n"]))
         for i, c in enumerate(keep)],
        "column_name string, _pos int, lower double, upper double, _n long")
    j = base.join(per_col, "column_name", "left").join(smallest, "column_name", "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return j.orderBy("_pos").select(
        "column_name", "lower", "upper", cnt.alias("count"),
        F.round(100.0 * cnt / F.col("_n"), 2).alias("pct"),
        "min_outlier", "max_outlier",
        F.coalesce(F.col("samples"), F.array().cast("array<double>")).alias("samples"),
    )


def outside_fences(fences: dict[str, dict], columns: Sequence[str]) -> Column:
    """Row predicate: some column's value lies outside its fences."""
    conds = [
        (F.col(c) < F.lit(fences[c]["lower"])) | (F.col(c) > F.lit(fences[c]["upper"]))
        for c in columns if fences.get(c) and fences[c]["q1"] is not None
    ]
    if not conds:
        return F.lit(False)
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return F.coalesce(out, F.lit(False))


def iqr_anomaly_pct(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> float:
    """Share (percent) of rows complete in all ``columns`` having some value
    outside that column's fences computed over those complete rows."""
    complete = df.dropna(subset=list(columns))
    fences = fence_map(iqr_fences(complete, columns, k))
    row = complete.agg(F.count("*").alias("n"),
                       F.count_if(outside_fences(fences, columns)).alias("out")).first()
    return 100.0 * row["out"] / row["n"] if row["n"] else 0.0


def quality_score(df: DataFrame, anomaly_pct: float | None = None, now: Column | None = None,
                  raw: DataFrame | None = None) -> DataFrame:
    """0–100 score from missing cells, duplicate rows, anomalous rows and
    consistency issues. ``df`` has NaN/±Infinity already nulled; ``raw`` is the
    table as loaded for the consistency checks (defaults to ``df``)."""
    numeric = columns_of(df, "numeric")
    m = missing_counts(df).agg(F.first("rows").alias("rows"), F.sum("missing").alias("missing")).first()
    rows, missing = int(m["rows"] or 0), int(m["missing"] or 0)
    cells = rows * len(df.columns)
    missing_pct = 100.0 * missing / cells if cells else 0.0
    dup_pct = 100.0 * (rows - distinct_rows(df)) / rows if rows else 0.0
    if anomaly_pct is None:
        anomaly_pct = iqr_anomaly_pct(df, numeric)
    issues = consistency_checks(raw if raw is not None else df, now).count()
    score = 100.0 - min(30.0, 2 * missing_pct) - min(20.0, 2 * dup_pct) - min(20.0, anomaly_pct) \
        - min(30.0, 5.0 * issues)
    score = max(0.0, min(100.0, score))
    return df.sparkSession.createDataFrame(
        [(score, missing_pct, dup_pct, float(anomaly_pct), int(issues))],
        "score double, missing_pct double, duplicate_pct double, anomaly_pct double, issues int")


def auto_generate_rules(df: DataFrame) -> DataFrame:
    """Suggested rules: non_null where complete, padded range for numbers,
    unique where every row holds its own non-null value."""
    from tablewright.operators.profile import text_long
    numeric = columns_of(df, "numeric")
    miss = missing_counts(df)
    distinct = text_long(df, df.columns).distinct().groupBy("column_name").agg(F.count("*").alias("d"))
    base = miss.join(distinct, "column_name", "left")
    non_null = base.where("missing = 0").select(
        "column_name", F.lit("non_null").alias("rule_type"),
        F.lit(None).cast("double").alias("min_val"), F.lit(None).cast("double").alias("max_val"))
    unique = base.where(F.coalesce(F.col("d"), F.lit(0)) == F.col("rows")).select(
        "column_name", F.lit("unique").alias("rule_type"),
        F.lit(None).cast("double").alias("min_val"), F.lit(None).cast("double").alias("max_val"))
    out = non_null.unionByName(unique)
    if numeric:
        mom = moments(df, numeric).where("n > 0")
        spread = F.col("max") - F.col("min")
        pad = F.when(spread == 0, 1.0).otherwise(0.1 * spread)
        rng = mom.select("column_name", F.lit("range").alias("rule_type"),
                         (F.col("min") - pad).alias("min_val"), (F.col("max") + pad).alias("max_val"))
        out = out.unionByName(rng)
    return out


@dataclass(frozen=True)
class Rule:
    """One validation rule as stored in the rules table."""
    rule_id: str
    column_name: str
    rule_type: str
    min_val: float | None = None
    max_val: float | None = None
    regex_pattern: str | None = None
    allowed_values: tuple[str, ...] | None = None
    expected_type: str | None = None


def rules_from_table(rules: DataFrame, table_name: str) -> list[Rule]:
    """Read the (small, fixed) rules table for one target table."""
    out = []
    for r in rules.where(F.col("table_name") == table_name).orderBy("rule_id").collect():
        allowed = r["allowed_values"]
        out.append(Rule(r["rule_id"], r["column_name"], r["rule_type"], r["min_val"], r["max_val"],
                        r["regex_pattern"], tuple(allowed) if allowed is not None else None,
                        r["expected_type"]))
    return out


def _runnable(pattern: str | None) -> str | None:
    """The pattern as the engine that runs it writes named groups; None if it is not valid there or in Python."""
    try:
        re.compile(pattern or "(")
        java = re.sub(r"\(\?P=(\w+)\)", r"\\k<\1>", pattern.replace("(?P<", "(?<"))
        SparkSession.active().sql("SELECT '' RLIKE :p", args={"p": f"^(?:{java})"}).collect()
    except (re.error, PySparkException):
        return None
    return java


#: Texts that read as a truth value, in any case.
BOOLEAN_TEXTS = ["true", "false", "yes", "no", "t", "f", "y", "n", "1", "0"]


def _repeated(column: str) -> str:
    return f"_repeated_{column}"


def with_repeats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mark the rows whose value in each column occurs more than once; nulls count as one value.

    Values are counted before they are shuffled and only repeated ones are joined back,
    so no task has to hold the rows of a frequent value."""
    for c in dict.fromkeys(columns):
        often = df.groupBy(c).count().where("count > 1").select(F.col(c).alias("_often"), F.lit(True).alias("_marked"))
        df = df.join(often, df[c].eqNullSafe(often["_often"]), "left").withColumn(
            _repeated(c), F.coalesce("_marked", F.lit(False))).drop("_often", "_marked")
    return df


def _violation(df: DataFrame, rule: Rule) -> Column:
    """Row predicate: this row violates the rule (never NULL). Nothing violates a
    rule of unknown type or one without the parameter it needs. Rules of type
    'unique' need the marks of ``with_repeats``; a value of type 'string' is one
    stored as text."""
    if rule.column_name not in df.columns:
        return F.lit(True)
    c = F.col(rule.column_name)
    dtype = df.schema[rule.column_name].dataType
    kind = rule.rule_type
    if kind == "non_null":
        cond = c.isNull()
    elif kind == "range":
        x = parse_decimal(c) if isinstance(dtype, T.StringType) else c.cast("double")
        cond = F.lit(False)
        if rule.min_val is not None:
            cond = cond | (x < F.lit(rule.min_val))
        if rule.max_val is not None:
            cond = cond | (x > F.lit(rule.max_val))
    elif kind == "unique":
        cond = F.col(_repeated(rule.column_name))
    elif kind == "regex":
        pattern = _runnable(rule.regex_pattern)
        if pattern is None:
            return F.lit(False)
        cond = c.isNotNull() & ~as_text(df, rule.column_name).rlike(f"^(?:{pattern})")
    elif kind == "allowed_values":
        if rule.allowed_values is None:
            return F.lit(False)
        allowed = list(rule.allowed_values)
        cond = c.isNotNull() & ~as_text(df, rule.column_name).isin(allowed)
    elif kind == "type":
        text = as_text(df, rule.column_name)
        if rule.expected_type == "numeric":
            ok = F.trim(text).rlike(DECIMAL_PATTERN)
        elif rule.expected_type == "datetime":
            ok = F.trim(text).rlike(ISO_DATE_PATTERN) | F.trim(text).rlike(ISO_DATETIME_PATTERN)
            ok = ok & parse_iso_timestamp(text).isNotNull()
        elif rule.expected_type == "boolean":
            ok = F.lower(F.trim(text)).isin(BOOLEAN_TEXTS)
        elif rule.expected_type == "string":
            ok = F.lit(isinstance(dtype, T.StringType))
        else:
            ok = F.lit(True)
        cond = c.isNotNull() & ~ok
    else:
        return F.lit(False)
    return F.coalesce(cond, F.lit(False))


def validate(df: DataFrame, rules: Sequence[Rule], id_column: str,
             samples: int = 5) -> tuple[DataFrame, DataFrame]:
    """Check every rule in one pass over the table.

    Returns the per-rule report (rule_id, column_name, rule_type,
    violating_count, violating_pct, passed, sample_ids) and the quarantine:
    violating rows with the ids of the rules they break.
    """
    marked = with_repeats(df, [r.column_name for r in rules if r.rule_type == "unique" and r.column_name in df.columns])
    flags = marked.select(*df.columns, *[_violation(df, r).alias(f"_r{i}") for i, r in enumerate(rules)])
    flags = flags.select("*", F.filter(
        F.array(*[F.when(F.col(f"_r{i}"), F.lit(r.rule_id)) for i, r in enumerate(rules)]),
        lambda x: x.isNotNull()).alias("broken_rules"))
    flags = flags.cache()
    counts = flags.agg(F.count("*").alias("_rows"),
                       *[F.count_if(F.col(f"_r{i}")).alias(f"_c{i}") for i in range(len(rules))])
    per_rule = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.column_name).alias("column_name"),
                 F.lit(r.rule_type).alias("rule_type"), F.col(f"_c{i}").alias("violating_count"))
        for i, r in enumerate(rules)])))
    ids = flags.select(id_column, F.explode("broken_rules").alias("rule_id")).distinct()
    w = Window.partitionBy("rule_id").orderBy(id_column)
    sample = (ids.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= samples)
              .groupBy("rule_id").agg(F.array_sort(F.collect_list(id_column)).alias("sample_ids")))
    report = per_rule.join(sample, "rule_id", "left").select(
        "rule_id", "column_name", "rule_type", "violating_count",
        F.round(100.0 * F.col("violating_count") / F.col("_rows"), 2).alias("violating_pct"),
        (F.col("violating_count") == 0).alias("passed"),
        F.coalesce(F.col("sample_ids"), F.array().cast(T.ArrayType(df.schema[id_column].dataType)))
        .alias("sample_ids"),
    ).orderBy("rule_id")
    quarantine = flags.where(F.size("broken_rules") > 0).select(*df.columns, "broken_rules")
    return report, quarantine


def rules_passed(df: DataFrame, rules: Sequence[Rule]) -> list[bool]:
    """Whether no row violates each rule: one pass for the rules on single rows, and
    counts per value, combined before they are shuffled, for uniqueness."""
    unique = [r for r in rules if r.rule_type == "unique" and r.column_name in df.columns]
    single = [r for r in rules if r not in unique]
    broken = df.agg(F.lit(0), *[F.count_if(_violation(df, r)) for r in single]).first()[1:]
    passed = {r.rule_id: n == 0 for r, n in zip(single, broken)}
    for r in unique:
        passed[r.rule_id] = (df.groupBy(r.column_name).count().agg(F.max("count")).first()[0] or 0) <= 1
    return [passed[r.rule_id] for r in rules]


def pass_rate(report: DataFrame) -> float:
    """100 × passed rules / rules, 2 dp; 100 when there are no rules."""
    row = report.agg(F.count("*").alias("n"), F.count_if("passed").alias("p")).first()
    return round(100.0 * row["p"] / row["n"], 2) if row["n"] else 100.0


def detect_problems(df: DataFrame, order_by: Sequence[str], first_n: int = 100,
                    date_share: float = 0.8, k: float = 1.5) -> DataFrame:
    """Cleaning problems: missing values, duplicate rows, interquartile outliers,
    constant columns and text columns whose leading values are dates."""
    from tablewright.operators.profile import text_long
    spark = df.sparkSession
    numeric = columns_of(df, "numeric")
    text = columns_of(df, "categorical")
    miss = missing_counts(df).cache()
    rows = miss.first()["rows"]
    out = miss.where("missing > 0").select(
        F.lit("missing").alias("kind"), "column_name", F.col("missing").alias("affected"))
    dup = rows - distinct_rows(df)
    if dup > 0:
        out = out.unionByName(spark.createDataFrame([("duplicates", None, dup)],
                                                    "kind string, column_name string, affected long"))
    fences = fence_map(iqr_fences(df, numeric, k))
    keep = [c for c in numeric if fences[c]["n"] >= 1 and fences[c]["iqr"] not in (None, 0.0)]
    if keep:
        counts = df.agg(*[F.count_if((F.col(c) < fences[c]["lower"]) | (F.col(c) > fences[c]["upper"]))
                          .alias(c) for c in keep])
        outl = counts.select(F.inline(F.array(*[
            F.struct(F.lit("outliers").alias("kind"), F.lit(c).alias("column_name"),
                     F.col(c).cast("long").alias("affected")) for c in keep]))).where("affected > 0")
        out = out.unionByName(outl)
    distinct = text_long(df, df.columns).distinct().groupBy("column_name").agg(F.count("*").alias("d"))
    const = miss.join(distinct, "column_name", "left").where(F.coalesce(F.col("d"), F.lit(0)) <= 1).select(
        F.lit("constant").alias("kind"), "column_name", F.lit(None).cast("long").alias("affected"))
    out = out.unionByName(const)
    if text:
        long = text_long(df, text, by=order_by)
        w = Window.partitionBy("column_name").orderBy(*order_by)
        first = long.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= first_n)
        share = first.groupBy("column_name").agg(
            F.avg(parse_iso_timestamp("value").isNotNull().cast("double")).alias("share"))
        dates = share.where(F.col("share") > date_share).select(
            F.lit("datetime_text").alias("kind"), "column_name", F.lit(None).cast("long").alias("affected"))
        out = out.unionByName(dates)
    return out.select("kind", "column_name", "affected",
                      F.round(100.0 * F.col("affected") / F.lit(rows), 2).alias("pct"))
