"""Cleaning jobs over the loan applications and KPI readings tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import parse_decimal, parse_timestamp_formats
from tablewright.operators import dedup, encode, impute, outliers, scale
from tablewright.operators.stats import content_order
from tablewright.plans.common import CLEAN_APPLICATIONS_SQL
from tablewright.session import fresh_path
from tablewright.sources import versions
from tablewright.sources.tables import APPLICATION_COLUMNS, applications, kpi_readings

ORDER = ["loaded_at", "application_id"]
IDS = ["application_id", "loaded_at"]


def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct applications row."""
    return dedup.dedup_exact(applications(spark, data_dir, clean=False))


def latest_application_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded record per application merged into a current table.

    The table lives under the shared folder; the load is merged twice to
    show that a rerun adds nothing, and the current table is returned.
    """
    raw = applications(spark, data_dir, clean=False)
    table = fresh_path(spark, "current_applications")
    versions.upsert_latest(spark, table, raw, ["application_id"], "loaded_at")
    versions.upsert_latest(spark, table, raw, ["application_id"], "loaded_at")
    return versions.read_current(spark, table)


def rows_removed_by_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a keep-latest deduplication on application_id removes."""
    raw = applications(spark, data_dir, clean=False)
    return dedup.removed_by_keep_latest(raw, ["application_id"], "loaded_at")


def preview_page(spark: SparkSession, data_dir: str, page: int = 3, per_page: int = 100) -> DataFrame:
    """One page of applications in load order, with 0-based positions."""
    if per_page not in (50, 100, 500):
        raise ValueError("per_page must be 50, 100 or 500")
    raw = applications(spark, data_dir, clean=False)
    start = (page - 1) * per_page
    rows = raw.orderBy(*ORDER).offset(start).limit(per_page)
    pos = F.row_number().over(Window.orderBy(*ORDER)) - 1 + start
    return rows.select(pos.cast("long").alias("row_pos"), *APPLICATION_COLUMNS)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Uniform sample of n rows without replacement (all rows when fewer).

    Each row's number is a seeded hash of its content, however the table is split; the
    n smallest are kept. Copies share a number, of which any may be kept. Each task keeps
    at most n candidates, so memory is bounded by n, not the table.
    """
    raw = applications(spark, data_dir, clean=False)
    return raw.orderBy(*content_order(raw, seed)).limit(n)


def impute_default_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median for numeric columns, most frequent value for text and boolean columns."""
    return impute.fill_defaults(applications(spark, data_dir), numeric="median", other="mode")


def impute_preview_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells a median fill of age and income would change."""
    return impute.fill_changes(applications(spark, data_dir), IDS, ["age", "income"], "median")


def group_impute_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomes filled with the branch median, then the overall median."""
    df = applications(spark, data_dir).select(*IDS, "branch_code", "income")
    return impute.group_median_fill(df, "income", "branch_code")


BY_CATEGORY_NUMERIC = ["age", "income", "credit_score", "loan_amount", "term_months", "employment_years",
                       "dti_ratio", "interest_rate"]


def impute_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with a known outcome, their gaps filled from the same category."""
    df = applications(spark, data_dir).where(F.col("defaulted").isNotNull()).select(
        "application_id", "loaded_at", "category", "employer", "city", *BY_CATEGORY_NUMERIC, "defaulted")
    return impute.group_fill(df, "category", BY_CATEGORY_NUMERIC, ["employer", "city"])


COLUMN_CHOICES = {
    "credit_score": "drop", "interest_rate": "ffill", "dti_ratio": "bfill", "age": "mean", "income": "mean",
    "loan_amount": "median", "term_months": "median", "employment_years": "constant", "employer": "constant",
    "city": "mode", "category": "mode", "channel": "mode"}


def impute_column_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications filled by the treatment chosen for each column, in load order."""
    doubles = {c: F.col(c).cast("double") for c in BY_CATEGORY_NUMERIC}
    df = applications(spark, data_dir).withColumns(doubles).select(*IDS, *COLUMN_CHOICES)
    return impute.fill_by_choice(df, ["loaded_at", "application_id"], strategies=COLUMN_CHOICES, skip=IDS)


def drop_sparse_columns_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with over half missing dropped, then rows with over 20 % missing;
    NaN/±Infinity count as missing but kept values are unchanged."""
    return impute.drop_sparse(applications(spark, data_dir, clean=False), 0.5, 0.2)


def coerce_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed-in amounts and birth dates converted; failure counts stored alongside."""
    raw = applications(spark, data_dir, clean=False)
    out = raw.select(*IDS, "requested_amount_text", "birth_date_text",
                     parse_decimal("requested_amount_text").alias("requested_amount"),
                     parse_timestamp_formats("birth_date_text").cast("timestamp_ntz").alias("birth_date"))
    failures = out.agg(
        F.count_if(F.col("requested_amount_text").isNotNull() & F.col("requested_amount").isNull())
        .alias("requested_amount"),
        F.count_if(F.col("birth_date_text").isNotNull() & F.col("birth_date").isNull()).alias("birth_date"),
    ).select(F.inline(F.array(
        F.struct(F.lit("requested_amount").alias("column_name"), F.col("requested_amount").alias("failed")),
        F.struct(F.lit("birth_date").alias("column_name"), F.col("birth_date").alias("failed")))))
    failures.write.parquet(fresh_path(spark, "conversion_failures"))
    return out.select(*IDS, "requested_amount", "birth_date")


def signed_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed log of income, signed square root of loan amount, reciprocal debt ratio."""
    df = applications(spark, data_dir)
    return df.select(*IDS, scale.signed_log("income").alias("income_log"),
                     scale.signed_sqrt("loan_amount").alias("loan_amount_sqrt"),
                     scale.reciprocal("dti_ratio").alias("dti_reciprocal"))


def iqr_cap_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income and loan amount clamped to their interquartile fences."""
    df = applications(spark, data_dir).select(*IDS, "income", "loan_amount")
    return outliers.iqr_cap(df, ["income", "loan_amount"])


def iqr_drop_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows outside the fences of income, loan amount, credit score, in turn."""
    raw = applications(spark, data_dir, clean=False)
    return outliers.iqr_drop_sequential(raw, ["income", "loan_amount", "credit_score"])


def zscore_cap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit score and age clamped to three standard deviations."""
    df = applications(spark, data_dir).select(*IDS, "credit_score", "age")
    return outliers.zscore_cap(df, ["credit_score", "age"], 3.0)


def zscore_drop_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond three standard deviations of credit score, then of age."""
    raw = applications(spark, data_dir, clean=False)
    return outliers.zscore_drop_sequential(raw, ["credit_score", "age"], 3.0)


def onehot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators for category and channel in long form, the first value of each dropped."""
    df = applications(spark, data_dir, clean=False)
    return encode.onehot_long(df, ["category", "channel"], keep=IDS)


ONEHOT_ENCODE_SQL = """
WITH long AS (SELECT application_id, loaded_at, 'category' AS column_name, category AS own FROM loan_applications
              UNION ALL SELECT application_id, loaded_at, 'channel', channel FROM loan_applications),
v AS (SELECT DISTINCT column_name, own AS value FROM long WHERE own IS NOT NULL),
kept AS (SELECT * FROM v WHERE value <> (SELECT min(value) FROM v AS o WHERE o.column_name = v.column_name))
SELECT application_id, loaded_at, column_name, value, coalesce(own = value, false)::INTEGER AS indicator
FROM long JOIN kept USING (column_name)
"""


def ordinal_encode_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """City codes numbered by first appearance in load order; missing city −1."""
    df = applications(spark, data_dir, clean=False).select(*IDS, "city")
    return encode.ordinal_first_seen(df, "city", ORDER, "city_code").select(*IDS, "city", "city_code")


def frequency_encode_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch code replaced by its row count and its share of non-missing rows."""
    df = applications(spark, data_dir, clean=False).select(*IDS, "branch_code")
    return encode.frequency_encode(df, "branch_code", "branch_count", "branch_freq") \
        .select(*IDS, "branch_code", "branch_count", "branch_freq")


def target_mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and status replaced by the mean default rate of their value."""
    df = applications(spark, data_dir, clean=False).select(*IDS, "category", "status", "defaulted")
    df = encode.target_mean_encode(df, "category", "defaulted", "category_te")
    df = encode.target_mean_encode(df, "status", "defaulted", "status_te")
    return df.select(*IDS, "category_te", "status_te")


def scale_numeric(spark: SparkSession, data_dir: str, method: str = "standard") -> DataFrame:
    """Age, credit score, loan amount and debt ratio scaled after median filling."""
    cols = ["age", "credit_score", "loan_amount", "dti_ratio"]
    df = applications(spark, data_dir).select(*IDS, *cols)
    return scale.scale(df, cols, method)


def forward_fill_kpi_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing KPI values filled from the previous reading of the same series."""
    df = kpi_readings(spark, data_dir)
    return impute.forward_fill(df, "value", ["series_key"], ["reading_date", "ingested_at", "reading_id"])


_ALL = ", ".join(APPLICATION_COLUMNS)

# dedup_exact_rows: distinct rows over all columns
DEDUP_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM loan_applications"

# latest_application_records: the latest loaded row of each application
LATEST_APPLICATION_RECORDS_SQL = """
SELECT * FROM loan_applications
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY loaded_at DESC) = 1
"""

# rows_removed_by_dedup: every row but the latest of each application
ROWS_REMOVED_BY_DEDUP_SQL = f"""
SELECT {_ALL} FROM (
  SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY loaded_at DESC) AS rn
  FROM loan_applications) WHERE rn > 1
"""

# preview_page: positions 200..299 in load order
PREVIEW_PAGE_SQL = f"""
SELECT row_pos, {_ALL} FROM (
  SELECT (row_number() OVER (ORDER BY loaded_at, application_id) - 1)::BIGINT AS row_pos, *
  FROM loan_applications) WHERE row_pos >= 200 AND row_pos < 300
"""

_NUMERIC_ALL = ["application_id", "age", "income", "credit_score", "loan_amount", "term_months",
                "employment_years", "dti_ratio", "interest_rate", "defaulted"]
_TEXT = ["branch_code", "applicant_name", "employer", "city", "category", "status", "channel",
         "requested_amount_text", "birth_date_text", "notes"]


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM clean WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} ASC LIMIT 1)")


# impute_default_strategies: medians for numbers, modes for text and booleans
IMPUTE_DEFAULT_STRATEGIES_SQL = f"""
WITH clean AS ({CLEAN_APPLICATIONS_SQL})
SELECT {", ".join(
    f"coalesce({c}::DOUBLE, (SELECT quantile_cont({c}, 0.5) FROM clean)) AS {c}" if c in _NUMERIC_ALL
    else f"coalesce({c}, {_mode_sql(c)}, 'Missing') AS {c}" if c in _TEXT
    else f"coalesce({c}, {_mode_sql(c)}) AS {c}" if c == "is_existing_customer"
    else c
    for c in APPLICATION_COLUMNS)}
FROM clean
"""

# impute_preview_changes: null ages and incomes with the median they would get
IMPUTE_PREVIEW_CHANGES_SQL = f"""
WITH clean AS ({CLEAN_APPLICATIONS_SQL})
SELECT application_id, loaded_at, 'age' AS column_name, NULL::DOUBLE AS before,
       (SELECT quantile_cont(age, 0.5) FROM clean) AS after FROM clean
WHERE age IS NULL AND (SELECT count(age) FROM clean) > 0
UNION ALL
SELECT application_id, loaded_at, 'income', NULL::DOUBLE,
       (SELECT quantile_cont(income, 0.5) FROM clean) FROM clean
WHERE income IS NULL AND (SELECT count(income) FROM clean) > 0
"""

# group_impute_income: branch median, then the median of the branch-filled column
GROUP_IMPUTE_INCOME_SQL = f"""
WITH clean AS ({CLEAN_APPLICATIONS_SQL}),
med AS (SELECT branch_code, quantile_cont(income, 0.5) AS m FROM clean
        WHERE branch_code IS NOT NULL GROUP BY branch_code),
step1 AS (SELECT application_id, loaded_at, c.branch_code, coalesce(income, m) AS income
          FROM clean c LEFT JOIN med ON c.branch_code = med.branch_code)
SELECT application_id, loaded_at, branch_code,
       coalesce(income, (SELECT quantile_cont(income, 0.5) FROM step1)) AS income FROM step1
"""

_KEPT = [c for c in APPLICATION_COLUMNS if c != "notes"]

# drop_sparse_columns_rows: notes dropped (over half missing); rows with over 20 % missing dropped
DROP_SPARSE_COLUMNS_ROWS_SQL = f"""
SELECT {", ".join(_KEPT)} FROM loan_applications
WHERE ({" + ".join(
    f"(CASE WHEN {c} IS NULL OR NOT isfinite({c}) THEN 1 ELSE 0 END)" if c in
    ("income", "credit_score", "loan_amount", "employment_years", "dti_ratio", "interest_rate")
    else f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)" for c in _KEPT)}) / {len(_KEPT)} <= 0.2
"""

_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# coerce_text_columns: amounts as plain decimals, birth dates in three formats
COERCE_TEXT_COLUMNS_SQL = f"""
SELECT application_id, loaded_at,
       CASE WHEN regexp_matches(trim(requested_amount_text), '{_DEC}')
            THEN TRY_CAST(trim(requested_amount_text) AS DOUBLE) END AS requested_amount,
       coalesce(
         CASE WHEN regexp_matches(trim(birth_date_text), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN try_strptime(trim(birth_date_text), '%Y-%m-%d') END,
         CASE WHEN regexp_matches(trim(birth_date_text), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
              THEN try_strptime(trim(birth_date_text), '%Y-%m-%dT%H:%M:%S') END,
         CASE WHEN regexp_matches(trim(birth_date_text), '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
              THEN try_strptime(trim(birth_date_text), '%d/%m/%Y') END) AS birth_date
FROM loan_applications
"""

# signed_transforms: sign·log1p|x|, sign·sqrt|x| and 1/x (0 → null)
SIGNED_TRANSFORMS_SQL = f"""
SELECT application_id, loaded_at, sign(income) * ln(1 + abs(income)) AS income_log,
       sign(loan_amount) * sqrt(abs(loan_amount)) AS loan_amount_sqrt,
       CASE WHEN dti_ratio <> 0 THEN 1.0 / dti_ratio END AS dti_reciprocal
FROM ({CLEAN_APPLICATIONS_SQL})
"""


def _fence_cte(src: str, c: str, name: str) -> str:
    return (f"{name} AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3, "
            f"quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lo, "
            f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS hi "
            f"FROM {src})")


def _cap(c: str, f: str) -> str:
    return (f"CASE WHEN (SELECT q3 - q1 FROM {f}) = 0 OR {c} IS NULL THEN {c} "
            f"WHEN {c} < (SELECT lo FROM {f}) THEN (SELECT lo FROM {f}) "
            f"WHEN {c} > (SELECT hi FROM {f}) THEN (SELECT hi FROM {f}) ELSE {c} END AS {c}")


# iqr_cap_amounts: income and loan amount clamped to their fences
IQR_CAP_AMOUNTS_SQL = f"""
WITH clean AS ({CLEAN_APPLICATIONS_SQL}),
{_fence_cte("clean", "income", "fi")}, {_fence_cte("clean", "loan_amount", "fl")}
SELECT application_id, loaded_at, {_cap("income", "fi")}, {_cap("loan_amount", "fl")} FROM clean
"""


def _keep(src_raw: str, c: str, f: str) -> str:
    v = f"(CASE WHEN isfinite({c}) THEN {c} END)"
    return (f"SELECT * FROM {src_raw} WHERE (SELECT q3 - q1 FROM {f}) = 0 OR (SELECT q3 FROM {f}) IS NULL "
            f"OR {v} IS NULL OR ({v} >= (SELECT lo FROM {f}) AND {v} <= (SELECT hi FROM {f}))")


def _fin(c: str, src: str) -> str:
    return f"(SELECT CASE WHEN isfinite({c}) THEN {c} END AS {c} FROM {src})"


# iqr_drop_sequential: income, then loan amount, then credit score fences on the kept rows
IQR_DROP_SEQUENTIAL_SQL = f"""
WITH s0 AS (SELECT * FROM loan_applications),
{_fence_cte(_fin("income", "s0"), "income", "f1")},
s1 AS ({_keep("s0", "income", "f1")}),
{_fence_cte(_fin("loan_amount", "s1"), "loan_amount", "f2")},
s2 AS ({_keep("s1", "loan_amount", "f2")}),
{_fence_cte(_fin("credit_score", "s2"), "credit_score", "f3")},
s3 AS ({_keep("s2", "credit_score", "f3")})
SELECT * FROM s3
"""


def _z_cte(src: str, c: str, name: str) -> str:
    return f"{name} AS (SELECT count({c}) AS n, avg({c}) AS m, stddev_samp({c}) AS s FROM {src})"


def _zcap(c: str, f: str) -> str:
    return (f"CASE WHEN (SELECT n FROM {f}) < 2 OR (SELECT s FROM {f}) = 0 OR {c} IS NULL THEN {c}::DOUBLE "
            f"ELSE greatest(least({c}::DOUBLE, (SELECT m + 3 * s FROM {f})), (SELECT m - 3 * s FROM {f})) "
            f"END AS {c}")


# zscore_cap_scores: credit score and age clamped to mean ± 3 sample std
ZSCORE_CAP_SCORES_SQL = f"""
WITH clean AS ({CLEAN_APPLICATIONS_SQL}),
{_z_cte("clean", "credit_score", "zc")}, {_z_cte("clean", "age", "za")}
SELECT application_id, loaded_at, {_zcap("credit_score", "zc")}, {_zcap("age", "za")} FROM clean
"""


def _zkeep(src: str, c: str, f: str) -> str:
    v = f"(CASE WHEN isfinite({c}) THEN {c} END)"
    return (f"SELECT * FROM {src} WHERE (SELECT n FROM {f}) < 2 OR (SELECT s FROM {f}) = 0 OR {v} IS NULL "
            f"OR abs({v} - (SELECT m FROM {f})) <= 3 * (SELECT s FROM {f})")


# zscore_drop_sequential: credit score, then age, beyond 3 sample std on the kept rows
ZSCORE_DROP_SEQUENTIAL_SQL = f"""
WITH s0 AS (SELECT * FROM loan_applications),
{_z_cte(_fin("credit_score", "s0"), "credit_score", "z1")},
s1 AS ({_zkeep("s0", "credit_score", "z1")}),
{_z_cte(_fin("age", "s1"), "age", "z2")},
s2 AS ({_zkeep("s1", "age", "z2")})
SELECT * FROM s2
"""

# ordinal_encode_city: codes by first appearance in load order, −1 for null
ORDINAL_ENCODE_CITY_SQL = """
WITH firsts AS (SELECT city, min((loaded_at, application_id)) AS f FROM loan_applications
                WHERE city IS NOT NULL GROUP BY city),
codes AS (SELECT city, (row_number() OVER (ORDER BY f) - 1)::INTEGER AS code FROM firsts)
SELECT application_id, loaded_at, l.city, coalesce(code, -1)::INTEGER AS city_code
FROM loan_applications l LEFT JOIN codes ON l.city = codes.city
"""

# frequency_encode_branch: per-branch row count and share of non-null rows
FREQUENCY_ENCODE_BRANCH_SQL = """
WITH c AS (SELECT branch_code, count(*) AS n FROM loan_applications WHERE branch_code IS NOT NULL
           GROUP BY branch_code)
SELECT application_id, loaded_at, l.branch_code, n AS branch_count,
       n / (SELECT sum(n) FROM c) AS branch_freq
FROM loan_applications l LEFT JOIN c ON l.branch_code = c.branch_code
"""

# target_mean_encode: mean default rate per category and per status
TARGET_MEAN_ENCODE_SQL = """
WITH c AS (SELECT category, avg(defaulted) AS te FROM loan_applications WHERE category IS NOT NULL GROUP BY 1),
s AS (SELECT status, avg(defaulted) AS te FROM loan_applications WHERE status IS NOT NULL GROUP BY 1)
SELECT application_id, loaded_at, c.te AS category_te, s.te AS status_te
FROM loan_applications l LEFT JOIN c ON l.category = c.category LEFT JOIN s ON l.status = s.status
"""

_SCALED = ["age", "credit_score", "loan_amount", "dti_ratio"]

# scale_numeric: median fill, then (x − mean)/population std (std 0 → 1)
SCALE_NUMERIC_SQL = f"""
WITH clean AS ({CLEAN_APPLICATIONS_SQL}),
filled AS (SELECT application_id, loaded_at,
  {", ".join(f"coalesce({c}::DOUBLE, (SELECT quantile_cont({c}, 0.5) FROM clean)) AS {c}" for c in _SCALED)}
  FROM clean),
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _SCALED)} FROM filled)
SELECT application_id, loaded_at,
  {", ".join(f"({c} - m_{c}) / CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 1 ELSE s_{c} END AS {c}" for c in _SCALED)}
FROM filled, st
"""

# forward_fill_kpi_values: last earlier non-null value per series, else the first later one
FORWARD_FILL_KPI_VALUES_SQL = """
WITH k AS (SELECT reading_id, series_key, metric, reading_date,
                  CASE WHEN isfinite(value) THEN value END AS value, unit, source, ingested_at
           FROM kpi_readings)
SELECT reading_id, series_key, metric, reading_date,
       coalesce(value,
                last_value(value IGNORE NULLS) OVER (PARTITION BY series_key
                    ORDER BY reading_date, ingested_at, reading_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(value IGNORE NULLS) OVER (PARTITION BY series_key
                    ORDER BY reading_date, ingested_at, reading_id
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value,
       unit, source, ingested_at
FROM k
"""


def quantile_normal_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, loan amount and debt ratio mapped to a normal shape by their quantiles."""
    from tablewright.operators import transform
    df = applications(spark, data_dir)
    return transform.quantile_normal(df, ["income", "loan_amount", "dti_ratio"], IDS)


def yeo_johnson_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, loan amount and debt ratio Yeo-Johnson transformed and standardised."""
    from tablewright.operators import transform
    df = applications(spark, data_dir)
    return transform.yeo_johnson(df, ["income", "loan_amount", "dti_ratio"], IDS)


def fuzzy_dedup_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications whose employer nearly repeats a kept earlier one within the
    next 499 rows are dropped; rows without an employer are kept."""
    from tablewright.operators import fuzzy
    raw = applications(spark, data_dir, clean=False)
    return fuzzy.fuzzy_keep(raw, "employer", ORDER, 0.85, 500)


_MODE_BY_CATEGORY = """
SELECT category, {c} AS m_{c} FROM r WHERE category IS NOT NULL AND {c} IS NOT NULL GROUP BY category, {c}
QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, {c}) = 1"""
_FILL_MEAN = "coalesce({c}::DOUBLE, CASE WHEN category IS NOT NULL THEN avg({c}) OVER (PARTITION BY category) END) AS {c}"
_FILL_MODE = "coalesce({c}, CASE WHEN category IS NOT NULL THEN coalesce(m_{c}, 'Missing') END) AS {c}"
_MODE = "coalesce({c}, (SELECT {c} FROM f WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1), 'Missing') AS {c}"

# impute_by_category: mean or most frequent value of the category, then of the filled column
IMPUTE_BY_CATEGORY_SQL = f"""
WITH r AS (SELECT * FROM ({CLEAN_APPLICATIONS_SQL}) WHERE defaulted IS NOT NULL),
me AS ({_MODE_BY_CATEGORY.format(c="employer")}), mc AS ({_MODE_BY_CATEGORY.format(c="city")}),
f AS (SELECT application_id, loaded_at, category, {", ".join(_FILL_MODE.format(c=c) for c in ("employer", "city"))},
             {", ".join(_FILL_MEAN.format(c=c) for c in BY_CATEGORY_NUMERIC)}, defaulted
      FROM r LEFT JOIN me USING (category) LEFT JOIN mc USING (category))
SELECT application_id, loaded_at, category, {", ".join(_MODE.format(c=c) for c in ("employer", "city"))},
       {", ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in BY_CATEGORY_NUMERIC)}, defaulted FROM f
"""


_MODE_OF_ALL = "(SELECT {c} FROM r WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
_CARRIED = ("coalesce({c}, last_value({c} IGNORE NULLS) OVER ({a} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), "
            "last_value({c} IGNORE NULLS) OVER ({b} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS {c}")
_UP, _DOWN = ("ORDER BY loaded_at {0} NULLS {1}, application_id {0} NULLS {1}".format(*o) for o in (("ASC", "FIRST"), ("DESC", "LAST")))

# impute_column_choices: rows without a score dropped, the rate carried forward, the debt ratio backward
IMPUTE_COLUMN_CHOICES_SQL = f"""
WITH r AS (SELECT * FROM ({CLEAN_APPLICATIONS_SQL}) WHERE credit_score IS NOT NULL)
SELECT application_id, loaded_at, credit_score, {_CARRIED.format(c="interest_rate", a=_UP, b=_DOWN)},
       {_CARRIED.format(c="dti_ratio", a=_DOWN, b=_UP)}, {", ".join(f"coalesce({c}::DOUBLE, avg({c}) OVER ()) AS {c}" for c in ("age", "income"))},
       {", ".join(f"coalesce({c}::DOUBLE, (SELECT median({c}::DOUBLE) FROM r)) AS {c}" for c in ("loan_amount", "term_months"))},
       coalesce(employment_years, 0) AS employment_years, coalesce(employer, 'Missing') AS employer,
       {", ".join(f"coalesce({c}, {_MODE_OF_ALL.format(c=c)}, 'Missing') AS {c}" for c in ("city", "category", "channel"))}
FROM r
"""
