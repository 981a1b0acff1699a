"""Profiling jobs over the loan applications table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import profile
from tablewright.plans.common import CLEAN_APPLICATIONS_SQL
from tablewright.session import fresh_path
from tablewright.sources import catalog
from tablewright.sources.tables import (
    APPLICATION_COLUMNS,
    APPLICATION_NUMERIC,
    APPLICATION_TEXT,
    applications,
    kpi_readings,
)


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of every numeric applications column on all rows."""
    return profile.describe_numeric(applications(spark, data_dir), APPLICATION_NUMERIC)


_NUM_LIST = ", ".join(APPLICATION_NUMERIC)

# numeric_stats: moments, exact quartiles and bias-corrected shape per column
NUMERIC_STATS_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT {", ".join(f"{c}::DOUBLE AS {c}" for c in APPLICATION_NUMERIC)}
           FROM ({CLEAN_APPLICATIONS_SQL}))
  ON {_NUM_LIST} INTO NAME column_name VALUE value
)
SELECT column_name, count(value) AS count, round(avg(value), 4) AS mean,
       round(CASE WHEN count(value) = 1 THEN 0 ELSE stddev_samp(value) END, 4) AS std,
       round(min(value), 4) AS min, round(max(value), 4) AS max,
       round(quantile_cont(value, 0.5), 4) AS median,
       round(quantile_cont(value, 0.25), 4) AS q1,
       round(quantile_cont(value, 0.75), 4) AS q3,
       round(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 4) AS iqr,
       round(CASE WHEN count(value) < 3 OR stddev_pop(value) = 0 THEN 0 ELSE skewness(value) END, 4) AS skew,
       round(CASE WHEN count(value) < 4 OR stddev_pop(value) = 0 THEN 0 ELSE kurtosis(value) END, 4) AS kurt,
       round(100.0 * count_if(value = 0) / count(value), 4) AS zero_pct
FROM long GROUP BY column_name
"""


def categorical_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text and boolean applications column: count, distinct, top value and share."""
    df = applications(spark, data_dir)
    return profile.categorical_summary(df, APPLICATION_TEXT, ["is_existing_customer"])


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-20 value frequencies of each text applications column."""
    return profile.frequency_table(applications(spark, data_dir), APPLICATION_TEXT, 20)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per applications column, largest first, with table totals."""
    return profile.missing_report(applications(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table overview of the applications data."""
    return profile.dataset_summary(applications(spark, data_dir))


def datetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and completeness of the timestamp columns of applications and KPI readings."""
    apps = applications(spark, data_dir)
    kpi = kpi_readings(spark, data_dir)
    return profile.datetime_summary(apps, ["submitted_at", "loaded_at"], "loan_applications") \
        .unionByName(profile.datetime_summary(kpi, ["reading_date", "ingested_at"], "kpi_readings"))


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus duplicate applications over all columns and over the application key."""
    raw = applications(spark, data_dir, clean=False)
    return profile.duplicate_counts(raw, {"all_columns": None, "application_id": ["application_id"]})


def profile_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every applications column, stored with the dataset's metadata record.

    The profile and one metadata row (name, format, rows, columns, profile,
    quality summary) are written under the shared folder; the stored profile
    is returned.
    """
    df = applications(spark, data_dir)
    prof = profile.profile_columns(df)
    return catalog.record_profile(spark, prof, df, name="loan_applications", fmt="parquet",
                                  root=fresh_path(spark, "profiles"))


_TEXT_BOOL = APPLICATION_TEXT + ["is_existing_customer"]

# categorical_stats: per text/boolean column count, distinct, top value (ties to smallest)
CATEGORICAL_STATS_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT {", ".join(APPLICATION_TEXT)}, CAST(is_existing_customer AS VARCHAR) AS is_existing_customer
           FROM loan_applications)
  ON {", ".join(_TEXT_BOOL)} INTO NAME column_name VALUE value
), counts AS (SELECT column_name, value, count(*) AS c FROM long GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value ASC) AS rn FROM counts),
per AS (SELECT column_name, sum(c)::BIGINT AS cnt, count(*)::BIGINT AS uniq,
               max(CASE WHEN rn = 1 THEN value END) AS top_value,
               max(CASE WHEN rn = 1 THEN c END)::BIGINT AS top_frequency
        FROM ranked GROUP BY column_name)
SELECT n.column_name, coalesce(cnt, 0)::BIGINT AS "count", coalesce(uniq, 0)::BIGINT AS "unique", top_value,
       coalesce(top_frequency, 0)::BIGINT AS top_frequency,
       CASE WHEN coalesce(cnt, 0) > 0 THEN round(100.0 * top_frequency / cnt, 2) ELSE 0 END AS top_pct,
       CASE WHEN NOT is_bool AND coalesce(uniq, 0) > 20 THEN 'high' ELSE 'low' END AS cardinality
FROM (VALUES {", ".join(f"('{c}', {str(c == 'is_existing_customer').lower()})" for c in _TEXT_BOOL)})
     AS n(column_name, is_bool)
LEFT JOIN per USING (column_name)
"""

# frequency_table: the 20 most frequent values per text column, count desc then value asc
FREQUENCY_TABLE_SQL = f"""
WITH long AS (
  UNPIVOT (SELECT {", ".join(APPLICATION_TEXT)} FROM loan_applications)
  ON {", ".join(APPLICATION_TEXT)} INTO NAME column_name VALUE value
), counts AS (SELECT column_name, value, count(*) AS c FROM long GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, value ASC) AS rn,
                  sum(c) OVER (PARTITION BY column_name) AS total FROM counts)
SELECT column_name, rn::INTEGER AS rank, value, c::BIGINT AS "count", round(100.0 * c / total, 2) AS pct
FROM ranked WHERE rn <= 20
"""

_LABELS = {c: "numeric" for c in APPLICATION_NUMERIC}
_LABELS.update({c: "categorical" for c in APPLICATION_TEXT})
_LABELS.update({"submitted_at": "datetime", "loaded_at": "datetime", "application_id": "numeric",
                "is_existing_customer": "boolean"})

_MISSING_LONG_SQL = f"""
  SELECT * FROM (UNPIVOT (SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c in APPLICATION_COLUMNS)}
                          FROM ({CLEAN_APPLICATIONS_SQL}))
                 ON {", ".join(APPLICATION_COLUMNS)} INTO NAME column_name VALUE missing)
"""

# missing_report: missing cells per column, ranked, with totals over all 23 columns
MISSING_REPORT_SQL = f"""
WITH m AS ({_MISSING_LONG_SQL}),
rows AS (SELECT count(*) AS n FROM loan_applications),
labels AS (SELECT * FROM (VALUES {", ".join(f"('{c}', '{_LABELS[c]}')" for c in APPLICATION_COLUMNS)})
           AS t(column_name, type_label)),
tot AS (SELECT sum(missing) AS total FROM m)
SELECT m.column_name,
       row_number() OVER (ORDER BY missing DESC, m.column_name ASC)::INTEGER AS rank,
       missing::BIGINT AS missing, round(100.0 * missing / n, 2) AS missing_pct, type_label,
       total::BIGINT AS total_missing, round(100.0 * total / (n * 23), 2) AS total_pct
FROM m JOIN labels USING (column_name), rows, tot
WHERE missing > 0
"""

# dataset_summary: size, missing cells, duplicate rows and column counts by type
DATASET_SUMMARY_SQL = f"""
WITH m AS ({_MISSING_LONG_SQL}),
n AS (SELECT count(*) AS n FROM loan_applications),
d AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM ({CLEAN_APPLICATIONS_SQL})))
SELECT n AS n_rows, 23 AS n_columns, n * 23 AS n_cells, (SELECT sum(missing) FROM m)::BIGINT AS missing_cells,
       round(100.0 * (SELECT sum(missing) FROM m) / (n * 23), 2) AS missing_pct,
       n - d AS duplicate_rows, round(100.0 * (n - d) / n, 2) AS duplicate_pct,
       10 AS n_numeric, 10 AS n_categorical, 2 AS n_datetime, 1 AS n_boolean
FROM n, d
"""


def _dt_sql(table: str, col: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, count({col}) AS "count",
       min({col}) AS min, max({col}) AS max,
       floor((epoch_us(max({col})) - epoch_us(min({col}))) / 86400000000)::BIGINT AS range_days,
       (count(*) - count({col}))::BIGINT AS missing FROM {table}"""


# datetime_stats: count, range and missing count of four timestamp columns
DATETIME_STATS_SQL = " UNION ALL ".join([
    _dt_sql("loan_applications", "submitted_at"), _dt_sql("loan_applications", "loaded_at"),
    _dt_sql("kpi_readings", "reading_date"), _dt_sql("kpi_readings", "ingested_at"),
])

# duplicate_stats: rows minus distinct rows, over all columns and over application_id
DUPLICATE_STATS_SQL = """
WITH n AS (SELECT count(*) AS n FROM loan_applications),
d AS (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM loan_applications)),
k AS (SELECT count(*) AS k FROM (SELECT DISTINCT application_id FROM loan_applications))
SELECT 'all_columns' AS subset, n AS rows, n - d AS duplicates, round(100.0 * (n - d) / n, 2) AS pct FROM n, d
UNION ALL
SELECT 'application_id', n, n - k, round(100.0 * (n - k) / n, 2) FROM n, k
"""
