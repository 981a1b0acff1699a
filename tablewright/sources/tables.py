"""Reading the workbench's stored tables.

Each table is one Parquet dataset under a data folder given by the caller.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import nonfinite_to_null

APPLICATION_COLUMNS = [
    "application_id", "submitted_at", "loaded_at", "branch_code", "applicant_name",
    "employer", "city", "age", "income", "credit_score", "loan_amount", "term_months",
    "employment_years", "dti_ratio", "interest_rate", "category", "status", "channel",
    "is_existing_customer", "requested_amount_text", "birth_date_text", "notes", "defaulted",
]
APPLICATION_NUMERIC = [
    "age", "income", "credit_score", "loan_amount", "term_months",
    "employment_years", "dti_ratio", "interest_rate", "defaulted",
]
APPLICATION_TEXT = [
    "branch_code", "applicant_name", "employer", "city", "category", "status",
    "channel", "requested_amount_text", "birth_date_text", "notes",
]
MODEL_FEATURES = [
    "age", "income", "credit_score", "loan_amount", "term_months",
    "employment_years", "dti_ratio", "interest_rate", "category", "channel",
]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def applications(spark: SparkSession, data_dir: str, clean: bool = True) -> DataFrame:
    """Loan applications as loaded; ``clean`` turns NaN/±Infinity into NULL."""
    df = read_table(spark, data_dir, "loan_applications")
    return nonfinite_to_null(df) if clean else df


def kpi_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return nonfinite_to_null(read_table(spark, data_dir, "kpi_readings"))
