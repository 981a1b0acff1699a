"""Shared SQL fragments for the reference SQL that documents several jobs.

The fragments are DuckDB SQL over the stored tables registered as views.
"""

from tablewright.sources.tables import APPLICATION_COLUMNS

_FLOAT_COLUMNS = {"income", "credit_score", "loan_amount", "employment_years",
                  "dti_ratio", "interest_rate"}


def _finite(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" if c in _FLOAT_COLUMNS else c


# loan_applications with NaN and ±Infinity turned into NULL
CLEAN_APPLICATIONS_SQL = (
    "SELECT " + ", ".join(_finite(c) for c in APPLICATION_COLUMNS) + " FROM loan_applications"
)

# one value per series day: the latest ingest, then the greater reading_id; nulls dropped
KPI_SERIES_SQL = """
SELECT series_key, reading_date, value,
       row_number() OVER (PARTITION BY series_key ORDER BY reading_date) - 1 AS t,
       count(*) OVER (PARTITION BY series_key) AS n
FROM (
  SELECT series_key, reading_date, CASE WHEN isfinite(value) THEN value END AS value
  FROM kpi_readings
  QUALIFY row_number() OVER (PARTITION BY series_key, reading_date
                             ORDER BY ingested_at DESC, reading_id DESC) = 1
) WHERE value IS NOT NULL
"""
