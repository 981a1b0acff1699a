"""Statistical analysis and chart jobs over the loan applications table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import charts, correlate, distribution, insights
from tablewright.plans.common import CLEAN_APPLICATIONS_SQL
from tablewright.session import fresh_path
from tablewright.sources.tables import APPLICATION_NUMERIC, applications

IDS = ["application_id", "loaded_at"]


def grouped_chart_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan amount totals by channel, missing channel as its own group."""
    return charts.grouped_agg(applications(spark, data_dir), "channel", "loan_amount")


def heatmap_category_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean loan amount per (category, status) cell."""
    return charts.heatmap_cells(applications(spark, data_dir), "category", "status", "loan_amount") \
        .withColumnRenamed("mean_loan_amount", "mean_amount")


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of the dashboard's scatter, line and treemap charts. Whether each
    chart can be drawn, and why not, is written as a table under the shared folder."""
    df = applications(spark, data_dir)
    root = fresh_path(spark, "charts")
    tree, refused = charts.treemap_points(df, "status", "loan_amount")
    spark.createDataFrame([("scatter", None), ("line", None), ("treemap", refused)], "chart string, refused string") \
        .write.parquet(root)
    return charts.scatter_points(df, "credit_score", "interest_rate").unionByName(
        charts.line_points(df, "loan_amount", ["submitted_at", "loaded_at", "application_id"])).unionByName(tree)


def histogram_credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of credit scores."""
    return distribution.histogram(applications(spark, data_dir), "credit_score")


def box_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of loan amount per category."""
    return distribution.box_stats(applications(spark, data_dir), "loan_amount", "category")


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric columns."""
    return correlate.pearson_matrix(applications(spark, data_dir), APPLICATION_NUMERIC)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Spearman rank correlations of the numeric columns."""
    return correlate.spearman_matrix(applications(spark, data_dir), APPLICATION_NUMERIC)


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric column pairs with |r| ≥ 0.6, graded strong or moderate."""
    pearson = correlate.pearson_matrix(applications(spark, data_dir), APPLICATION_NUMERIC)
    return correlate.strong_correlations(pearson, APPLICATION_NUMERIC)


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """D'Agostino-Pearson test of the first five numeric columns."""
    return distribution.normality_test(applications(spark, data_dir), APPLICATION_NUMERIC[:5])


def ks_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov drift of each numeric column, 2024 against 2025 submissions."""
    df = applications(spark, data_dir)
    year = F.year("submitted_at")
    return distribution.ks_drift(df.where(year == 2024), df.where(year == 2025), APPLICATION_NUMERIC)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance shares of the principal components of the standardised numeric columns."""
    return distribution.pca_explained_variance(applications(spark, data_dir), APPLICATION_NUMERIC)


def sigma_outlier_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three of the first six numeric columns with most values beyond 2.5 std."""
    return insights.sigma_outlier_drivers(applications(spark, data_dir), APPLICATION_NUMERIC[:6])


def segment_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-column segments with a mean loan amount far from the overall mean."""
    return insights.segment_contrast(applications(spark, data_dir), "loan_amount")


def univariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values beyond z 3 or outside interquartile fences, per numeric column."""
    return insights.univariate_anomalies(applications(spark, data_dir), IDS, APPLICATION_NUMERIC[:8])


_C = f"({CLEAN_APPLICATIONS_SQL})"
_NUM = APPLICATION_NUMERIC

# grouped_chart_agg: count, sum, mean, min, max of loan amount per channel
GROUPED_CHART_AGG_SQL = f"""
SELECT channel, count(*) AS "count", sum(loan_amount) AS total, avg(loan_amount) AS mean,
       min(loan_amount) AS min, max(loan_amount) AS max FROM {_C} GROUP BY channel
"""

# heatmap_category_status: mean loan amount and row count per (category, status)
HEATMAP_CATEGORY_STATUS_SQL = f"""
SELECT category, status, avg(loan_amount) AS mean_amount, count(*) AS n FROM {_C}
WHERE category IS NOT NULL AND status IS NOT NULL AND loan_amount IS NOT NULL GROUP BY ALL
"""

# histogram_credit_score: bins = min(50, max(10, floor(sqrt(n)))) equal-width bins
HISTOGRAM_CREDIT_SCORE_SQL = f"""
WITH v AS (SELECT credit_score AS x FROM {_C} WHERE credit_score IS NOT NULL),
s AS (SELECT count(*) AS n, least(50, greatest(10, floor(sqrt(count(*)))))::INTEGER AS bins,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT least(floor((x - lo) / ((hi - lo) / bins)), bins - 1)::INTEGER AS bin FROM v, s),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT g.bin::INTEGER AS bin, lo + g.bin * (hi - lo) / bins AS lower, lo + (g.bin + 1) * (hi - lo) / bins AS upper,
       round(lo + (g.bin + 0.5) * (hi - lo) / bins, 4) AS midpoint, coalesce(cnt, 0)::BIGINT AS "count"
FROM s, generate_series(0, s.bins - 1) AS g(bin) LEFT JOIN c ON c.bin = g.bin
WHERE s.n > 0
"""

# box_stats_by_category: quartiles, fences and whiskers of loan amount per category
BOX_STATS_BY_CATEGORY_SQL = f"""
WITH v AS (SELECT category, loan_amount AS x FROM {_C} WHERE category IS NOT NULL AND loan_amount IS NOT NULL),
q AS (SELECT category, count(*) AS n, min(x) AS mn, max(x) AS mx, avg(x) AS mean,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY category)
SELECT q.category, n AS "count", mn AS min, mx AS max, mean, q1, median, q3, q3 - q1 AS iqr,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT min(x) FROM v WHERE v.category = q.category AND x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       (SELECT max(x) FROM v WHERE v.category = q.category AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM q
"""

_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {a}::DOUBLE AS a, {b}::DOUBLE AS b FROM {_C}"
    for a in _NUM for b in _NUM)

# pearson_matrix: r over pair-complete rows for all 81 ordered pairs
PEARSON_MATRIX_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT col_a, col_b, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS n_pairs,
       round(CASE WHEN count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) >= 2
                   AND var_pop(a) FILTER (WHERE b IS NOT NULL) > 0
                   AND var_pop(b) FILTER (WHERE a IS NOT NULL) > 0
             THEN corr(a, b) END, 4) AS r
FROM p GROUP BY col_a, col_b
"""

# spearman_matrix: Pearson correlation of average ranks over pair-complete rows
SPEARMAN_MATRIX_SQL = f"""
WITH p AS (SELECT * FROM ({_PAIRS_SQL}) WHERE a IS NOT NULL AND b IS NOT NULL),
r AS (SELECT col_a, col_b, rank() OVER (PARTITION BY col_a, col_b ORDER BY a)
             + (count(*) OVER (PARTITION BY col_a, col_b, a) - 1) / 2.0 AS ra,
             rank() OVER (PARTITION BY col_a, col_b ORDER BY b)
             + (count(*) OVER (PARTITION BY col_a, col_b, b) - 1) / 2.0 AS rb FROM p),
names AS (SELECT a.c AS col_a, b.c AS col_b FROM (VALUES {", ".join(f"('{c}')" for c in _NUM)}) a(c),
          (VALUES {", ".join(f"('{c}')" for c in _NUM)}) b(c)),
s AS (SELECT col_a, col_b, count(*) AS n,
             CASE WHEN count(*) >= 2 AND var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS rho
      FROM r GROUP BY col_a, col_b)
SELECT names.col_a, names.col_b, coalesce(n, 0)::BIGINT AS n_pairs, round(rho, 4) AS rho
FROM names LEFT JOIN s USING (col_a, col_b)
"""

# strong_correlations: unordered pairs with |r| >= 0.6, ranked
STRONG_CORRELATIONS_SQL = f"""
WITH m AS ({PEARSON_MATRIX_SQL}),
o AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(_NUM))}) t(c, i)),
k AS (SELECT m.col_a, m.col_b, m.r, oa.i AS ia, ob.i AS ib FROM m JOIN o oa ON m.col_a = oa.c
      JOIN o ob ON m.col_b = ob.c WHERE oa.i < ob.i AND r IS NOT NULL AND abs(r) >= 0.6)
SELECT row_number() OVER (ORDER BY abs(r) DESC, ia, ib)::INTEGER AS rank, col_a, col_b, r,
       CASE WHEN abs(r) >= 0.8 THEN 'strong' ELSE 'moderate' END AS strength FROM k
"""

_NORMAL_COLS = _NUM[:5]

# normality_test: D'Agostino skewness and Anscombe-Glynn kurtosis statistics, K² and p
NORMALITY_TEST_SQL = f"""
WITH long AS (UNPIVOT (SELECT {", ".join(f"{c}::DOUBLE AS {c}" for c in _NORMAL_COLS)} FROM {_C})
              ON {", ".join(_NORMAL_COLS)} INTO NAME column_name VALUE x),
m AS (SELECT column_name, count(*)::DOUBLE AS n, avg(x) AS mu FROM long GROUP BY column_name),
c AS (SELECT l.column_name, n, avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3,
             avg(power(x - mu, 4)) AS m4 FROM long l JOIN m USING (column_name) GROUP BY l.column_name, n),
s AS (SELECT column_name, n, m3 / power(m2, 1.5) AS g1, m4 / (m2 * m2) AS b2 FROM c WHERE n >= 8),
sk AS (SELECT *, g1 * sqrt(((n + 1) * (n + 3)) / (6.0 * (n - 2))) AS y0,
              3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9)) AS beta2
       FROM s),
sk2 AS (SELECT *, -1 + sqrt(2 * (beta2 - 1)) AS w2, CASE WHEN y0 = 0 THEN 1 ELSE y0 END AS y FROM sk),
sk3 AS (SELECT *, 1 / sqrt(0.5 * ln(w2)) AS delta, sqrt(2.0 / (w2 - 1)) AS alpha FROM sk2),
z1 AS (SELECT *, delta * ln(y / alpha + sqrt((y / alpha) * (y / alpha) + 1)) AS z1 FROM sk3),
ku AS (SELECT *, 3.0 * (n - 1) / (n + 1) AS e,
              24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1.0) * (n + 3) * (n + 5)) AS varb2,
              6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                * sqrt((6.0 * (n + 3) * (n + 5)) / (n * (n - 2) * (n - 3))) AS sb1 FROM z1),
ku2 AS (SELECT *, (b2 - e) / sqrt(varb2) AS kx,
               6.0 + 8.0 / sb1 * (2.0 / sb1 + sqrt(1 + 4.0 / (sb1 * sb1))) AS a FROM ku),
ku3 AS (SELECT *, 1 + kx * sqrt(2 / (a - 4.0)) AS den FROM ku2),
z2 AS (SELECT *, ((1 - 2 / (9.0 * a)) - sign(den) * CASE WHEN den <> 0
                     THEN power((1 - 2.0 / a) / abs(den), 1 / 3.0) END) / sqrt(2 / (9.0 * a)) AS z2 FROM ku3)
SELECT column_name, n::BIGINT AS n, z1 * z1 + z2 * z2 AS statistic, exp(-(z1 * z1 + z2 * z2) / 2) AS p_value,
       exp(-(z1 * z1 + z2 * z2) / 2) > 0.05 AS is_normal FROM z2
"""

# ks_drift_by_year: two-sample KS statistic and asymptotic p per numeric column
KS_DRIFT_BY_YEAR_SQL = f"""
WITH long AS (UNPIVOT (SELECT year(submitted_at) AS yr, {", ".join(f"{c}::DOUBLE AS {c}" for c in _NUM)}
                       FROM {_C}) ON {", ".join(_NUM)} INTO NAME column_name VALUE x),
s AS (SELECT column_name, x, count(*) FILTER (WHERE yr = 2024) AS c1, count(*) FILTER (WHERE yr = 2025) AS c2
      FROM long GROUP BY ALL),
n AS (SELECT column_name, sum(c1) AS n1, sum(c2) AS n2 FROM s GROUP BY column_name),
f AS (SELECT s.column_name, n1, n2,
             abs(sum(c1) OVER w / n1 - sum(c2) OVER w / n2) AS gap
      FROM s JOIN n USING (column_name)
      WINDOW w AS (PARTITION BY s.column_name ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT column_name, n1, n2, max(gap) AS d FROM f WHERE n1 > 0 AND n2 > 0 GROUP BY ALL),
l AS (SELECT *, d * sqrt(n1 * n2 / (n1 + n2)) AS lam FROM d),
p AS (SELECT column_name, CASE WHEN lam < 0.2 THEN 1.0 ELSE greatest(0.0, least(1.0,
        2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2.0 * k * k * lam * lam))
             FROM range(1, 101) AS t(k)))) END AS p FROM l)
SELECT column_name, n1::BIGINT AS n_reference, n2::BIGINT AS n_current, d AS statistic, p AS p_value,
       p < 0.05 AS drift, CASE WHEN p < 0.01 THEN 'High' WHEN p < 0.05 THEN 'Medium' ELSE 'Low' END AS severity
FROM l JOIN p USING (column_name)
"""

_SIX = _NUM[:6]

# sigma_outlier_drivers: top 3 of the first six numeric columns by share beyond 2.5 std
SIGMA_OUTLIER_DRIVERS_SQL = f"""
WITH long AS (UNPIVOT (SELECT {", ".join(f"{c}::DOUBLE AS {c}" for c in _SIX)} FROM {_C})
              ON {", ".join(_SIX)} INTO NAME column_name VALUE x),
st AS (SELECT column_name, count(*) AS n, avg(x) AS m, stddev_samp(x) AS s FROM long GROUP BY column_name),
o AS (SELECT l.column_name, count(*) FILTER (WHERE abs(x - m) > 2.5 * s) AS outliers, any_value(n) AS n
      FROM long l JOIN st USING (column_name) WHERE n >= 10 GROUP BY l.column_name),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(_SIX))}) t(column_name, i)),
r AS (SELECT row_number() OVER (ORDER BY 100.0 * outliers / n DESC, i)::INTEGER AS rank, column_name,
             outliers::BIGINT AS outliers, 100.0 * outliers / n AS pct
      FROM o JOIN pos USING (column_name) WHERE outliers > 0)
SELECT * FROM r WHERE rank <= 3
"""

_TEXT_COLS = ["branch_code", "applicant_name", "employer", "city", "category", "status", "channel",
              "requested_amount_text", "birth_date_text", "notes"]

# segment_contrast: text-column segments with |mean − overall|/std > 0.8
SEGMENT_CONTRAST_SQL = f"""
WITH base AS (SELECT * FROM {_C}),
o AS (SELECT count(*) AS n, avg(loan_amount) AS m, stddev_samp(loan_amount) AS s FROM base
      WHERE loan_amount IS NOT NULL),
long AS (UNPIVOT (SELECT loan_amount, {", ".join(_TEXT_COLS)} FROM base) ON {", ".join(_TEXT_COLS)}
         INTO NAME column_name VALUE value),
pv AS (SELECT column_name, value, count(loan_amount) AS size, avg(loan_amount) AS mean FROM long GROUP BY ALL),
cand AS (SELECT column_name FROM pv GROUP BY column_name HAVING count(*) <= 30)
SELECT column_name, value, size::BIGINT AS size, mean, abs(mean - m) / s AS z, least(1.0, abs(mean - m) / s / 3) AS impact,
       CASE WHEN mean > m THEN 'above' ELSE 'below' END AS direction, 100.0 * (mean - m) / abs(m) AS diff_pct,
       100.0 * size / n AS share_pct
FROM pv JOIN cand USING (column_name), o
WHERE size >= greatest(3, 0.02 * n) AND abs(mean - m) / s > 0.8
"""

_EIGHT = _NUM[:8]

# univariate_anomalies: values with z > 3 or outside the interquartile fences
UNIVARIATE_ANOMALIES_SQL = f"""
WITH long AS (UNPIVOT (SELECT application_id, loaded_at, {", ".join(f"{c}::DOUBLE AS {c}" for c in _EIGHT)}
                       FROM {_C}) ON {", ".join(_EIGHT)} INTO NAME column_name VALUE x),
st AS (SELECT column_name, count(*) AS n, avg(x) AS m,
              CASE WHEN stddev_samp(x) = 0 OR stddev_samp(x) IS NULL THEN 1 ELSE stddev_samp(x) END AS s,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM long GROUP BY column_name),
j AS (SELECT application_id, loaded_at, l.column_name, x AS value, abs(x - m) / s AS z,
             q1 - 1.5 * (q3 - q1) AS expected_low, q3 + 1.5 * (q3 - q1) AS expected_high
      FROM long l JOIN st USING (column_name) WHERE n >= 10)
SELECT application_id, loaded_at, column_name, value, z, least(1.0, z / 5) AS score,
       CASE WHEN z > 3 THEN 'zscore' ELSE 'iqr' END AS method, expected_low, expected_high
FROM j WHERE z > 3 OR value < expected_low OR value > expected_high
"""


# dashboard_charts: points of three charts; a treemap needs totals of zero and more, one above
DASHBOARD_CHARTS_SQL = f"""
WITH r AS ({CLEAN_APPLICATIONS_SQL}),
t AS (SELECT status, sum(loan_amount) AS y FROM r GROUP BY status)
SELECT 'scatter' AS chart, NULL::BIGINT AS pos, credit_score::DOUBLE AS x_number, NULL::TIMESTAMP AS x_time,
       NULL::VARCHAR AS label, interest_rate::DOUBLE AS y
FROM r WHERE credit_score IS NOT NULL AND interest_rate IS NOT NULL
UNION ALL SELECT 'line', row_number() OVER (ORDER BY submitted_at, loaded_at, application_id), NULL, submitted_at,
       NULL, loan_amount FROM r WHERE loan_amount IS NOT NULL
UNION ALL SELECT 'treemap', NULL, NULL, NULL, coalesce(status, (
         SELECT repeat('_', k::INTEGER) || '(Missing)' FROM range(0, 9) AS g(k)
         WHERE repeat('_', k::INTEGER) || '(Missing)' NOT IN (SELECT status FROM t WHERE status IS NOT NULL)
         ORDER BY k LIMIT 1)), y
FROM t WHERE (SELECT coalesce(min(y), 0) >= 0 AND max(y) > 0 FROM t)
"""
