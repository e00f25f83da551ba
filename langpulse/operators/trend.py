"""Straight-line growth trends per group, fitted by ordinary least squares inside one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.operators.cleaning import with_cleaned_sql


def linear_trend(df: DataFrame, group: str, x: str, y: str, x_origin: int = 0,
                 min_points: int = 2) -> DataFrame:
    """Per ``group``: points used, slope, value at ``x_origin``, and r² (null when all ``y`` are equal).

    For integer ``x`` and ``y`` the fit is computed from exact integer sums
    (n, Σx, Σy, Σxy, Σx², Σy²), aggregated with map-side combining, followed by
    one fixed sequence of floating-point operations; the result therefore does
    not depend on how rows are partitioned or summed.
    """
    xs = (F.col(x) - F.lit(x_origin)).cast("bigint")
    ys = F.col(y).cast("bigint")
    sums = df.groupBy(group).agg(
        F.count_distinct(F.col(x)).alias("__nx"),
        F.count(F.lit(1)).alias("n"),
        F.sum(xs).alias("sx"),
        F.sum(ys).alias("sy"),
        F.sum(xs * ys).alias("sxy"),
        F.sum(xs * xs).alias("sxx"),
        F.sum(ys.cast("decimal(38,0)") * ys.cast("decimal(38,0)")).alias("syy"),
    )
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    cxx = n * F.col("sxx") - sx * sx
    cxy = n * F.col("sxy") - sx * sy
    cyy = n.cast("decimal(38,0)") * F.col("syy") - sy.cast("decimal(38,0)") * sy.cast("decimal(38,0)")
    slope = cxy.cast("double") / cxx.cast("double")
    intercept = (sy.cast("double") - slope * sx.cast("double")) / n.cast("double")
    r2 = F.when(cyy > 0, cxy.cast("double") * cxy.cast("double") / (cxx.cast("double") * cyy.cast("double")))
    return sums.where(F.col("__nx") >= min_points).select(
        group, n.cast("int").alias("num_points"), slope.alias("slope"), intercept.alias("intercept"),
        r2.alias("r2"))


# Equivalent SQL (DuckDB) for the yearly new-project trend of listed languages, for tests -------

LANGUAGE_TREND_FIT_SQL_BODY = """
SELECT language, CAST(n AS INT) AS num_years,
       CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) AS slope,
       (CAST(sy AS DOUBLE) - CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) * CAST(sx AS DOUBLE))
         / CAST(n AS DOUBLE) AS intercept,
       CASE WHEN n * syy - CAST(sy AS HUGEINT) * sy > 0
            THEN CAST(n * sxy - sx * sy AS DOUBLE) * CAST(n * sxy - sx * sy AS DOUBLE)
                 / (CAST(n * sxx - sx * sx AS DOUBLE) * CAST(n * syy - CAST(sy AS HUGEINT) * sy AS DOUBLE)) END AS r2
FROM (SELECT language, count(*) AS n, count(DISTINCT year) AS nx, sum(year - 2013) AS sx, sum(v) AS sy,
             sum((year - 2013) * v) AS sxy, sum((year - 2013) * (year - 2013)) AS sxx,
             sum(CAST(v AS HUGEINT) * v) AS syy
      FROM (SELECT year, language, count(*) AS v FROM cl_projects
            WHERE language IN (SELECT language FROM top_langs) GROUP BY year, language)
      GROUP BY language)
WHERE nx >= 2"""

LANGUAGE_TREND_FIT_SQL = with_cleaned_sql(LANGUAGE_TREND_FIT_SQL_BODY)
