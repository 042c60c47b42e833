"""Salary reports over the stored jobs.

Amounts of all currencies are averaged together unless a report groups by
currency.  Rounded outputs round half up; the rupee labels round half to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.ordering import running_offsets
from hirelens.functions.rules import LEVEL_ORDER
from hirelens.functions.salary import rupee_label
from hirelens.functions.text import ilike_contains, title_case

GROUP = ["role", "experience_level", "city", "salary_currency"]


def _r0(col: Column) -> Column:
    """Round half up to 0 decimals, as a double."""
    return F.round(col, 0).cast("double")


def _salaried(jobs: DataFrame) -> DataFrame:
    return jobs.filter(F.col("salary_min").isNotNull())


def _ordered(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("median_salary"), *[F.asc(c) for c in GROUP])


def salary_by_role(jobs: DataFrame) -> DataFrame:
    """Count, mean min, mean max and exact interpolated median of ``salary_min``
    per role key, level, city and currency, over jobs that state a salary.

    The exact median keeps each group's distinct amounts (salaries repeat
    heavily); :func:`approx_salary_by_role` bounds that memory instead.
    """
    grouped = (_salaried(jobs).withColumn("role", F.col("title_normalized"))
               .groupBy(*GROUP).agg(
                   F.count(F.lit(1)).alias("job_count"),
                   F.avg("salary_min").alias("_min"),
                   F.avg("salary_max").alias("_max"),
                   F.percentile(F.col("salary_min").cast("double"), F.lit(0.5)).alias("_med")))
    return _ordered(grouped.select(*GROUP, "job_count", _r0(F.col("_min")).alias("avg_salary_min"),
                                   _r0(F.col("_max")).alias("avg_salary_max"),
                                   _r0(F.col("_med")).alias("median_salary")))


SALARY_BY_ROLE_SQL = """
SELECT title_normalized AS role, experience_level, city, salary_currency,
       count(*) AS job_count,
       round(avg(salary_min)::DOUBLE, 0) AS avg_salary_min,
       round(avg(salary_max)::DOUBLE, 0) AS avg_salary_max,
       round(quantile_cont(salary_min::DOUBLE, 0.5), 0) AS median_salary
FROM warehouse_jobs WHERE salary_min IS NOT NULL
GROUP BY ALL
ORDER BY median_salary DESC NULLS LAST, role, experience_level, city, salary_currency
"""


def approx_salary_by_role(jobs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """:func:`salary_by_role` with a bounded-memory approximate median.

    Groups of one or two rows get the exact interpolated median; larger groups
    get a stored amount within ``1/accuracy`` of the middle rank.
    """
    x = F.col("salary_min").cast("double")
    n = F.count(F.lit(1))
    median = F.when(n <= 2, (F.min(x) + F.max(x)) / 2).otherwise(
        F.percentile_approx(x, F.lit(0.5), F.lit(accuracy)))
    grouped = (_salaried(jobs).withColumn("role", F.col("title_normalized"))
               .groupBy(*GROUP).agg(n.alias("job_count"), F.avg("salary_min").alias("_min"),
                                    F.avg("salary_max").alias("_max"), median.alias("_med")))
    return _ordered(grouped.select(*GROUP, "job_count", _r0(F.col("_min")).alias("avg_salary_min"),
                                   _r0(F.col("_max")).alias("avg_salary_max"),
                                   _r0(F.col("_med")).alias("median_salary")))


def salary_bands(jobs: DataFrame, min_jobs: int = 5) -> DataFrame:
    """:func:`salary_by_role` groups with at least ``min_jobs`` jobs."""
    return _ordered(salary_by_role(jobs).filter(F.col("job_count") >= min_jobs))


SALARY_BANDS_SQL = f"SELECT * FROM ({SALARY_BY_ROLE_SQL}) WHERE job_count >= 5" + """
ORDER BY median_salary DESC NULLS LAST, role, experience_level, city, salary_currency
"""


def salary_distribution(jobs: DataFrame, keyword: str = "") -> DataFrame:
    """Row-level salaries of jobs that state one, optionally for one role keyword."""
    rows = _salaried(jobs)
    if keyword:
        rows = rows.filter(ilike_contains(F.col("title_normalized"), keyword))
    return rows.select("salary_min", "salary_max", "salary_currency", "experience_level",
                       "city", "title_normalized")


SALARY_DISTRIBUTION_SQL = """
SELECT salary_min, salary_max, salary_currency, experience_level, city, title_normalized
FROM warehouse_jobs WHERE salary_min IS NOT NULL
"""


def role_salary_ranges(jobs: DataFrame, top_n: int = 12, min_jobs: int = 5) -> DataFrame:
    """Range and median for the ``top_n`` most common salaried roles, regrouped
    by display label (title case, first 30 characters)."""
    bands = salary_bands(jobs, min_jobs)
    top = (bands.groupBy("role").agg(F.sum("job_count").alias("_n"))
           .orderBy(F.desc("_n"), F.asc("role")).limit(top_n).select("role"))
    top = top.withColumnRenamed("role", "top_role")
    kept = bands.join(F.broadcast(top), F.col("role").eqNullSafe(F.col("top_role")), "left_semi")
    labelled = kept.withColumn("role_label", F.substring(title_case(F.col("role")), 1, 30))
    ranges = labelled.groupBy("role_label").agg(
        F.avg("avg_salary_min").alias("salary_min"),
        F.avg("avg_salary_max").alias("salary_max"),
        F.percentile("median_salary", F.lit(0.5)).alias("median_salary"))
    return (ranges.withColumn("median_label", rupee_label(F.col("median_salary")))
            .select("role_label", "salary_min", "salary_max", "median_salary", "median_label")
            .orderBy(F.asc("median_salary"), F.asc("role_label")))


def salary_box_by_experience(jobs: DataFrame) -> DataFrame:
    """Box-plot statistics of ``salary_min`` per experience level: interpolated
    quartiles, whiskers at the furthest values within 1.5 IQR (never inside the
    box) and the number of values beyond them.  Levels in seniority order.

    There are only six levels, so no task gathers a level's values: jobs are
    counted per distinct value, and quartiles are found by rank."""
    order = F.array_position(F.array(*[F.lit(x) for x in LEVEL_ORDER]), F.col("experience_level"))
    v, n = F.col("v"), F.col("n")
    counts = (_salaried(jobs).filter(F.col("experience_level").isin(LEVEL_ORDER))
              .groupBy("experience_level", F.col("salary_min").cast("double").alias("v"))
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("_key", F.struct("experience_level", "v")))
    ranked = running_offsets(counts, "_key", "n", out_col="_before")
    levels = ranked.groupBy("experience_level").agg(F.sum("n").alias("job_count"),
                                                    F.min("_before").alias("_start"))
    first = F.col("_before") - F.col("_start")

    def at_rank(rank):
        return F.min(F.when((first <= rank) & (rank < first + n), v))

    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    place = {q: (F.col("job_count") - 1) * share for q, share in quartiles.items()}
    stats = (ranked.join(F.broadcast(levels), "experience_level")
             .groupBy("experience_level", "job_count")
             .agg(*[at_rank(F.floor(place[q])).alias(f"{q}_low") for q in quartiles],
                  *[at_rank(F.ceil(place[q])).alias(f"{q}_high") for q in quartiles]))
    stats = stats.select("experience_level", "job_count", *[
        F.when(F.col(f"{q}_low") == F.col(f"{q}_high"), F.col(f"{q}_low"))
        .otherwise((F.ceil(place[q]) - place[q]) * F.col(f"{q}_low")
                   + (place[q] - F.floor(place[q])) * F.col(f"{q}_high")).alias(q) for q in quartiles])
    iqr = F.col("q3") - F.col("q1")
    fences = stats.select("experience_level", "q1", "q3",
                          (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    # One row per level (at most six), so the fences broadcast.  A value is an
    # outlier exactly when it lies beyond a fence, so one pass gives both.
    bounds = (ranked.join(F.broadcast(fences), "experience_level").groupBy("experience_level")
              .agg(F.least(F.min(F.when(v >= F.col("_lo"), v)), F.min("q1")).alias("whisker_low"),
                   F.greatest(F.max(F.when(v <= F.col("_hi"), v)), F.max("q3"))
                   .alias("whisker_high"),
                   F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), n).otherwise(0))
                   .alias("outliers")))
    return (stats.join(bounds, "experience_level")
            .select("experience_level", order.cast("int").alias("level_order"), "job_count",
                    "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
            .orderBy("level_order"))


def top_paying_cities(jobs: DataFrame, top_n: int = 10, min_jobs: int = 3) -> DataFrame:
    """Cities with the highest mean ``salary_min`` among those with at least
    ``min_jobs`` salaried jobs."""
    rows = _salaried(jobs).filter(F.col("city").isNotNull() & (F.col("city") != ""))
    per_city = rows.groupBy("city").agg(
        F.avg(F.col("salary_min").cast("double")).alias("avg_salary"),
        F.count(F.lit(1)).alias("job_count"))
    top = (per_city.filter(F.col("job_count") >= min_jobs)
           .orderBy(F.desc("avg_salary"), F.asc("city")).limit(top_n))
    return top.withColumn("salary_label", rupee_label(F.col("avg_salary")))


TOP_PAYING_CITIES_SQL = """
WITH c AS (SELECT city, avg(salary_min::DOUBLE) AS avg_salary, count(*) AS job_count
           FROM warehouse_jobs
           WHERE salary_min IS NOT NULL AND city IS NOT NULL AND city <> ''
           GROUP BY city HAVING count(*) >= 3)
SELECT city, avg_salary, job_count,
       CASE WHEN avg_salary >= 100000
            THEN '₹' || CAST(round_even(avg_salary / 100000, 0) AS BIGINT) || 'L'
            ELSE '₹' || format('{:,}', CAST(trunc(avg_salary) AS BIGINT)) END AS salary_label
FROM c ORDER BY avg_salary DESC, city LIMIT 10
"""


def salary_coverage(jobs: DataFrame) -> DataFrame:
    """Total jobs, unrounded mean ``salary_min`` and the share of jobs with one."""
    return jobs.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.avg(F.col("salary_min").cast("double")).alias("avg_salary"),
        F.try_divide(F.count("salary_min").cast("double"), F.count(F.lit(1)))
        .alias("salary_coverage"))


SALARY_COVERAGE_SQL = """
SELECT count(*) AS total_jobs, avg(salary_min::DOUBLE) AS avg_salary,
       count(salary_min)::DOUBLE / nullif(count(*), 0) AS salary_coverage
FROM warehouse_jobs
"""


def salary_vs_skill_count(jobs: DataFrame, links: DataFrame) -> DataFrame:
    """``salary_min`` against the number of distinct linked skills per salaried job."""
    counts = links.groupBy("job_id").agg(F.count_distinct("skill_name").alias("_n"))
    return (_salaried(jobs).select("job_id", "salary_min", "salary_currency")
            .join(counts, "job_id", "left")
            .select("job_id", "salary_min", "salary_currency",
                    F.coalesce("_n", F.lit(0)).cast("long").alias("skills_count")))


SALARY_VS_SKILL_COUNT_SQL = """
SELECT j.job_id, j.salary_min, j.salary_currency,
       coalesce((SELECT count(DISTINCT l.skill_name) FROM warehouse_job_skills l
                 WHERE l.job_id = j.job_id), 0) AS skills_count
FROM warehouse_jobs j WHERE j.salary_min IS NOT NULL
"""
