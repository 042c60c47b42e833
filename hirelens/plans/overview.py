"""Overview reports over the stored jobs: locations, trends, companies, KPIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import ilike_contains


def _named(col: str) -> F.Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def _avg0(col: str) -> F.Column:
    return F.round(F.avg(col), 0).cast("double")


def location_heatmap(jobs: DataFrame) -> DataFrame:
    """Jobs and mean ``salary_min`` (0 decimals) per non-empty city."""
    return (jobs.filter(_named("city")).groupBy("city")
            .agg(F.count(F.lit(1)).alias("job_count"), _avg0("salary_min").alias("avg_salary"))
            .orderBy(F.desc("job_count"), F.asc("city")))


LOCATION_HEATMAP_SQL = """
SELECT city, count(*) AS job_count, round(avg(salary_min)::DOUBLE, 0) AS avg_salary
FROM warehouse_jobs WHERE city IS NOT NULL AND city <> ''
GROUP BY city ORDER BY job_count DESC, city
"""


def jobs_over_time(jobs: DataFrame) -> DataFrame:
    """Jobs per Monday-starting UTC week of ``scraped_at``, board and search role."""
    week = F.date_trunc("week", F.col("scraped_at")).cast("date")
    return (jobs.groupBy(week.alias("week"), "source", F.col("search_query").alias("role"))
            .agg(F.count(F.lit(1)).alias("jobs_posted"))
            .orderBy(F.asc_nulls_first("week"), F.asc_nulls_first("source"),
                     F.asc_nulls_first("role")))


JOBS_OVER_TIME_SQL = """
SELECT CAST(date_trunc('week', scraped_at AT TIME ZONE 'UTC') AS DATE) AS week, source,
       search_query AS role, count(*) AS jobs_posted
FROM warehouse_jobs GROUP BY ALL ORDER BY week NULLS FIRST, source NULLS FIRST, role NULLS FIRST
"""


def company_summary(jobs: DataFrame) -> DataFrame:
    """Per non-empty company: open roles, the distinct cities it hires in
    (sorted, '' kept, NULL left out) and its mean ``salary_min``."""
    return (jobs.filter(_named("company")).groupBy("company")
            .agg(F.count(F.lit(1)).alias("open_roles"),
                 F.array_sort(F.collect_set("city")).alias("cities"),
                 _avg0("salary_min").alias("avg_min_salary"))
            .orderBy(F.desc("open_roles"), F.asc("company")))


COMPANY_SUMMARY_SQL = """
SELECT company, count(*) AS open_roles,
       coalesce(list_sort(list_distinct(list(city))), []) AS cities,
       round(avg(salary_min::DOUBLE), 0) AS avg_min_salary
FROM warehouse_jobs WHERE company IS NOT NULL AND company <> ''
GROUP BY company ORDER BY open_roles DESC, company
"""


def top_hiring_companies(jobs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` companies with the most open roles."""
    return company_summary(jobs).select("company", "open_roles", "avg_min_salary").limit(n)


TOP_HIRING_COMPANIES_SQL = """
SELECT company, count(*) AS open_roles, round(avg(salary_min)::DOUBLE, 0) AS avg_min_salary
FROM warehouse_jobs WHERE company IS NOT NULL AND company <> ''
GROUP BY company ORDER BY open_roles DESC, company LIMIT 20
"""


def overview_stats(jobs: DataFrame) -> DataFrame:
    """One row of headline figures: jobs, distinct companies, cities and
    sources ('' counts), mean ``salary_min`` and the first and last scrape dates."""
    return jobs.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_distinct("company").alias("companies"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("source").alias("sources"),
        _avg0("salary_min").alias("avg_salary"),
        F.to_date(F.min("scraped_at")).alias("first_scraped"),
        F.to_date(F.max("scraped_at")).alias("last_scraped"))


OVERVIEW_STATS_SQL = """
SELECT count(*) AS total_jobs, count(DISTINCT company) AS companies,
       count(DISTINCT city) AS cities, count(DISTINCT source) AS sources,
       round(avg(salary_min)::DOUBLE, 0) AS avg_salary,
       CAST(min(scraped_at AT TIME ZONE 'UTC') AS DATE) AS first_scraped,
       CAST(max(scraped_at AT TIME ZONE 'UTC') AS DATE) AS last_scraped
FROM warehouse_jobs
"""


def approx_overview_stats(jobs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """:func:`overview_stats` with mergeable HLL sketches for the distinct
    counts (about 1% error at ``lg_config_k`` 14, and exact for small counts
    while the sketch still lists its entries).  Values are prefixed before
    sketching because the sketch ignores empty strings, which count here."""
    def approx(col: str) -> F.Column:
        tagged = F.concat(F.lit("v"), F.col(col))
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_config_k)),
                          F.lit(0))
    return jobs.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        approx("company").alias("companies"),
        approx("city").alias("cities"),
        approx("source").alias("sources"),
        _avg0("salary_min").alias("avg_salary"),
        F.to_date(F.min("scraped_at")).alias("first_scraped"),
        F.to_date(F.max("scraped_at")).alias("last_scraped"))


def jobs_clean(jobs: DataFrame, links: DataFrame) -> DataFrame:
    """Flat export of every stored job with its linked skills sorted and joined
    by ', ' (NULL when none), newest scrape first."""
    skills = links.groupBy("job_id").agg(
        F.array_join(F.array_sort(F.collect_list("skill_name")), ", ").alias("skills"))
    return (jobs.join(skills, "job_id", "left")
            .select("job_id", "source", "title", "title_normalized", "company", "location",
                    "city", "date_posted", "experience_level", "salary_min", "salary_max",
                    "salary_currency", "salary_period", "search_query",
                    F.to_date("scraped_at").alias("scraped_date"),
                    F.when(F.col("skills") != "", F.col("skills")).alias("skills"),
                    "scraped_at")
            .orderBy(F.desc_nulls_last("scraped_at"), F.asc("job_id"))
            .drop("scraped_at"))


JOBS_CLEAN_SQL = """
SELECT j.job_id, j.source, j.title, j.title_normalized, j.company, j.location, j.city,
       j.date_posted, j.experience_level, j.salary_min, j.salary_max, j.salary_currency,
       j.salary_period, j.search_query, CAST(j.scraped_at AT TIME ZONE 'UTC' AS DATE) AS scraped_date,
       (SELECT string_agg(l.skill_name, ', ' ORDER BY l.skill_name) FROM warehouse_job_skills l
        WHERE l.job_id = j.job_id) AS skills
FROM warehouse_jobs j ORDER BY j.scraped_at DESC
"""


def jobs_by_source(jobs: DataFrame) -> DataFrame:
    """Stored jobs per board."""
    return (jobs.groupBy("source").agg(F.count(F.lit(1)).alias("job_count"))
            .orderBy(F.desc("job_count"), F.asc("source")))


JOBS_BY_SOURCE_SQL = """
SELECT source, count(*) AS job_count FROM warehouse_jobs GROUP BY source
ORDER BY job_count DESC, source
"""


def experience_breakdown(jobs: DataFrame) -> DataFrame:
    """Jobs and share of all jobs per experience level (NULL its own level)."""
    total = jobs.select(F.count(F.lit(1))).scalar()
    return (jobs.groupBy("experience_level").agg(F.count(F.lit(1)).alias("job_count"))
            .select("experience_level", "job_count",
                    F.try_divide(F.col("job_count").cast("double"), total).alias("share"))
            .orderBy(F.desc("job_count"), F.asc_nulls_first("experience_level")))


EXPERIENCE_BREAKDOWN_SQL = """
SELECT experience_level, count(*) AS job_count,
       count(*)::DOUBLE / (SELECT count(*) FROM warehouse_jobs) AS share
FROM warehouse_jobs GROUP BY experience_level ORDER BY job_count DESC, experience_level NULLS FIRST
"""


def jobs_this_week(jobs: DataFrame, as_of: dt.date) -> DataFrame:
    """Jobs whose UTC scrape date lies in the seven days ending ``as_of``."""
    end = F.lit(as_of).cast("date")
    # Bounds on the raw timestamp let the scan skip older row groups.
    week = jobs.where((F.col("scraped_at") >= F.date_sub(end, 6).cast("timestamp"))
                      & (F.col("scraped_at") < F.date_add(end, 1).cast("timestamp")))
    return week.agg(F.count(F.lit(1)).alias("jobs")).select(end.alias("as_of"), "jobs")


# The seven days ending 30 June 2024.
JOBS_THIS_WEEK_SQL = """
SELECT DATE '2024-06-30' AS as_of,
       count(*) FILTER (WHERE CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)
                        BETWEEN DATE '2024-06-24' AND DATE '2024-06-30') AS jobs
FROM warehouse_jobs
"""


def top_roles(jobs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent role keys (NULL its own group)."""
    return (jobs.groupBy("title_normalized").agg(F.count(F.lit(1)).alias("job_count"))
            .orderBy(F.desc("job_count"), F.asc_nulls_first("title_normalized")).limit(n))


TOP_ROLES_SQL = """
SELECT title_normalized, count(*) AS job_count FROM warehouse_jobs GROUP BY 1
ORDER BY job_count DESC, title_normalized NULLS FIRST LIMIT 10
"""


def posting_growth(jobs: DataFrame, month_a: dt.date, month_b: dt.date,
                   keyword: str | None = None) -> DataFrame:
    """Per city: jobs in two calendar months (UTC) and the percentage change."""
    a = F.lit(month_a).cast("date")
    b = F.lit(month_b).cast("date")
    month = F.trunc(F.col("scraped_at"), "month")
    # Bounds on the raw timestamp let the scan skip row groups outside both months.
    def span(start: F.Column) -> F.Column:
        return ((F.col("scraped_at") >= start.cast("timestamp"))
                & (F.col("scraped_at") < F.add_months(start, 1).cast("timestamp")))
    rows = jobs.filter(_named("city") & (span(a) | span(b)))
    if keyword:
        rows = rows.filter(ilike_contains(F.col("title_normalized"), keyword))
    counts = rows.groupBy("city").agg(F.count_if(month == a).cast("long").alias("jobs_a"),
                                      F.count_if(month == b).cast("long").alias("jobs_b"))
    growth = F.round(F.try_divide((F.col("jobs_b") - F.col("jobs_a")) * F.lit(100.0),
                                  F.when(F.col("jobs_a") != 0, F.col("jobs_a"))), 2)
    return (counts.filter((F.col("jobs_a") + F.col("jobs_b")) > 0)
            .select("city", "jobs_a", "jobs_b", growth.alias("growth_pct"))
            .orderBy("city"))


# May against June 2024, all roles.
POSTING_GROWTH_SQL = """
WITH m AS (SELECT city, CAST(date_trunc('month', scraped_at AT TIME ZONE 'UTC') AS DATE) AS month
           FROM warehouse_jobs WHERE city IS NOT NULL AND city <> '')
SELECT city, count(*) FILTER (WHERE month = DATE '2024-05-01') AS jobs_a,
       count(*) FILTER (WHERE month = DATE '2024-06-01') AS jobs_b,
       round((count(*) FILTER (WHERE month = DATE '2024-06-01')
              - count(*) FILTER (WHERE month = DATE '2024-05-01')) * 100.0
             / nullif(count(*) FILTER (WHERE month = DATE '2024-05-01'), 0), 2) AS growth_pct
FROM m WHERE month IN (DATE '2024-05-01', DATE '2024-06-01')
GROUP BY city ORDER BY city
"""
