"""Caller-written, parameterised SQL over the warehouse, as BI clients run it.

The four tables are registered as temporary views ``jobs``, ``job_skills``,
``skills`` and ``scrape_runs``, with the report views ``v_skill_demand``,
``v_salary_by_role``, ``v_jobs_over_time``, ``v_location_stats`` and
``v_top_companies`` beside them.  Parameters are bound by name
(``:city``), never spliced into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.plans import overview as O
from hirelens.plans import salary as SAL
from hirelens.plans import skills as SK


def register_views(jobs: DataFrame, job_skills: DataFrame, skills: DataFrame,
                   scrape_runs: DataFrame) -> None:
    """Register the warehouse tables and report views in the session."""
    jobs.createOrReplaceTempView("jobs")
    job_skills.createOrReplaceTempView("job_skills")
    skills.createOrReplaceTempView("skills")
    scrape_runs.createOrReplaceTempView("scrape_runs")
    SK.skill_demand(jobs, job_skills).createOrReplaceTempView("v_skill_demand")
    SAL.salary_by_role(jobs).createOrReplaceTempView("v_salary_by_role")
    O.jobs_over_time(jobs).createOrReplaceTempView("v_jobs_over_time")
    O.location_heatmap(jobs).createOrReplaceTempView("v_location_stats")
    O.company_summary(jobs).createOrReplaceTempView("v_top_companies")


def warehouse_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run ``sql`` against the registered views with named parameters."""
    return spark.sql(sql, args=args or {})
