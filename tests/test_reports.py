import datetime as dt
import os

import pytest

from hirelens.operators import clean as C
from hirelens.plans import overview as O
from hirelens.plans import skills as SK


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_posting_skill_demand_equals_demand_over_links(spark, data_dir, scale):
    raw = spark.read.parquet(os.path.join(data_dir, scale, "raw_postings.parquet"))
    clean = C.clean_postings(raw)
    one_pass = sorted(map(tuple, SK.posting_skill_demand(clean).collect()))
    two_pass = sorted(map(tuple, SK.skill_demand(clean.select("job_id"),
                                                 SK.links_of_postings(clean)).collect()))
    assert one_pass == two_pass and len(one_pass) > 0


from hirelens.functions.rules import DEFAULT_ROLES
from hirelens.plans import salary as SAL
from tests import brute


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(b)))
    return a == b


def same_rows(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(close(x, y) for x, y in zip(g, w)), (g, w)


@pytest.fixture(params=["sf0.01", "odd"])
def warehouse(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    jobs = spark.read.parquet(f"{folder}/warehouse_jobs.parquet")
    links = spark.read.parquet(f"{folder}/warehouse_job_skills.parquet")
    return jobs, links, brute.load(folder)


def test_cooccurrence_matrix(warehouse):
    jobs, links, (_, plinks) = warehouse
    got = {(r["row_skill"], r["col_skill"]): r["co_count"]
           for r in SK.cooccurrence_matrix(jobs, links, top_n=15).collect()}
    assert got == brute.cooccurrence_matrix(plinks, 15)


def test_role_salary_ranges(warehouse):
    jobs, _, (pjobs, _) = warehouse
    got = [tuple(r) for r in SAL.role_salary_ranges(jobs, top_n=12).collect()]
    same_rows(got, brute.role_salary_ranges(pjobs, 12))


def test_salary_box_by_experience(warehouse):
    jobs, _, (pjobs, _) = warehouse
    got = [tuple(r) for r in SAL.salary_box_by_experience(jobs).collect()]
    same_rows(got, brute.salary_box(pjobs))


def test_skills_by_roles_pivot(warehouse):
    jobs, links, (pjobs, plinks) = warehouse
    got = {tuple(r) for r in SK.skills_by_roles_pivot(jobs, links).collect()}
    assert got == brute.skills_by_roles_pivot(pjobs, plinks, DEFAULT_ROLES)


@pytest.mark.parametrize("distinct", [1, 7, 99, 5000])
def test_approx_distinct_counts(spark, distinct):
    from pyspark.sql import functions as F

    ids = spark.range(0, 20000)
    # '' is one of the values; NULL rows do not count.
    company = (F.when(F.col("id") % distinct == 0, F.lit(""))
               .otherwise(F.concat(F.lit("Company "), (F.col("id") % distinct).cast("string"))))
    jobs = ids.select(F.when(F.col("id") % 13 == 5, None).otherwise(company).alias("company"),
                      F.lit("Pune").alias("city"), F.lit("linkedin").alias("source"),
                      F.lit(None).cast("decimal(15,2)").alias("salary_min"),
                      F.lit(None).cast("timestamp").alias("scraped_at"))
    got = O.approx_overview_stats(jobs).collect()[0]
    exact = O.overview_stats(jobs).collect()[0]
    assert (got["total_jobs"], got["cities"], got["sources"]) == (20000, 1, 1)
    if exact["companies"] < 100:
        assert got["companies"] == exact["companies"]
    else:
        assert abs(got["companies"] - exact["companies"]) <= 0.05 * exact["companies"]


def test_approx_median_rank_law(warehouse):
    jobs, _, (pjobs, _) = warehouse
    exact = {tuple(r)[:4]: r for r in SAL.salary_by_role(jobs).collect()}
    keys = ["title_normalized", "experience_level", "city", "salary_currency"]
    values = {}
    for key, g in pjobs[pjobs["salary_min"].notna()].groupby(keys, dropna=False):
        key = tuple(None if isinstance(k, float) and k != k else k for k in key)
        values[key] = sorted(g["salary_min"])
    for row in SAL.approx_salary_by_role(jobs).collect():
        key = tuple(row)[:4]
        want = exact[key]
        assert (row["job_count"], row["avg_salary_min"], row["avg_salary_max"]) == (
            want["job_count"], want["avg_salary_min"], want["avg_salary_max"])
        xs, n = values[key], row["job_count"]
        if n <= 2:
            assert row["median_salary"] == want["median_salary"]
            continue
        ranks = [r for r, v in enumerate(xs, start=1) if brute.half_up(v) == row["median_salary"]]
        assert any(abs(r - n / 2) <= max(1, 0.01 * n) for r in ranks), (key, row, xs)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_reports_stay_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = spark.read.parquet(f"{folder}/raw_postings.parquet")
    jobs = spark.read.parquet(f"{folder}/warehouse_jobs.parquet")
    links = spark.read.parquet(f"{folder}/warehouse_job_skills.parquet")
    plans = [C.clean_postings(raw), SK.posting_skill_demand(C.clean_postings(raw)),
             SK.skill_demand(jobs, links), SK.skill_cooccurrence(jobs, links),
             SK.cooccurrence_matrix(jobs, links), SK.skills_by_roles_pivot(jobs, links),
             SAL.salary_by_role(jobs), SAL.role_salary_ranges(jobs),
             SAL.salary_box_by_experience(jobs), SAL.top_paying_cities(jobs),
             O.location_heatmap(jobs), O.jobs_over_time(jobs), O.company_summary(jobs),
             O.overview_stats(jobs), O.jobs_clean(jobs, links)]
    for df in plans:
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text[:500]


def test_date_limits_reach_the_scan(spark, data_dir):
    jobs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "warehouse_jobs.parquet"))
    for df in (O.jobs_this_week(jobs, dt.date(2024, 6, 30)),
               SK.select_jobs(jobs, "2024-01-01", "2024-09-30")):
        pushed = [line for line in plan_text(df).splitlines() if "PushedFilters" in line]
        assert pushed and all("GreaterThanOrEqual(scraped_at" in x and "LessThan(scraped_at" in x for x in pushed)


def test_reports_do_not_read_descriptions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    jobs = spark.read.parquet(f"{folder}/warehouse_jobs.parquet")
    links = spark.read.parquet(f"{folder}/warehouse_job_skills.parquet")
    for df in (SK.skill_demand(jobs, links), SAL.salary_by_role(jobs), O.location_heatmap(jobs),
               O.company_summary(jobs), O.overview_stats(jobs), O.jobs_clean(jobs, links)):
        scans = [line for line in plan_text(df).splitlines() if "ReadSchema" in line]
        assert scans and not any("description" in line for line in scans)
