"""Every report and cleaning step as a job over a folder of the project tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``raw_postings.parquet``, ``warehouse_jobs.parquet`` and the other tables,
and returns a DataFrame.  Parameters default to the dashboard's settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import clean as C
from hirelens.plans import estimates, market, new_skills, seekers
from hirelens.plans import overview as O
from hirelens.plans import salary as SAL
from hirelens.plans import skills as SK
from hirelens.sources.tables import TableFolder


def _t(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


def _wh(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = _t(spark, tables_dir)
    return t.jobs(), t.job_skills()


# ---- cleaning, over raw_postings -------------------------------------------

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).raw_postings()


def drop_empty_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_empty_titles(_raw(spark, tables_dir))


# Unicode whitespace as a class: the separators (Z) plus tab to carriage
# return and the next-line control.
_WS = r"[\pZ\t\n\x0B\f\r\x{85}]"

DROP_EMPTY_TITLES_SQL = f"""
SELECT * FROM raw_postings
WHERE title IS NOT NULL AND regexp_matches(title, '[^{_WS[1:-1]}]')
"""


def _ws_sql(col: str) -> str:
    trimmed = f"regexp_replace(coalesce({col}, ''), '^{_WS}+|{_WS}+$', '', 'g')"
    return f"regexp_replace({trimmed}, '{_WS}+', ' ', 'g') AS {col}"


NORMALIZE_WHITESPACE_SQL = f"""
SELECT file_name, pos, {_ws_sql("title")}, {_ws_sql("company")}, {_ws_sql("location")}
FROM raw_postings
"""


def normalize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.normalize_whitespace(_raw(spark, tables_dir)).select(
        "file_name", "pos", "title", "company", "location")


def title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = C.title_case(C.normalize_whitespace(C.drop_empty_titles(_raw(spark, tables_dir))))
    return rows.select("file_name", "pos", "title")


def title_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = C.title_case(C.normalize_whitespace(C.drop_empty_titles(_raw(spark, tables_dir))))
    return C.add_title_normalized(rows).select("file_name", "pos", "title_normalized")


def salary_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_salary(_raw(spark, tables_dir)).select("file_name", "pos", "salary_currency")


SALARY_CURRENCY_SQL = """
SELECT file_name, pos,
       CASE WHEN salary_raw IS NULL OR salary_raw = '' THEN ''
            WHEN contains(lower(salary_raw), '₹') OR contains(lower(salary_raw), 'inr')
                 OR contains(lower(salary_raw), 'lpa') THEN 'INR'
            WHEN contains(lower(salary_raw), '$') OR contains(lower(salary_raw), 'usd') THEN 'USD'
            WHEN contains(lower(salary_raw), '£') OR contains(lower(salary_raw), 'gbp') THEN 'GBP'
            ELSE '' END AS salary_currency
FROM raw_postings
"""


def salary_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_salary(_raw(spark, tables_dir)).select("file_name", "pos", "salary_period")


def salary_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from hirelens.functions.salary import salary_amounts as amounts
    lo, hi = amounts(F.col("salary_raw"))
    return _raw(spark, tables_dir).select("file_name", "pos", lo.alias("salary_min"),
                                          hi.alias("salary_max"))


def annualize_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_salary(_raw(spark, tables_dir)).select(
        "file_name", "pos", "salary_min", "salary_max", "salary_currency", "salary_period")


def extract_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.add_skills(_raw(spark, tables_dir)).select("file_name", "pos", "skills",
                                                        "skills_count")


def experience_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = C.title_case(C.normalize_whitespace(C.drop_empty_titles(_raw(spark, tables_dir))))
    return C.add_experience_level(rows).select("file_name", "pos", "experience_level")


def normalize_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.add_city(C.normalize_whitespace(_raw(spark, tables_dir))).select(
        "file_name", "pos", "city")


def job_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.prepare_keys(_raw(spark, tables_dir)).select("file_name", "pos", "job_id")


def deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.deduplicate(C.prepare_keys(_raw(spark, tables_dir))).select(
        "job_id", "file_name", "pos", "source", "title", "company", "location")


def clean_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_postings(_raw(spark, tables_dir))


# ---- skill reports -----------------------------------------------------------

def skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.skill_demand(*_wh(spark, tables_dir))


def top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.top_skills(*_wh(spark, tables_dir), n=30)


def top_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.top_skill(*_wh(spark, tables_dir))


def skills_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.skills_by_role(*_wh(spark, tables_dir), keyword="data analyst")


def skill_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.skill_cooccurrence(*_wh(spark, tables_dir), top_n=15)


def cooccurrence_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.cooccurrence_matrix(*_wh(spark, tables_dir), top_n=15)


def skills_by_roles_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.skills_by_roles_pivot(*_wh(spark, tables_dir))


def sliced_skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.sliced_skill_demand(*_wh(spark, tables_dir), date_from=dt.date(2024, 1, 1),
                                  date_to=dt.date(2024, 9, 30), keyword="data",
                                  cities=["Bengaluru", "Mumbai", "Delhi NCR", "Remote"],
                                  currencies=["INR", ""])


def top_skill_pair_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.top_skill_pair_by_level(*_wh(spark, tables_dir))


def skill_demand_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.skill_demand_by_month(*_wh(spark, tables_dir))


def skill_share_by_role_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.skill_share_by_role_city(*_wh(spark, tables_dir))


def salary_vs_skill_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SAL.salary_vs_skill_count(*_wh(spark, tables_dir))


# ---- salary reports ------------------------------------------------------------

def _jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).jobs()


def salary_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SAL.salary_by_role(_jobs(spark, tables_dir))


def approx_salary_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SAL.approx_salary_by_role(_jobs(spark, tables_dir))


def salary_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SAL.salary_bands(_jobs(spark, tables_dir), min_jobs=5)


def salary_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SAL.salary_distribution(_jobs(spark, tables_dir))


def role_salary_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SAL.role_salary_ranges(_jobs(spark, tables_dir), top_n=12)


def salary_box_by_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SAL.salary_box_by_experience(_jobs(spark, tables_dir))


def top_paying_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SAL.top_paying_cities(_jobs(spark, tables_dir), top_n=10)


def salary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SAL.salary_coverage(_jobs(spark, tables_dir))


# ---- overview reports ----------------------------------------------------------

def location_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.location_heatmap(_jobs(spark, tables_dir))


def jobs_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.jobs_over_time(_jobs(spark, tables_dir))


def company_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.company_summary(_jobs(spark, tables_dir))


def top_hiring_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.top_hiring_companies(_jobs(spark, tables_dir), n=20)


def overview_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.overview_stats(_jobs(spark, tables_dir))


def approx_overview_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.approx_overview_stats(_jobs(spark, tables_dir))


def jobs_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.jobs_clean(*_wh(spark, tables_dir))


def jobs_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.jobs_by_source(_jobs(spark, tables_dir))


def experience_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.experience_breakdown(_jobs(spark, tables_dir))


JOBS_THIS_WEEK_AS_OF = dt.date(2024, 6, 30)


def jobs_this_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.jobs_this_week(_jobs(spark, tables_dir), JOBS_THIS_WEEK_AS_OF)


def top_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.top_roles(_jobs(spark, tables_dir), n=10)


def posting_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.posting_growth(_jobs(spark, tables_dir), dt.date(2024, 5, 1), dt.date(2024, 6, 1))


def posting_skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which skills are most in demand, computed from the raw postings end to
    end: clean, deduplicate, extract skills, then count jobs per skill."""
    return SK.posting_skill_demand(C.clean_postings(_raw(spark, tables_dir)))


# ---- the job market ---------------------------------------------------------

def skill_salary_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.skill_salary_premium(*_wh(spark, tables_dir))


def posting_lifespans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.posting_lifespans(_raw(spark, tables_dir))


def merge_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.merge_openings(*_wh(spark, tables_dir))


def estimate_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.estimate_salaries(*_wh(spark, tables_dir))


def posting_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.posting_dates(_raw(spark, tables_dir))


def match_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seekers.match_roles(_jobs(spark, tables_dir))


def learning_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seekers.learning_path(*_wh(spark, tables_dir))


def unlisted_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_skills.unlisted_skills(_jobs(spark, tables_dir))
