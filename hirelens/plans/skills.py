"""Skill reports over the warehouse: demand, role breakdowns, co-occurrence.

``jobs`` is the stored jobs table and ``links`` the job-skill table.  Every
top-k breaks ties on its label, ascending in binary order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.rules import DEFAULT_ROLES
from hirelens.functions.text import ilike_contains, title_case


def _pct(part: Column, total: Column) -> Column:
    return F.round(F.try_divide(part * F.lit(100.0), total), 2)


def _row_count(df: DataFrame) -> Column:
    """Scalar subquery: the number of rows of ``df``."""
    return df.select(F.count(F.lit(1))).scalar()


def skill_demand(jobs: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct jobs per skill and their share of all jobs (2 decimals)."""
    counts = links.groupBy("skill_name").agg(F.count_distinct("job_id").alias("job_count"))
    return (counts.select("skill_name", "job_count",
                          _pct(F.col("job_count"), _row_count(jobs)).alias("pct_of_jobs"))
            .orderBy(F.desc("job_count"), F.asc("skill_name")))


SKILL_DEMAND_SQL = """
SELECT skill_name, count(DISTINCT job_id) AS job_count,
       round(count(DISTINCT job_id) * 100.0::DOUBLE
             / nullif((SELECT count(*) FROM warehouse_jobs), 0), 2) AS pct_of_jobs
FROM warehouse_job_skills GROUP BY skill_name
ORDER BY job_count DESC, skill_name
"""


def top_skills(jobs: DataFrame, links: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` rows of :func:`skill_demand`."""
    return skill_demand(jobs, links).limit(n)


TOP_SKILLS_SQL = SKILL_DEMAND_SQL.rstrip() + "\nLIMIT 30\n"


def top_skill(jobs: DataFrame, links: DataFrame) -> DataFrame:
    """The single most demanded skill and its job count."""
    return skill_demand(jobs, links).select("skill_name", "job_count").limit(1)


TOP_SKILL_SQL = """
SELECT skill_name, count(DISTINCT job_id) AS job_count FROM warehouse_job_skills
GROUP BY skill_name ORDER BY job_count DESC, skill_name LIMIT 1
"""


def skills_by_role(jobs: DataFrame, links: DataFrame, keyword: str, n: int = 25,
                   count_name: str = "freq") -> DataFrame:
    """Top ``n`` skills among jobs whose role key contains ``keyword``
    (``ILIKE '%keyword%'``); the count column is ``freq`` or ``count_name``."""
    matching = jobs.filter(ilike_contains(F.col("title_normalized"), keyword)).select("job_id")
    counts = links.join(matching, "job_id").groupBy("skill_name").agg(
        F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.desc(count_name), F.asc("skill_name")).limit(n)


SKILLS_BY_ROLE_SQL = """
SELECT l.skill_name, count(*) AS freq
FROM warehouse_job_skills l JOIN warehouse_jobs j ON l.job_id = j.job_id
WHERE j.title_normalized ILIKE '%data analyst%'
GROUP BY l.skill_name ORDER BY freq DESC, l.skill_name LIMIT 25
"""


def _job_skill_sets(links: DataFrame) -> DataFrame:
    """One row per job: its distinct skills, sorted (at most one per skill rule)."""
    return links.groupBy("job_id").agg(F.array_sort(F.collect_set("skill_name")).alias("_s"))


def _pairs(skills: Column) -> Column:
    """All (skill_a < skill_b) pairs of a sorted distinct array, as structs.
    A job's skill set is bounded by the number of skill rules."""
    return F.flatten(F.transform(skills, lambda a, i: F.transform(
        F.slice(skills, i + 2, F.greatest(F.size(skills), F.lit(1))),
        lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))


def skill_cooccurrence(jobs: DataFrame, links: DataFrame, top_n: int = 15) -> DataFrame:
    """Jobs sharing each pair of the ``top_n`` most demanded skills."""
    top = top_skills(jobs, links, top_n).select("skill_name")
    in_top = links.join(F.broadcast(top), "skill_name", "left_semi")
    pairs = (_job_skill_sets(in_top).select(F.explode(_pairs(F.col("_s"))).alias("p"))
             .select("p.skill_a", "p.skill_b"))
    return (pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("co_count"))
            .orderBy(F.desc("co_count"), "skill_a", "skill_b"))


SKILL_COOCCURRENCE_SQL = """
WITH top AS (
  SELECT skill_name FROM warehouse_job_skills GROUP BY skill_name
  ORDER BY count(DISTINCT job_id) DESC, skill_name LIMIT 15),
l AS (SELECT DISTINCT job_id, skill_name FROM warehouse_job_skills
      WHERE skill_name IN (SELECT skill_name FROM top))
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS co_count
FROM l a JOIN l b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
GROUP BY 1, 2 ORDER BY co_count DESC, skill_a, skill_b
"""


def _square(labels: DataFrame, name: str, first: str, second: str) -> DataFrame:
    """Every ordered pair of a bounded label set, built from one array."""
    arr = labels.agg(F.array_sort(F.collect_set(name)).alias("_all"))
    return (arr.select(F.explode("_all").alias(first), "_all")
            .select(first, F.explode("_all").alias(second)))


def cooccurrence_matrix(jobs: DataFrame, links: DataFrame, top_n: int = 15) -> DataFrame:
    """Symmetric, zero-filled co-occurrence over the skills of the top pairs,
    in long form (``row_skill, col_skill, co_count``); the diagonal is 0."""
    pairs = skill_cooccurrence(jobs, links, top_n)
    both = pairs.select(F.col("skill_a").alias("row_skill"), F.col("skill_b").alias("col_skill"),
                        "co_count").unionByName(
        pairs.select(F.col("skill_b").alias("row_skill"), F.col("skill_a").alias("col_skill"),
                     "co_count"))
    labels = pairs.select(F.explode(F.array("skill_a", "skill_b")).alias("skill"))
    grid = _square(labels, "skill", "row_skill", "col_skill")
    return (grid.join(both, ["row_skill", "col_skill"], "left")
            .select("row_skill", "col_skill",
                    F.coalesce("co_count", F.lit(0)).cast("long").alias("co_count"))
            .orderBy("row_skill", "col_skill"))


def _role_matches(jobs: DataFrame, roles: Sequence[str]) -> DataFrame:
    """(job_id, role label) for each role keyword the job's role key contains.
    The keyword list is a parameter, so each job yields a bounded number of rows."""
    tags = [F.when(ilike_contains(F.col("title_normalized"), r), title_case(F.lit(r)))
            for r in roles]
    return jobs.select("job_id", F.explode(F.array_compact(F.array(*tags))).alias("role"))


def skills_by_roles_pivot(jobs: DataFrame, links: DataFrame,
                          roles: Sequence[str] | None = None, per_role: int = 10,
                          keep: int = 15) -> DataFrame:
    """Top skills of several roles side by side (long form ``skill_name, role,
    freq``), limited to skills in the top lists of at least two roles."""
    roles = list(roles or DEFAULT_ROLES)
    counts = (links.join(_role_matches(jobs, roles), "job_id")
              .groupBy("role", "skill_name").agg(F.count(F.lit(1)).alias("freq")))
    rank = Window.partitionBy("role").orderBy(F.desc("freq"), F.asc("skill_name"))
    tops = counts.withColumn("_r", F.row_number().over(rank)).filter(F.col("_r") <= per_role)
    shared = (tops.groupBy("skill_name").agg(F.count(F.lit(1)).alias("_roles"))
              .filter(F.col("_roles") >= 2).select("skill_name"))
    lead = tops.agg(F.min("role").alias("role"))
    under_lead = tops.join(F.broadcast(lead), "role").select("skill_name", "freq")
    lead_freq = (shared.join(under_lead, "skill_name", "left")
                 .select("skill_name", F.coalesce("freq", F.lit(0)).alias("freq")))
    kept = lead_freq.orderBy(F.desc("freq"), F.asc("skill_name")).limit(keep).select("skill_name")
    present = tops.select("role").distinct()
    labels = F.array(*[title_case(F.lit(r)) for r in roles])
    grid = (kept.select("skill_name", F.explode(F.array_distinct(labels)).alias("role"))
            .join(F.broadcast(present), "role", "left_semi"))
    return (grid.join(tops.select("role", "skill_name", "freq"), ["role", "skill_name"], "left")
            .select("skill_name", "role", F.coalesce("freq", F.lit(0)).cast("long").alias("freq"))
            .orderBy("skill_name", "role"))


def select_jobs(jobs: DataFrame, date_from=None, date_to=None, keyword: str | None = None,
                cities: Iterable[str] | None = None,
                currencies: Iterable[str] | None = None) -> DataFrame:
    """Jobs passing the dashboard slicers; an absent slicer does not filter and
    NULL fails any given one."""
    # Dates become bounds on the raw timestamp, which the scan can use.
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col("scraped_at") >= F.lit(date_from).cast("date").cast("timestamp"))
    if date_to is not None:
        cond = cond & (F.col("scraped_at") < F.date_add(F.lit(date_to).cast("date"), 1).cast("timestamp"))
    if keyword:
        cond = cond & ilike_contains(F.col("title_normalized"), keyword)
    if cities is not None:
        cond = cond & F.col("city").isin(list(cities))
    if currencies is not None:
        cond = cond & F.col("salary_currency").isin(list(currencies))
    return jobs.filter(cond)


def sliced_skill_demand(jobs: DataFrame, links: DataFrame, **slicers) -> DataFrame:
    """:func:`skill_demand` over the jobs picked by :func:`select_jobs`."""
    if not any(v is not None for v in slicers.values()):
        return skill_demand(jobs, links)
    chosen = select_jobs(jobs, **slicers)
    chosen_links = links.join(chosen.select("job_id"), "job_id", "left_semi")
    return skill_demand(chosen, chosen_links)


# Scraped 1 January to 30 September 2024, role key containing 'data', four
# cities, INR or no currency.
SLICED_SKILL_DEMAND_SQL = """
WITH chosen AS (
  SELECT job_id FROM warehouse_jobs
  WHERE CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'
    AND title_normalized ILIKE '%data%'
    AND city IN ('Bengaluru', 'Mumbai', 'Delhi NCR', 'Remote')
    AND salary_currency IN ('INR', ''))
SELECT l.skill_name, count(DISTINCT l.job_id) AS job_count,
       round(count(DISTINCT l.job_id) * 100.0 / (SELECT count(*) FROM chosen), 2) AS pct_of_jobs
FROM warehouse_job_skills l JOIN chosen c ON l.job_id = c.job_id
GROUP BY l.skill_name ORDER BY job_count DESC, l.skill_name
"""


def top_skill_pair_by_level(jobs: DataFrame, links: DataFrame,
                            keyword: str | None = None) -> DataFrame:
    """Most common skill pair per experience level (NULL is its own level)."""
    chosen = jobs if not keyword else jobs.filter(
        ilike_contains(F.col("title_normalized"), keyword))
    sets = _job_skill_sets(links).join(chosen.select("job_id", "experience_level"), "job_id")
    pairs = sets.select("experience_level", F.explode(_pairs(F.col("_s"))).alias("p"))
    counts = (pairs.groupBy("experience_level", "p.skill_a", "p.skill_b")
              .agg(F.count(F.lit(1)).alias("co_count")))
    best = Window.partitionBy("experience_level").orderBy(
        F.desc("co_count"), F.asc("skill_a"), F.asc("skill_b"))
    return (counts.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") == 1)
            .select("experience_level", "skill_a", "skill_b", "co_count")
            .orderBy(F.asc_nulls_first("experience_level")))


TOP_SKILL_PAIR_BY_LEVEL_SQL = """
WITH pairs AS (
  SELECT j.experience_level, a.skill_name AS skill_a, b.skill_name AS skill_b,
         count(DISTINCT j.job_id) AS co_count
  FROM warehouse_jobs j
  JOIN warehouse_job_skills a ON a.job_id = j.job_id
  JOIN warehouse_job_skills b ON b.job_id = j.job_id AND a.skill_name < b.skill_name
  GROUP BY 1, 2, 3)
SELECT experience_level, skill_a, skill_b, co_count FROM (
  SELECT *, row_number() OVER (PARTITION BY experience_level
                               ORDER BY co_count DESC, skill_a, skill_b) AS r FROM pairs)
WHERE r = 1
"""


def skill_share_by_role_city(jobs: DataFrame, links: DataFrame) -> DataFrame:
    """Share of the jobs of each (role, city) that ask for each skill."""
    keyed = jobs.select("job_id", F.col("title_normalized").alias("role"), "city")
    totals = keyed.groupBy("role", "city").agg(F.count(F.lit(1)).alias("jobs_total"))
    with_skill = (links.join(keyed, "job_id").groupBy("role", "city", "skill_name")
                  .agg(F.count_distinct("job_id").alias("jobs_with_skill")))
    cond = (with_skill["role"].eqNullSafe(totals["role"])
            & with_skill["city"].eqNullSafe(totals["city"]))
    return (with_skill.join(totals, cond)
            .select(with_skill["role"], with_skill["city"], "skill_name", "jobs_with_skill",
                    "jobs_total",
                    _pct(F.col("jobs_with_skill"), F.col("jobs_total")).alias("pct"))
            .orderBy("role", "city", "skill_name"))


SKILL_SHARE_BY_ROLE_CITY_SQL = """
WITH t AS (SELECT title_normalized AS role, city, count(*) AS jobs_total
           FROM warehouse_jobs GROUP BY ALL),
s AS (SELECT j.title_normalized AS role, j.city, l.skill_name,
             count(DISTINCT l.job_id) AS jobs_with_skill
      FROM warehouse_job_skills l JOIN warehouse_jobs j ON l.job_id = j.job_id GROUP BY ALL)
SELECT s.role, s.city, s.skill_name, s.jobs_with_skill, t.jobs_total,
       round(s.jobs_with_skill * 100.0::DOUBLE / t.jobs_total, 2) AS pct
FROM s JOIN t ON s.role IS NOT DISTINCT FROM t.role AND s.city IS NOT DISTINCT FROM t.city
"""


def links_of_postings(clean: DataFrame) -> DataFrame:
    """Job-skill links of cleaned postings: one row per job and distinct skill."""
    return clean.select("job_id", F.explode(F.array_distinct("skills")).alias("skill_name"))


def posting_skill_demand(clean: DataFrame, n: int | None = None) -> DataFrame:
    """Skill demand straight from cleaned postings, before any load: each
    posting is one job and its extracted skills are its links.

    One pass: every job emits its skills plus one NULL entry, so the NULL
    group counts all jobs (those without skills too) in the same aggregation
    as the per-skill counts, without a second run of the cleaning.
    """
    entries = F.concat(F.col("skills"), F.array(F.lit(None).cast("string")))
    counts = (clean.select(F.explode(entries).alias("skill_name"))
              .groupBy("skill_name").agg(F.count(F.lit(1)).alias("job_count")))
    # At most one row per skill rule plus the total: one partition suffices.
    everything = Window.partitionBy()
    total = F.max(F.when(F.col("skill_name").isNull(), F.col("job_count"))).over(everything)
    demand = (counts.withColumn("_jobs", total).filter(F.col("skill_name").isNotNull())
              .select("skill_name", "job_count", _pct(F.col("job_count"), F.col("_jobs"))
                      .alias("pct_of_jobs"))
              .orderBy(F.desc("job_count"), F.asc("skill_name")))
    return demand if n is None else demand.limit(n)


def skill_demand_by_month(jobs: DataFrame, links: DataFrame) -> DataFrame:
    """Jobs asking for each skill per UTC month of ``scraped_at``, and their
    percentage (2 decimals) of that month's stored jobs; NULL scrape times
    form their own month.  Month ascending, then count descending, skill."""
    per_job = jobs.select("job_id", F.trunc("scraped_at", "month").alias("month"))
    totals = per_job.groupBy("month").agg(F.count(F.lit(1)).alias("_month_jobs"))
    counts = (links.join(per_job, "job_id").groupBy("month", "skill_name")
              .agg(F.count_distinct("job_id").alias("job_count")))
    # One total per month: a small side.
    joined = counts.join(totals.withColumnRenamed("month", "_m"),
                         counts["month"].eqNullSafe(F.col("_m")))
    return (joined.select("month", "skill_name", "job_count",
                          _pct(F.col("job_count"), F.col("_month_jobs")).alias("pct_of_jobs"))
            .orderBy(F.asc_nulls_first("month"), F.desc("job_count"), F.asc("skill_name")))


SKILL_DEMAND_BY_MONTH_SQL = """
WITH j AS (SELECT job_id, CAST(date_trunc('month', scraped_at AT TIME ZONE 'UTC') AS DATE) AS month
           FROM warehouse_jobs),
     t AS (SELECT month, count(*) AS month_jobs FROM j GROUP BY month)
SELECT j.month, l.skill_name, count(DISTINCT l.job_id) AS job_count,
       round(count(DISTINCT l.job_id) * 100.0 / t.month_jobs, 2) AS pct_of_jobs
FROM warehouse_job_skills l JOIN j ON l.job_id = j.job_id
JOIN t ON t.month IS NOT DISTINCT FROM j.month
GROUP BY j.month, l.skill_name, t.month_jobs
"""
