"""Reports on the job market: what skills pay, how long postings stay, which are the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import has_text, normalize_whitespace
from hirelens.operators import clean as C
from hirelens.operators.coerce import scrape_time

SKILL_SALARY_PREMIUM_SQL = """
WITH paid AS (SELECT job_id, salary_currency AS cur, salary_min::DOUBLE AS pay
              FROM warehouse_jobs WHERE salary_min IS NOT NULL),
asked AS (SELECT DISTINCT skill_name, cur FROM warehouse_job_skills JOIN paid USING (job_id)),
told AS (SELECT a.skill_name, a.cur, p.pay, l.job_id IS NOT NULL AS linked
         FROM asked a JOIN paid p ON p.cur IS NOT DISTINCT FROM a.cur
         LEFT JOIN (SELECT DISTINCT * FROM warehouse_job_skills) l
           ON l.job_id = p.job_id AND l.skill_name = a.skill_name),
medians AS (SELECT skill_name, cur, count(*) FILTER (linked) AS jobs_with, count(*) FILTER (NOT linked) AS jobs_without,
                   quantile_cont(pay, 0.5) FILTER (linked) AS median_with,
                   quantile_cont(pay, 0.5) FILTER (NOT linked) AS median_without
            FROM told GROUP BY ALL)
SELECT skill_name, cur AS salary_currency, jobs_with, jobs_without, median_with, median_without,
       CASE WHEN median_without <> 0 THEN (median_with - median_without) * 100 / median_without END AS premium_pct
FROM medians
"""


def skill_salary_premium(jobs: DataFrame, links: DataFrame) -> DataFrame:
    """Per skill and currency, the median minimum salary of the jobs that ask for the skill
    and of those that don't.

    The jobs without a skill are never listed skill by skill.  Their median follows from
    two cumulative counts, that of all the currency's jobs and that of the skill's: the
    k-th job without the skill is the (k + w)-th of all, where w jobs with it earn less.
    """
    pay = F.col("salary_min").cast("double")
    currency = F.coalesce(F.concat(F.lit("="), "salary_currency"), F.lit(""))  # joins need non-null keys
    paid = jobs.where("salary_min IS NOT NULL").select("job_id", currency.alias("cur"), pay.alias("pay"))
    up_to = Window.partitionBy("cur").orderBy("pay")
    scale = (paid.groupBy("cur", "pay").agg(F.count("*").alias("n"))
             .select("cur", "pay", F.sum("n").over(up_to).alias("all_up_to"),
                     F.sum("n").over(Window.partitionBy("cur")).alias("all_jobs")))
    asked = (links.select("job_id", "skill_name").distinct().join(paid, "job_id")
             .groupBy("skill_name", "cur", "pay").agg(F.count("*").alias("n")))
    by_skill = Window.partitionBy("skill_name", "cur")
    steps = asked.join(scale, ["cur", "pay"]).select(
        "skill_name", "cur", "pay", "all_jobs", "all_up_to",
        F.sum("n").over(by_skill.orderBy("pay")).alias("with_up_to"),
        F.sum("n").over(by_skill).alias("jobs_with"))
    without = F.col("all_jobs") - F.col("jobs_with")

    def middle(n: Column) -> list[Column]:
        return [F.floor((n + 1) / 2), F.floor(n / 2) + 1]

    less = F.col("all_up_to") - F.col("with_up_to")
    found = [F.min(F.when(F.col("with_up_to") >= k, F.col("pay"))).alias(f"with{i}")
             for i, k in enumerate(middle(F.col("jobs_with")))]
    for i, k in enumerate(middle(without)):
        # The wanted job earns no more than the first salary below which enough others lie.
        found += [F.min(F.when(less >= k, F.col("pay"))).alias(f"most{i}"),
                  (F.first(k) + F.coalesce(F.max(F.when(less < k, F.col("with_up_to"))), F.lit(0)))
                  .cast("long").alias(f"rank{i}")]
    skills = steps.groupBy("skill_name", "cur").agg(
        F.first("jobs_with").alias("jobs_with"), F.first(without).alias("jobs_without"), *found)

    # One pass over each currency's salaries looks up the ranks of all its skills.
    wanted = skills.select("cur", F.explode(F.array("rank0", "rank1")).alias("rank")).distinct()
    marks = (scale.select("cur", F.col("all_up_to").alias("rank"), F.lit(1).alias("kind"), "pay")
             .unionByName(wanted.select("cur", "rank", F.lit(0).alias("kind"), F.lit(None).cast("double").alias("pay"))))
    onward = Window.partitionBy("cur").orderBy("rank", "kind").rowsBetween(0, Window.unboundedFollowing)
    looked_up = (marks.withColumn("at", F.first("pay", ignorenulls=True).over(onward))
                 .where("kind = 0").select("cur", "rank", "at"))
    for i in (0, 1):
        skills = skills.join(looked_up.select("cur", F.col("rank").alias(f"rank{i}"), F.col("at").alias(f"at{i}")),
                             ["cur", f"rank{i}"], "left")
    median_with = (F.col("with0") + F.col("with1")) / 2
    median_without = F.when(F.col("jobs_without") > 0,
                            (F.least("most0", "at0") + F.least("most1", "at1")) / 2)
    return (skills.select("skill_name", F.when(F.col("cur") != "", F.substring("cur", 2, 1 << 20)).alias("salary_currency"),
                          "jobs_with", "jobs_without", median_with.alias("median_with"),
                          median_without.alias("median_without"))
            .withColumn("premium_pct", F.try_divide((F.col("median_with") - F.col("median_without")) * 100,
                                                    F.col("median_without"))))


def posting_lifespans(raw: DataFrame) -> DataFrame:
    """How long each posting was online, from every scrape that found it.

    ``runs_missed`` counts the later runs of the search that last found the posting.
    Runs are ranked within their search once, and a posting reads the rank of its last
    run there.
    """
    search = ["source", "search_query", "search_location"]
    # Null search terms are terms too, and joins need non-null keys.
    key = F.to_json(F.struct(*[F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(c) for c in search]))
    runs = raw.select(key.alias("search"), "file_name").distinct()
    later = runs.select("search", "file_name", (F.row_number().over(
        Window.partitionBy("search").orderBy(F.desc("file_name"))) - 1).cast("long").alias("runs_missed"))

    arrival = F.struct("file_name", "pos")
    paid = F.when(has_text(F.col("salary_raw")), arrival)
    seen = C.prepare_keys(raw.withColumn("search", key))
    # One row per posting and run first, so that repeated scrapes meet in small groups.
    per_run = seen.groupBy("job_id", "file_name").agg(
        F.min(scrape_time(F.col("scraped_at"))).alias("first_seen"),
        F.max(scrape_time(F.col("scraped_at"))).alias("last_seen"),
        F.max_by("search", "pos").alias("search"),
        F.min_by(F.struct(arrival.alias("at"), "salary_raw"), paid).alias("first_paid"),
        F.max_by(F.struct(arrival.alias("at"), "salary_raw"), paid).alias("last_paid"))
    postings = per_run.groupBy("job_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.count("*").alias("runs_seen"), F.max("file_name").alias("file_name"),
        F.max_by("search", "file_name").alias("search"),
        F.min_by("first_paid.salary_raw", "first_paid.at").alias("first_salary"),
        F.max_by("last_paid.salary_raw", "last_paid.at").alias("last_salary"))
    return postings.join(later, ["search", "file_name"]).select(
        "job_id", "first_seen", "last_seen", "runs_seen", "runs_missed", "first_salary", "last_salary")


def posting_dates(raw: DataFrame) -> DataFrame:
    """``job_id, posted_on, exact``: when each posting went online, as far as its scrapes tell.

    Boards give a date, or a time before the scrape.  '30+ days ago' and unknown wordings
    only say that the posting is no younger, so they give a date that isn't exact.  The
    earliest date of all scrapes counts.
    """
    told = F.regexp_replace(F.lower(normalize_whitespace(F.col("date_posted"))), "^posted ?", "")
    date = F.try_to_date(F.substring(told, 1, 10), "yyyy-MM-dd")
    scraped = scrape_time(F.col("scraped_at")).cast("date")
    days = F.regexp_extract(told, r"^([0-9]{1,4})(\+ days| days?) ago$", 1).try_cast("int")
    exact = date.isNotNull() | told.isin("just posted", "today") | told.rlike("^[0-9]{1,4} days? ago$")
    posted = F.coalesce(date, F.date_sub(scraped, F.coalesce(days, F.lit(0))))
    rows = C.prepare_keys(raw.withColumn("posted", F.when(
        posted.isNotNull(), F.struct(posted.alias("on"), (~exact).alias("bound")))))
    return rows.groupBy("job_id").agg(F.min("posted").alias("posted")).select(
        "job_id", F.col("posted.on").alias("posted_on"), (~F.col("posted.bound")).alias("exact"))


def merge_openings(jobs: DataFrame, links: DataFrame) -> DataFrame:
    """Jobs with the same role, company and city as one opening, whatever the board.

    The name comes from the job with the smallest id, the salary from the one that was
    scraped first among those that state one.  A job without role, company or city is
    an opening of its own.
    """
    parts = [F.lower(normalize_whitespace(F.col(c))) for c in ("title_normalized", "company", "city")]
    complete = (parts[0] != "") & (parts[1] != "") & (parts[2] != "")
    # Lengths keep the parts apart; an id of its own can't look like them.
    shared = F.concat_ws("|", *[F.concat(F.length(p), F.lit(":"), p) for p in parts])
    keyed = jobs.withColumn("opening", F.when(complete, shared).otherwise(F.concat(F.lit("job "), "job_id")))
    first_paid = F.when(F.col("salary_min").isNotNull(), F.struct(
        F.col("scraped_at").isNull().alias("undated"), "scraped_at", "job_id"))
    openings = keyed.groupBy("opening").agg(
        F.min("job_id").alias("opening_id"), F.min_by(F.struct("title", "company", "city"), "job_id").alias("name"),
        F.count("*").alias("jobs"), F.array_sort(F.collect_set("source")).alias("sources"),
        F.min("scraped_at").alias("first_scraped"), F.max("scraped_at").alias("last_scraped"),
        F.min_by(F.struct("salary_min", "salary_max", "salary_currency"), first_paid).alias("pay"))
    skills = (links.join(keyed.select("job_id", "opening"), "job_id").groupBy("opening")
              .agg(F.array_sort(F.collect_set("skill_name")).alias("skills")))
    return openings.join(skills, "opening", "left").select(
        "opening_id", "name.*", "jobs", "sources", "first_scraped", "last_scraped", "pay.*",
        F.coalesce("skills", F.array().cast("array<string>")).alias("skills"))
