"""Estimate the salary of jobs that state none.

The estimate starts at the median salary and is mended fact by fact: level, role,
city, company, board and skills.  Each fact's step is the median of what is still
missing among the jobs with the same value, made smaller where few jobs have it.  A
value that was never seen adds nothing.  Medians keep single absurd salaries from
spoiling a step, and a step stays only if it brings the estimates of jobs that it
wasn't learned from closer to their salaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.session import new_work_dir

FACTS = ["experience_level", "title_normalized", "city", "company", "source", "skill_name"]
ROUNDS = 2
CAUTION = 2          # a value seen in so many jobs gets half of its step
HELD_OUT = "[0-3]"   # first digit of the ids whose salaries are never learned from
CHECKED = "[4-5]"    # and of those that judge each step


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, 10_000)


def estimate_salaries(jobs: DataFrame, links: DataFrame, currency: str = "INR") -> DataFrame:
    """``job_id, held_out, estimated_salary`` (annual, in ``currency``) of every job without
    a minimum salary, and of the held-out jobs that state one in that currency.

    Without a job to learn from there are no rows.
    """
    pay = F.col("salary_min").cast("double")
    starts = F.col("job_id").rlike(f"^{HELD_OUT}")
    stated = F.col("salary_min").isNotNull()
    rows = jobs.where(~stated | (F.col("salary_currency") == currency)).select(
        "job_id", *[F.coalesce(c, F.lit("")).alias(c) for c in FACTS[:-1]],
        (stated & starts).alias("held_out"), (stated & ~starts).alias("known"),
        F.col("job_id").rlike(f"^{CHECKED}").alias("judge"), F.when(~starts, pay).alias("pay"))
    skills = links.select("job_id", "skill_name").distinct()
    state = _kept(rows.withColumn("estimate", F.lit(0.0)))
    start = state.where("known").agg(
        _median("pay").alias("m"), F.min(F.when(F.col("pay") > 0, F.col("pay"))).alias("least")).first()
    if start["m"] is None:
        return state.limit(0).select("job_id", "held_out", F.col("estimate").alias("estimated_salary"))
    state = state.withColumn("estimate", F.lit(start["m"]))

    for fact in FACTS * ROUNDS:
        missing = F.col("pay") - F.col("estimate")
        facts = state.join(skills, "job_id") if fact == "skill_name" else state
        steps = (facts.where("known AND NOT judge").groupBy(fact)
                 .agg((_median(missing) * F.count("*") / (F.count("*") + CAUTION)).alias("step")))
        if fact == "skill_name":  # a job's skills count equally
            steps = facts.select("job_id", fact).join(steps, fact).groupBy("job_id").agg(F.avg("step").alias("step"))
        tried = _kept(state.join(steps, "job_id" if fact == "skill_name" else fact, "left")
                      .withColumn("next", F.col("estimate") + F.coalesce("step", F.lit(0.0))).drop("step"))
        error = tried.where("known AND judge").agg(
            F.sum(F.abs(F.col("pay") - F.col("estimate"))).alias("before"),
            F.sum(F.abs(F.col("pay") - F.col("next"))).alias("after")).first()
        better = error["after"] is not None and error["after"] < error["before"]
        state = tried.withColumn("estimate", F.col("next" if better else "estimate")).drop("next")
    least = start["least"] or 1.0
    return state.where("NOT known").select(
        "job_id", "held_out", F.greatest("estimate", F.lit(float(least) / 2)).alias("estimated_salary"))


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written once, so that later steps don't repeat earlier ones."""
    path = new_work_dir(df.sparkSession, "estimates")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
