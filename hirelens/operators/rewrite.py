"""Derive all stored jobs anew after the rules have changed.

Loads never touch stored jobs, so a new skill rule or a mended city rule would only
reach jobs that are yet to come.  ``reapply_rules`` derives every stored job again
from its stored text, writes whole new tables beside the old ones, and switches to
them with one commit.  Readers see the old tables until then and the new ones after.
A rewrite stopped midway leaves the warehouse as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions import rules as R
from hirelens.operators import clean as C
from hirelens.operators.coerce import money
from hirelens.operators.commits import State
from hirelens.operators.warehouse import ID_FILTERS, PARTITION, Warehouse
from hirelens.schemas import JOB_COLUMN_NAMES

Rules = Sequence[tuple[str, str]]
REDERIVED = ["title_normalized", "city", "salary_min", "salary_max", "salary_currency",
             "salary_period", "experience_level"]


def rederive(jobs: DataFrame, links: DataFrame, skill_rules: Rules = R.SKILL_RULES,
             experience_rules: Rules = R.EXPERIENCE_RULES, city_rules: Rules = R.CITY_RULES) -> DataFrame:
    """Each stored job with its derived columns, ``skills`` and ``changed``.

    A description of full length may have been cut when it was loaded.  Such a job keeps
    its level, and its linked skills beside those found.  Columns of ``jobs`` that
    aren't derived pass through.
    """
    new = {name: F.col(name) for name in REDERIVED}
    new |= {name: money(F.col(name)) for name in ("salary_min", "salary_max")}
    # The stored row travels with its new values, so both sides need only one scan.
    found = C.normalize_whitespace(jobs.withColumn("stored", F.struct(*jobs.columns)))
    found = C.derive_fields(found, skill_rules, experience_rules, city_rules)
    linked = links.groupBy("job_id").agg(F.array_sort(F.collect_set("skill_name")).alias("linked"))
    joined = (found.select("job_id", "stored", "skills", F.struct(*[c.alias(n) for n, c in new.items()]).alias("new"))
              .join(linked, "job_id", "left")
              .withColumn("linked", F.coalesce("linked", F.array().cast("array<string>"))))
    cut = F.coalesce(F.length("stored.description") >= R.DESCRIPTION_MAX_CHARS, F.lit(False))
    skills = F.when(cut, F.array_sort(F.array_union("skills", "linked"))).otherwise(F.col("skills"))
    level = F.when(cut, F.col("stored.experience_level")).otherwise(F.col("new.experience_level"))

    def value(name: str) -> Column:
        if name == "experience_level":
            return level.alias(name)
        return F.col(f"new.{name}" if name in REDERIVED else f"stored.{name}").alias(name)

    rows = joined.select(*[value(c) for c in jobs.columns], skills.alias("skills"), "stored", "linked")
    same = F.col("skills") == F.col("linked")
    for name in REDERIVED:
        same = same & F.col(name).eqNullSafe(F.col(f"stored.{name}"))
    return rows.withColumn("changed", ~same).drop("stored", "linked")


def _append(df: DataFrame, path: str) -> None:
    """Add rows to a table by load; large loads are spread over several files."""
    (df.hint("rebalance", PARTITION).write.mode("append").options(**ID_FILTERS)
     .partitionBy(PARTITION).parquet(path))


def reapply_rules(wh: Warehouse, skill_rules: Rules = R.SKILL_RULES,
                  experience_rules: Rules = R.EXPERIENCE_RULES,
                  city_rules: Rules = R.CITY_RULES) -> DataFrame:
    """Rewrite the warehouse with every job derived anew; return ``job_id``, the derived
    columns, ``skills`` and whether anything ``changed``, for each job.

    Links become exactly the job's skills, new skill names join the skills table, and
    all else stays.  Loads that are committed during the rewrite are derived too before
    the switch.  The tables from before it stay in their folder.
    """
    spark = wh.spark
    state, done = wh.state(), None
    folder = f"tables-{uuid.uuid4().hex[:12]}"
    while True:
        target = State(state.number, folder, state.loads)
        # At first everything, then only what other loads have added meanwhile.
        todo = None if done is None else [x for x in state.loads if x not in done.loads]

        def rows(table: str) -> DataFrame:
            df = wh.read(table, with_partition=True, state=state)
            return df if todo is None else df.filter(F.col(PARTITION).isin(todo))

        fresh = f"{wh.path('derived', target)}/step-{state.number}"
        rederive(rows("jobs"), rows("job_skills").drop(PARTITION), skill_rules, experience_rules,
                 city_rules).write.parquet(fresh)
        derived = spark.read.parquet(fresh)
        _append(derived.select(*JOB_COLUMN_NAMES, PARTITION), wh.path("jobs", target))
        _append(derived.select("job_id", F.explode("skills").alias("skill_name"), PARTITION),
                wh.path("job_skills", target))
        _append(rows("skills"), wh.path("skills", target))
        _append(rows("scrape_runs"), wh.path("scrape_runs", target))
        known = wh.written("skills", target).select("skill_name")
        names = derived.select(F.explode("skills").alias("skill_name")).distinct()
        _append(names.join(known, "skill_name", "left_anti").select(
            "skill_name", F.lit(None).cast("string").alias("category"),
            F.current_timestamp().alias("created_at"), F.lit(None).cast("string").alias(PARTITION)),
            wh.path("skills", target))
        if wh.commits.add(state.moved(folder)):
            break
        before, done, state = state.folder, state, wh.state()
        if state.folder != before:  # another rewrite came first: start from its tables
            done, folder = None, f"tables-{uuid.uuid4().hex[:12]}"
    return (spark.read.option("recursiveFileLookup", True).parquet(wh.path("derived", state.moved(folder)))
            .select("job_id", *REDERIVED, "skills", "changed"))
