"""Find skills that postings ask for but no skill rule knows.

Known skills show where skills stand in a description: in lists, after certain words,
written in certain ways.  Each such place is worth the share of known skills among the
terms found there, and a term is worth the mean of its places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions import rules as R
from hirelens.functions.tagging import extract_skills

RUN = r"[+#.\-]*[\p{L}\p{Nd}][\p{L}\p{Nd}+#.\-]*"
DOUBT = 5.0  # a place seen so many times gets half of its share


def term_of(run: Column) -> Column:
    """A run of term characters in lower case, without signs before it or full stops and hyphens after it."""
    return F.regexp_replace(F.lower(run), r"^[^\p{L}\p{Nd}]+|[.\-]+$", "")


def _places(text: Column) -> Column:
    """An array of (term, places) for every term of a text, in order."""
    runs = F.regexp_extract_all(text, F.lit(RUN), 0)
    gaps = F.transform(F.split(text, RUN), lambda g: F.regexp_replace(g, r"\s+", " "))
    near = F.transform(runs, lambda r: F.regexp_replace(F.lower(r), r"\p{Nd}+", "0"))
    edge = F.array(F.lit(""))
    rows = F.arrays_zip(runs.alias("run"), gaps.alias("left"), F.slice(gaps, 2, F.size(gaps)).alias("right"),
                        F.concat(edge, near).alias("before"),
                        F.concat(F.slice(near, 2, F.size(near)), edge).alias("after"))

    def place(row: Column) -> Column:
        run, left = row["run"], row["left"]
        right = F.concat(F.regexp_extract(run, r"[.\-]*$", 0), row["right"])
        written = (F.when(run.rlike(r"\p{Lu}.*\p{Lu}"), "AA").when(run.rlike(r"^\P{L}*\p{Lu}"), "Aa")
                   .when(run.rlike(r"\p{L}"), "aa").otherwise("0"))
        stop = F.regexp_extract(row["before"], r"[.\-]*$", 0)
        return F.struct(term_of(run).alias("term"), F.array(
            F.concat_ws("\t", F.lit("before"), row["before"], left),
            F.concat_ws("\t", F.lit("after"), right, row["after"]),
            F.concat_ws("\t", F.lit("between"), stop, left, right, written)).alias("places"))

    return F.transform(F.filter(rows, lambda r: r["run"].isNotNull()), place)


def unlisted_skills(jobs: DataFrame, skill_rules: Sequence[tuple[str, str]] = R.SKILL_RULES,
                    min_jobs: int = 5) -> DataFrame:
    """``term, jobs, score`` of every term that no rule matches and at least ``min_jobs`` jobs contain.

    Higher scores, from 0 to 1, mean likelier skills.
    """
    text = jobs.select(F.coalesce("description", F.lit("")).alias("text"))
    runs = F.regexp_extract_all("text", F.lit(RUN), 0)
    terms = (text.select(F.explode(F.array_distinct(F.transform(runs, term_of))).alias("term"))
             .groupBy("term").agg(F.count("*").alias("jobs"))
             .withColumn("known", F.size(extract_skills(F.col("term"), skill_rules)) > 0))
    found = (text.select(F.explode(_places(F.col("text"))).alias("at"))
             .select("at.term", F.explode("at.places").alias("place"))
             .groupBy("term", "place").agg(F.count("*").alias("n")).join(terms, "term"))
    worth = found.groupBy("place").agg(
        (F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)) / (F.sum("n") + DOUBT)).alias("worth"))
    return (found.where(~F.col("known") & (F.col("jobs") >= min_jobs)).join(worth, "place")
            .groupBy("term", "jobs").agg((F.sum(F.col("n") * F.col("worth")) / F.sum("n")).alias("score")))
