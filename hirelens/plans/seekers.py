"""Reports for job seekers and for those who run the searches: what to learn next,
and which searched role a job really belongs to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.session import new_work_dir

LEAST_SIMILARITY = 0.3
WORD = r"[\p{L}\p{Nd}]+"


def word_pieces(text: Column) -> Column:
    """The distinct pieces of three characters within the words of a text.

    Each word counts with two spaces before and one after it, so its first letters
    weigh more than its last.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0)
    cut = F.transform(F.array_distinct(words), lambda word: F.transform(
        F.sequence(F.lit(1), F.length(word) + 1),
        lambda at: F.substr(F.concat(F.lit("  "), word, F.lit(" ")), at, F.lit(3))))
    return F.array_distinct(F.flatten(cut))


def match_roles(jobs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``job_id, role, similarity``: the searched role that each job's title resembles most.

    Similarity is the share of word pieces that both have.  Titles and roles meet only
    where they share a piece, each distinct title once.  Of equally similar roles the
    smallest name wins; below ``least`` the role is null.
    """
    def pieces_of(texts: DataFrame, name: str) -> DataFrame:
        cut = texts.distinct().withColumn("pieces", word_pieces(F.col(name)))
        return cut.select(name, F.size("pieces").alias(f"{name}_size"), F.explode("pieces").alias("piece"))

    titles = pieces_of(jobs.select("title"), "title")
    roles = pieces_of(jobs.select(F.col("search_query").alias("role")), "role")
    both = F.count("*")
    pairs = titles.join(roles, "piece").groupBy("title", "title_size", "role", "role_size").agg(
        (both / (F.col("title_size") + F.col("role_size") - both)).alias("similarity"))
    best = pairs.groupBy("title").agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), "role")).alias("best"))
    similarity = F.coalesce(-F.col("best.unlike"), F.lit(0.0))
    return jobs.select("job_id", "title").join(best, "title", "left").select(
        "job_id", F.when(similarity >= least, F.col("best.role")).alias("role"), similarity.alias("similarity"))


def learning_path(jobs: DataFrame, links: DataFrame, known: Sequence[str] = ()) -> DataFrame:
    """``step, skill_name, jobs_gained, jobs_covered``: which skill to learn next, each time.

    The next skill is the one that completes the demands of the most jobs, then the one
    that the most uncovered jobs ask for, then the smallest name.  Jobs with the same
    demands are counted once and for all, so each step reads distinct demands, not jobs.
    There is one step, and one pass, for each skill that any job asks for.
    """
    spark = jobs.sparkSession
    asked = links.where("skill_name IS NOT NULL").join(jobs.select("job_id"), "job_id", "left_semi")
    demands = (asked.groupBy("job_id").agg(F.array_sort(F.collect_set("skill_name")).alias("skills"))
               .groupBy("skills").agg(F.count("*").alias("jobs")))
    path = new_work_dir(spark, "demands")
    demands.write.parquet(path)
    demands = spark.read.schema("skills array<string>, jobs long").parquet(path)

    learned, steps = list(dict.fromkeys(known)), []
    total = demands.agg(F.sum("jobs")).first()[0] or 0
    covered = None
    while True:
        have = F.array(*map(F.lit, learned)).cast("array<string>")
        open_ = demands.select("jobs", F.array_except("skills", have).alias("missing")).where(F.size("missing") > 0)
        if covered is None:
            covered = total - (open_.agg(F.sum("jobs")).first()[0] or 0)
        best = (open_.select("jobs", F.size("missing").alias("lacks"), F.explode("missing").alias("skill_name"))
                .groupBy("skill_name").agg(F.sum(F.when(F.col("lacks") == 1, F.col("jobs")).otherwise(0)).alias("gained"),
                                           F.sum("jobs").alias("asking"))
                .orderBy(F.desc("gained"), F.desc("asking"), "skill_name").first())
        if best is None:
            break
        covered += best["gained"]
        learned.append(best["skill_name"])
        steps.append((len(steps) + 1, best["skill_name"], best["gained"], covered))
    return spark.createDataFrame(steps, "step int, skill_name string, jobs_gained long, jobs_covered long")
