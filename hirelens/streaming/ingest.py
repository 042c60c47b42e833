"""Continuous clean-and-load of raw run files landing in a folder.

Run files land in a folder (any layout below it, for example the
``file_name=<name>/`` folders :func:`hirelens.sources.raw_json.raw_json_sink`
writes), or as rows of a table, which suits many files.  Each micro-batch takes all
files that have landed since the last one; their modification time, or the table's
``arrived_at``, is their arrival time.  It:

1. parses the files (invalid JSON goes to quarantine),
2. loads every valid file as its own load, in arrival order then name
   (:func:`hirelens.operators.replay.load_files`), so a job is inserted by the
   first-arriving file that holds it and never again,
3. writes the per-file counts and the report deltas of the jobs it inserted.

Everything a micro-batch writes is keyed by its batch id or its files' run
ids and replaced on a rerun, so a stream stopped at any point and restarted
on the same checkpoint ends in the same state as an uninterrupted one.  The
warehouse itself is the dedup state: no watermark ever lets an old job back
in, however late a copy arrives.

Reports kept current: weekly jobs per board and role, skill demand, and
jobs and mean minimum salary per city.
Each micro-batch adds one small delta table per report (rows per week or per
skill, not per job); the current report sums the deltas.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hirelens.operators.replay import load_files
from hirelens.operators.warehouse import PARTITION, Warehouse
from hirelens.schemas import RUN_FILE
from hirelens.sources.raw_json import landed_files, parse_envelopes, postings_of

RESULT = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("inserted", T.LongType()),
    T.StructField("skipped", T.LongType()), T.StructField("skills_inserted", T.LongType()),
])
SEED_BATCH = -1


def run_file_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None,
                    glob: str | None = None) -> DataFrame:
    """Streaming ``(file_name, body, arrived_at)`` rows, one per landed file.

    Without ``files_per_trigger`` a micro-batch has all files that have landed, so files
    that arrived at the same time always meet in one, which loads them by name.  A
    limit splits a backlog, and may part such files in any order.
    """
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True)
              # Every landed file counts, however old its time stamp.
              .option("maxFileAge", "36500d"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return landed_files(reader.load(landing))


def run_table_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ``(file_name, body, arrived_at)`` rows of a Parquet table of run files.

    A micro-batch has all rows added to ``folder`` since the last one.  Creating, listing and
    opening a file of its own for each run takes longer than reading it; here many share one.
    """
    return (spark.readStream.schema(RUN_FILE).option("recursiveFileLookup", True)
            .option("maxFileAge", "36500d").parquet(folder))


@dataclass
class StreamFolders:
    """Where a stream keeps its progress, results and report deltas."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def key(self) -> str:
        """A short stable name for this stream, used in its load partitions."""
        return hashlib.sha1(self.root.encode()).hexdigest()[:10]

    def batch(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id}"


def _jobs_deltas(jobs: DataFrame) -> DataFrame:
    week = F.date_trunc("week", F.col("scraped_at")).cast("date")
    return jobs.groupBy(week.alias("week"), "source", F.col("search_query").alias("role")).agg(
        F.count(F.lit(1)).alias("jobs_posted"))


def _write_deltas(folders: StreamFolders, batch_id: int, jobs: DataFrame,
                  links: DataFrame) -> None:
    """The batch's report deltas; ``job_totals`` goes last and marks them done."""
    _jobs_deltas(jobs).write.mode("overwrite").parquet(folders.batch("weekly_jobs", batch_id))
    (links.groupBy("skill_name").agg(F.count(F.lit(1)).alias("job_count"))
     .write.mode("overwrite").parquet(folders.batch("skill_jobs", batch_id)))
    (jobs.filter(F.col("city").isNotNull() & (F.col("city") != "")).groupBy("city")
     .agg(F.count(F.lit(1)).alias("jobs"), F.count("salary_min").alias("salaried"),
          F.sum("salary_min").alias("salary_sum"))
     .write.mode("overwrite").parquet(folders.batch("city_jobs", batch_id)))
    (jobs.agg(F.count(F.lit(1)).alias("jobs"))
     .write.mode("overwrite").parquet(folders.batch("job_totals", batch_id)))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def seed_reports(wh: Warehouse, folders: StreamFolders) -> None:
    """Report deltas of the jobs stored before the stream started (once)."""
    if _exists(wh.spark, folders.batch("job_totals", SEED_BATCH) + "/_SUCCESS"):
        return
    _write_deltas(folders, SEED_BATCH, wh.jobs(), wh.job_skills())


def process_batch(wh: Warehouse, folders: StreamFolders, files: DataFrame, batch_id: int,
                  load_time: dt.datetime | None = None) -> None:
    """Load one micro-batch of run files and record its results and deltas."""
    # Each file is opened and parsed once; all steps below read the result.
    parsed = parse_envelopes(files, ["arrived_at"]).persist()
    valid = (parsed.filter("valid").select("file_name")
             .join(parsed.select("file_name", "arrived_at"), "file_name"))
    (parsed.filter(~F.col("valid"))
     .select("file_name", F.lit("invalid JSON").alias("reason"))
     .write.mode("overwrite").parquet(folders.batch("quarantine", batch_id)))

    postings = postings_of(parsed)
    group = f"stream-{folders.key}-{batch_id}"
    loaded = load_files(wh, postings, ["arrived_at"], load_time,
                        files=valid.select("file_name", "arrived_at"), group=group,
                        running_total=False)
    invalid = parsed.filter(~F.col("valid")).select(
        "file_name", *[F.lit(None).cast("long").alias(c) for c in
                       ("inserted", "skipped", "skills_inserted")])
    (loaded.select("file_name", "inserted", "skipped", "skills_inserted").unionByName(invalid)
     .write.mode("overwrite").parquet(folders.batch("results", batch_id)))

    jobs = wh.read("jobs", with_partition=True).filter(F.col(PARTITION) == group)
    links = wh.read("job_skills", with_partition=True).filter(F.col(PARTITION) == group)
    _write_deltas(folders, batch_id, jobs, links)
    parsed.unpersist()


def start_ingest(spark: SparkSession, landing: str, wh: Warehouse, state_root: str,
                 files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str | None = None, table: bool = False) -> StreamingQuery:
    """Start the clean-and-load stream from ``landing`` into ``wh``.

    ``landing`` has a file for each run, or with ``table`` the Parquet files of a run-file
    table (:func:`run_table_stream`), where ``files_per_trigger`` has no meaning.
    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the stream keeps running with ``processing_time`` triggers.
    Restarting on the same ``state_root`` resumes where it stopped.
    """
    if table and files_per_trigger:
        raise ValueError("files_per_trigger needs a file for each run, not a table")
    folders = StreamFolders(state_root.rstrip("/"))
    seed_reports(wh, folders)
    landed = run_table_stream(spark, landing) if table else run_file_stream(spark, landing, files_per_trigger)
    writer = (landed.writeStream
              .foreachBatch(lambda df, batch_id: process_batch(wh, folders, df, batch_id))
              .option("checkpointLocation", folders.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_results(spark: SparkSession, state_root: str) -> DataFrame:
    """One row per processed run file: ``file_name, inserted, skipped,
    skills_inserted`` (all NULL for a quarantined file)."""
    folders = StreamFolders(state_root.rstrip("/"))
    return spark.read.schema(RESULT).parquet(folders.table("results")).select(*RESULT.names)


def quarantined(spark: SparkSession, state_root: str) -> DataFrame:
    """``file_name, reason`` of every run file the stream could not parse."""
    folders = StreamFolders(state_root.rstrip("/"))
    return (spark.read.schema("file_name string, reason string")
            .parquet(folders.table("quarantine")).select("file_name", "reason"))


def current_jobs_over_time(spark: SparkSession, state_root: str) -> DataFrame:
    """Weekly jobs per board and search role over the warehouse as it stands."""
    folders = StreamFolders(state_root.rstrip("/"))
    deltas = spark.read.schema("week date, source string, role string, jobs_posted bigint") \
        .parquet(folders.table("weekly_jobs"))
    return (deltas.groupBy("week", "source", "role")
            .agg(F.sum("jobs_posted").cast("long").alias("jobs_posted"))
            .orderBy(F.asc_nulls_first("week"), F.asc_nulls_first("source"),
                     F.asc_nulls_first("role")))


def current_skill_demand(spark: SparkSession, state_root: str) -> DataFrame:
    """Skill demand (jobs per skill and percentage of all stored jobs) over
    the warehouse as it stands."""
    folders = StreamFolders(state_root.rstrip("/"))
    skills = spark.read.schema("skill_name string, job_count bigint") \
        .parquet(folders.table("skill_jobs"))
    total = spark.read.schema("jobs bigint").parquet(folders.table("job_totals")) \
        .agg(F.sum("jobs")).scalar()
    counts = skills.groupBy("skill_name").agg(F.sum("job_count").cast("long").alias("job_count"))
    pct = F.round(F.try_divide(F.col("job_count") * F.lit(100.0), total), 2)
    return (counts.select("skill_name", "job_count", pct.alias("pct_of_jobs"))
            .orderBy(F.desc("job_count"), F.asc("skill_name")))


def current_location_heatmap(spark: SparkSession, state_root: str) -> DataFrame:
    """Jobs and mean minimum salary (0 decimals) per non-empty city over the
    warehouse as it stands."""
    folders = StreamFolders(state_root.rstrip("/"))
    deltas = spark.read.schema(
        "city string, jobs bigint, salaried bigint, salary_sum decimal(25,2)").parquet(
        folders.table("city_jobs"))
    merged = deltas.groupBy("city").agg(F.sum("jobs").alias("job_count"),
                                        F.sum("salaried").alias("salaried"),
                                        F.sum("salary_sum").alias("salary_sum"))
    # The mean as an average of decimals is computed: exact sum over count,
    # kept to 6 decimals, then rounded to whole units.
    mean = F.try_divide(F.col("salary_sum"), F.col("salaried")).cast("decimal(19,6)")
    return (merged.select("city", F.col("job_count").cast("long").alias("job_count"),
                          F.round(mean, 0).cast("double").alias("avg_salary"))
            .orderBy(F.desc("job_count"), F.asc("city")))
