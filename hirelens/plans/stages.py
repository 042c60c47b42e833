"""End-to-end stages: clean and load run files, reload a snapshot.

A stage writes everything it produces (snapshot, warehouse partitions, audit
row) so that a rerun after a stop, with the same ``run_id`` and ``as_of``,
ends in the same state as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.operators import clean as C
from hirelens.operators.coerce import coerce_job_rows
from hirelens.operators.warehouse import LoadOutcome, Warehouse, _delete, load_batch
from hirelens.sources import csv_snapshot as csv
from hirelens.sources import raw_json as rj

RUNS_RESULT = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("files_read", T.LongType()),
    T.StructField("files_quarantined", T.LongType()), T.StructField("total_scraped", T.LongType()),
    T.StructField("inserted", T.LongType()), T.StructField("skipped", T.LongType()),
    T.StructField("skills_inserted", T.LongType()),
])
FILE_RESULT = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("total_scraped", T.LongType()), T.StructField("inserted", T.LongType()),
    T.StructField("skipped", T.LongType()), T.StructField("skills_inserted", T.LongType()),
])
SEARCH_RESULT = T.StructType([
    T.StructField("search_query", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("batch_rows", T.LongType()), T.StructField("inserted", T.LongType()),
    T.StructField("skipped", T.LongType()), T.StructField("skills_inserted", T.LongType()),
])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def clean_snapshot_load(wh: Warehouse, postings: DataFrame, snapshot_root: str, run_id: str,
                        as_of: dt.date, load_time: dt.datetime | None = None
                        ) -> tuple[int, LoadOutcome]:
    """Clean raw postings once, write the dated CSV snapshot, load the result.

    Returns the number of clean rows and the load outcome.
    """
    spark = wh.spark
    load_time = load_time or _now()
    staging = f"{wh.root.rstrip('/')}/_staging/clean-{uuid.uuid4().hex[:8]}"
    C.clean_postings(rj.raw_conform(postings)).write.parquet(staging)
    cleaned = spark.read.parquet(staging)
    csv.cleaned_csv_sink(cleaned, snapshot_root, as_of)
    total = cleaned.count()
    outcome = load_batch(wh, coerce_job_rows(cleaned, load_time), run_id, load_time)
    _delete(spark, staging)
    return total, outcome


def clean_and_load_runs(run_files: DataFrame, wh: Warehouse, snapshot_root: str, run_id: str,
                        as_of: dt.date | None = None) -> DataFrame:
    """Read every run file, clean all postings together, snapshot, load as one
    batch, audit; returns files read and quarantined with the load counts.
    Without valid postings (no files, or none readable) an empty batch is
    loaded: the audit row shows zeros."""
    spark = wh.spark
    counts = rj.parse_envelopes(run_files).agg(
        F.count("*").alias("files"), F.count_if(~F.col("valid")).alias("quarantined")).first()
    files, quarantined = counts["files"], counts["quarantined"]
    postings = rj.scan_run_files(run_files)
    total, outcome = clean_snapshot_load(wh, postings, snapshot_root, run_id,
                                         as_of or _now().date())
    return spark.createDataFrame(
        [(run_id, files - quarantined, quarantined, total, outcome.inserted, outcome.skipped,
          outcome.skills_inserted)], RUNS_RESULT)


def load_searches(wh: Warehouse, raw: DataFrame, run_id: str, at_once: int = 4,
                  load_time: dt.datetime | None = None) -> DataFrame:
    """Load each search's postings as a load of its own, several at a time.

    A search is a distinct ``search_query`` of ``raw``; its load's run id is ``run_id``
    and the search's number in their order.  Returns ``search_query, run_id, batch_rows,
    inserted, skipped, skills_inserted`` per load.  A stopped call is repeated with the
    same ``run_id``.
    """
    found = raw.select("search_query").distinct().orderBy("search_query").collect()
    load_time = load_time or _now()

    def one(number: int, query: str | None) -> tuple:
        rows = raw.where(F.col("search_query").eqNullSafe(F.lit(query).cast("string")))
        batch = coerce_job_rows(C.clean_postings(rows), load_time)
        out = load_batch(wh, batch, f"{run_id}-{number:03d}", load_time)
        return (query, out.run_id, out.inserted + out.skipped, out.inserted, out.skipped, out.skills_inserted)

    with ThreadPoolExecutor(at_once) as pool:
        results = list(pool.map(one, range(len(found)), [r["search_query"] for r in found]))
    return wh.spark.createDataFrame(results, SEARCH_RESULT)


def clean_and_load_file(run_files: DataFrame, file_name: str, wh: Warehouse, snapshot_root: str,
                        run_id: str, as_of: dt.date | None = None) -> DataFrame:
    """The clean-and-load stage for one named run file; an unreadable or empty
    file loads nothing and reports zeros."""
    postings = rj.raw_json_scan(run_files, file_name)
    total, outcome = clean_snapshot_load(wh, postings, snapshot_root, run_id,
                                         as_of or _now().date())
    return wh.spark.createDataFrame(
        [(run_id, file_name, total, outcome.inserted, outcome.skipped, outcome.skills_inserted)],
        FILE_RESULT)


def reload_snapshot(spark: SparkSession, snapshot: str, wh: Warehouse, run_id: str,
                    load_time: dt.datetime | None = None) -> DataFrame:
    """Load a cleaned CSV snapshot folder into the warehouse."""
    cleaned = csv.cleaned_csv_scan(spark, snapshot)
    outcome = load_batch(wh, coerce_job_rows(cleaned, load_time or _now()), run_id, load_time)
    return outcome.as_frame(spark)


def first_file_name(run_files: DataFrame) -> str:
    """The smallest file name of a set of run files."""
    row = run_files.agg(F.min("file_name").alias("f")).collect()[0]
    if row["f"] is None:
        raise ValueError("no raw run files to read")
    return row["f"]


def scrape_pages_to_runs(pages: DataFrame, folder: str,
                         view_prefix: str | None = None) -> DataFrame:
    """The scrape stage from stored pages: assemble each run's postings and
    write one JSON run file per run that has a result page, with the header
    from its first result page and the run's latest fetch time.  Returns
    ``file_name, run_id, source, total_jobs`` per run."""
    from hirelens.schemas import RAW_FIELDS
    from hirelens.sources import board_pages as bp

    postings = bp.assemble_postings(pages, view_prefix or bp.INDEED_VIEW_PREFIX, ordered=False)
    search = pages.filter(F.col("kind") == "search")
    header = search.groupBy("run_id").agg(
        F.min_by(F.struct("source", "search_query", "search_location"), F.col("page_no"))
        .alias("h"))
    latest = (pages.join(header.select("run_id"), "run_id", "left_semi")
              .groupBy("run_id").agg(F.max("fetched_at").alias("latest")))
    job = F.struct(F.col("page_no"), F.col("card_no"), *[F.col(n) for n in RAW_FIELDS])
    jobs = postings.groupBy("run_id").agg(F.sort_array(F.collect_list(job)).alias("_jobs"))
    empty = F.array().cast(jobs.schema["_jobs"].dataType)
    runs = (header.join(latest, "run_id").join(jobs, "run_id", "left")
            .withColumn("_jobs", F.coalesce("_jobs", empty)))
    envelopes = runs.select(
        F.concat(F.col("h.source"), F.lit("_"), F.col("run_id"), F.lit(".json")).alias("file_name"),
        "run_id", F.col("h.source").alias("source"), F.col("h.search_query").alias("query"),
        F.col("h.search_location").alias("location"),
        bp.iso_text(F.col("latest")).alias("scraped_at"),
        F.size("_jobs").cast("long").alias("total_jobs"),
        F.transform("_jobs", lambda j: F.struct(*[j[n].alias(n) for n in RAW_FIELDS]))
        .alias("jobs"))
    rj.write_envelopes(envelopes, folder)
    # The names written, from the result pages alone (no page parsing again).
    names = header.select(F.concat(F.col("h.source"), F.lit("_"), F.col("run_id"),
                                   F.lit(".json")).alias("file_name"))
    written = rj.written_headers(pages.sparkSession, folder, names)
    return written.select("file_name", "env.run_id", "env.source", "env.total_jobs")


def scheduled_refresh(pages: DataFrame, root: str, run_id: str, view_prefix: str | None = None,
                      as_of: dt.date | None = None) -> DataFrame:
    """The scheduled end-to-end refresh under ``root``: stored pages to run
    files, run files cleaned and loaded into the warehouse, then the chart
    datasets and the dashboard export.  Returns the export's manifest.

    A rerun with the same ``root`` and ``run_id`` rewrites the run files and
    reports and loads nothing twice.
    """
    from hirelens.plans.dashboard import EXPORT_DATASETS, analyze_reports

    spark = pages.sparkSession
    root = root.rstrip("/")
    scrape_pages_to_runs(pages, f"{root}/run-files", view_prefix)
    run_files = rj.read_run_folder(spark, f"{root}/run-files")
    wh = Warehouse.open_or_create(spark, f"{root}/warehouse")
    clean_and_load_runs(run_files, wh, f"{root}/snapshots", run_id, as_of)
    manifest = analyze_reports(wh.jobs(), wh.job_skills(), f"{root}/reports")
    return manifest.filter(F.col("dataset").isin([name for name, _, _ in EXPORT_DATASETS]))
