import glob
import os

from pyspark.sql import functions as F

from hirelens.operators import clean as C
from hirelens.plans import dashboard as DB
from hirelens.plans import stages
from hirelens.sources import board_pages as bp


def tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    return (spark.read.parquet(f"{base}/warehouse_jobs.parquet"),
            spark.read.parquet(f"{base}/warehouse_job_skills.parquet"))


def test_export_writes_eight_files_with_bom(spark, data_dir, work_dir):
    jobs, links = tables(spark, data_dir)
    manifest = {r["dataset"]: (r["rows"], r["error"])
                for r in DB.dashboard_export(jobs, links, work_dir).collect()}
    assert sorted(manifest) == sorted(name for name, _, _ in DB.EXPORT_DATASETS)
    assert all(error is None for _, error in manifest.values())
    assert manifest["jobs_clean"][0] == jobs.count()
    assert manifest["overview_kpis"][0] == 1
    assert manifest["skills_frequency"][0] == min(50, links.select("skill_name").distinct().count())
    for name in manifest:
        part = sorted(glob.glob(f"{work_dir.removeprefix('file:')}/{name}/part-*.csv"))[0]
        with open(part, encoding="utf-8") as f:
            assert f.readline().startswith("\ufeff")


def test_one_failing_dataset_does_not_stop_the_others(spark, data_dir, work_dir):
    jobs, links = tables(spark, data_dir)

    def broken(jobs, links):
        return jobs.select(F.col("no_such_column"))

    datasets = [("first", lambda j, l: row_count(j), True), ("broken", broken, True),
                ("last", lambda j, l: row_count(l), True)]
    got = {r["dataset"]: (r["rows"], r["error"])
           for r in DB.write_datasets(spark, datasets, jobs, links, work_dir).collect()}
    assert got["first"] == (1, None) and got["last"] == (1, None)
    assert got["broken"][0] is None and "no_such_column" in got["broken"][1]


def row_count(df):
    return df.agg(F.count(F.lit(1)).alias("n"))


def test_analysis_stage_writes_thirteen_datasets(spark, data_dir, work_dir):
    jobs, links = tables(spark, data_dir)
    manifest = DB.analyze_reports(jobs, links, work_dir).collect()
    assert len(manifest) == 13
    assert all(r["error"] is None and r["rows"] > 0 for r in manifest)


def test_refresh_loads_every_distinct_assembled_job(spark, data_dir, work_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "board_pages.parquet"))
    prefix = "https://in.jobs-i.example/viewjob?jk="
    manifest = {r["dataset"]: r["rows"]
                for r in stages.scheduled_refresh(pages, work_dir, "r1", prefix).collect()}
    postings = bp.assemble_postings(pages, prefix).withColumnRenamed("page_no", "file_rank")
    # Arrival order of assembled postings: run, result page, card.
    clean = C.clean_postings(postings, order_by=("run_id", "file_rank", "card_no"))
    assert manifest["jobs_clean"] == clean.select("job_id").distinct().count()
    assert len(manifest) == 8
