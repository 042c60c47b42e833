"""Sources, sinks and warehouse loads as jobs over a folder of the project tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Loads
go into a fresh warehouse under the session's checkpoint folder, seeded with
the folder's ``warehouse_*`` tables, so the given tables are never changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import clean as C
from hirelens.operators import rewrite
from hirelens.operators.coerce import COERCED_COLUMNS
from hirelens.operators.coerce import coerce_job_rows as coerce
from hirelens.operators.replay import replay_files
from hirelens.operators.warehouse import Warehouse, constraint_audit as audit_rows
from hirelens.operators.warehouse import load_batch as load, skills_of_load
from hirelens.plans import dashboard as DB
from hirelens.plans import sql as S
from hirelens.plans import stages
from hirelens.plans.skills import links_of_postings
from hirelens.schemas import JOB_COLUMN_NAMES, SCRAPE_RUNS
from hirelens.session import new_work_dir
from hirelens.sources import board_pages as bp
from hirelens.sources import csv_snapshot as csv
from hirelens.sources import raw_json as rj
from hirelens.sources.tables import TableFolder

# Run id of the load these jobs perform (yyyyMMdd_HHmmss of a load time).
LOAD_RUN_ID = "20250101_000000"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def seeded_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A new warehouse holding a copy of the folder's warehouse tables."""
    t = TableFolder(spark, tables_dir)
    return Warehouse.create(spark, new_work_dir(spark, "warehouse"), t.jobs(), t.job_skills(),
                            t.skills(), t.runs())


def _batch(spark: SparkSession, tables_dir: str, load_time: dt.datetime) -> DataFrame:
    return coerce(C.clean_postings(TableFolder(spark, tables_dir).raw_postings()), load_time)


def _loaded(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, object]:
    wh = seeded_warehouse(spark, tables_dir)
    now = _now()
    outcome = load(wh, _batch(spark, tables_dir, now), LOAD_RUN_ID, now)
    return wh, outcome


def coerce_job_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch(spark, tables_dir, _now()).select(*COERCED_COLUMNS)


def insert_new_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _loaded(spark, tables_dir)
    return wh.own("jobs", LOAD_RUN_ID).select(*JOB_COLUMN_NAMES)


def skills_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _loaded(spark, tables_dir)
    return skills_of_load(wh, LOAD_RUN_ID)


def job_skill_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _loaded(spark, tables_dir)
    return wh.own("job_skills", LOAD_RUN_ID)


def load_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, outcome = _loaded(spark, tables_dir)
    return outcome.as_frame(spark)


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh, _ = _loaded(spark, tables_dir)
    return wh.own("scrape_runs", LOAD_RUN_ID).select(*[f.name for f in SCRAPE_RUNS.fields])


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    # The batch is cleaned once and read back by both its checks.
    staged = new_work_dir(spark, "audit-batch")
    _batch(spark, tables_dir, _now()).write.parquet(staged)
    batch = spark.read.parquet(staged)
    return audit_rows(batch, links_of_postings(batch), t.jobs(), t.job_skills(), t.skills(),
                      t.runs())


def replay_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse.create(spark, new_work_dir(spark, "warehouse"))
    return replay_files(wh, TableFolder(spark, tables_dir).raw_postings())


def reapply_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored jobs derived anew by today's rules, and which of them changed."""
    return rewrite.reapply_rules(seeded_warehouse(spark, tables_dir))


def load_searches_at_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postings of each search loaded at the same time into one warehouse."""
    return stages.load_searches(seeded_warehouse(spark, tables_dir),
                                TableFolder(spark, tables_dir).raw_postings(), LOAD_RUN_ID)


def cleaned_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = C.clean_postings(TableFolder(spark, tables_dir).raw_postings())
    return csv.cleaned_csv_sink(clean, new_work_dir(spark, "snapshots"), _now().date())


def cleaned_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "snapshots")
    today = _now().date()
    clean = C.clean_postings(TableFolder(spark, tables_dir).raw_postings())
    csv.cleaned_csv_sink(clean, root, today)
    return csv.cleaned_csv_scan(spark, csv.snapshot_path(root, today))


def reload_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_work_dir(spark, "snapshots")
    today = _now().date()
    clean = C.clean_postings(TableFolder(spark, tables_dir).raw_postings())
    csv.cleaned_csv_sink(clean, root, today)
    wh = seeded_warehouse(spark, tables_dir)
    return stages.reload_snapshot(spark, csv.snapshot_path(root, today), wh, LOAD_RUN_ID)


def raw_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = TableFolder(spark, tables_dir).run_files()
    return rj.raw_json_scan(files, stages.first_file_name(files))


def raw_dir_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    postings, _ = rj.raw_dir_scan(TableFolder(spark, tables_dir).run_files())
    return postings


def raw_dir_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, quarantine = rj.raw_dir_scan(TableFolder(spark, tables_dir).run_files())
    return quarantine


def raw_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rj.raw_conform(TableFolder(spark, tables_dir).raw_postings())


def raw_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rj.raw_json_sink(TableFolder(spark, tables_dir).raw_postings(),
                            new_work_dir(spark, "run-files"))


def clean_and_load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, tables_dir)
    return stages.clean_and_load_runs(TableFolder(spark, tables_dir).run_files(), wh,
                                      new_work_dir(spark, "snapshots"), LOAD_RUN_ID)


def clean_and_load_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = TableFolder(spark, tables_dir).run_files()
    wh = seeded_warehouse(spark, tables_dir)
    return stages.clean_and_load_file(files, stages.first_file_name(files), wh,
                                      new_work_dir(spark, "snapshots"), LOAD_RUN_ID)


# A BI-style question: jobs, salaried jobs and mean minimum salary per board
# and seniority in one city.
BI_QUERY = """
SELECT j.source, j.experience_level, count(*) AS jobs,
       count(j.salary_min) AS salaried, round(avg(j.salary_min), 0) AS avg_salary_min
FROM jobs j WHERE j.city = :city
GROUP BY j.source, j.experience_level
ORDER BY jobs DESC, j.source, j.experience_level
"""


def warehouse_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    S.register_views(t.jobs(), t.job_skills(), t.skills(), t.runs())
    return S.warehouse_sql(spark, BI_QUERY, {"city": "Bengaluru"})


# ---- stored board pages ----------------------------------------------------------

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir).board_pages()


def linkedin_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bp.extract_linkedin_cards(_pages(spark, tables_dir)).select(
        "page_id", "run_id", "card_no", "title", "company", "location", "date_posted", "job_url")


def linkedin_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bp.extract_linkedin_details(_pages(spark, tables_dir)).select(
        "page_id", "run_id", "url", "description", "salary_raw")


def indeed_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bp.extract_indeed_cards(_pages(spark, tables_dir)).select(
        "page_id", "run_id", "card_no", "title", "company", "location", "salary_raw",
        "date_posted", "job_url")


def indeed_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bp.extract_indeed_details(_pages(spark, tables_dir)).select(
        "page_id", "run_id", "url", "description")


def assemble_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bp.assemble_postings(_pages(spark, tables_dir))


def scrape_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which scrape runs were blocked or lost fields."""
    return bp.scrape_health(_pages(spark, tables_dir))


def scrape_pages_to_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.scrape_pages_to_runs(_pages(spark, tables_dir), new_work_dir(spark, "run-files"))


# ---- dashboard files and the scheduled refresh -------------------------------------

def dashboard_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return DB.dashboard_export(t.jobs(), t.job_skills(), new_work_dir(spark, "dashboard"))


def analyze_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableFolder(spark, tables_dir)
    return DB.analyze_reports(t.jobs(), t.job_skills(), new_work_dir(spark, "reports"))


def scheduled_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.scheduled_refresh(_pages(spark, tables_dir), new_work_dir(spark, "refresh"),
                                    LOAD_RUN_ID)
