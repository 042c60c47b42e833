import datetime as dt
import json
import os

from pyspark.sql import functions as F

from hirelens.operators.replay import load_files
from hirelens.operators.warehouse import Warehouse
from hirelens.plans import overview as O
from hirelens.plans import skills as SK
from hirelens.schemas import RAW_FIELDS, RUN_FILE
from hirelens.sources.raw_json import read_run_folder, scan_run_files
from hirelens.streaming import ingest as S


def job(title, company, description, scraped_at):
    values = dict.fromkeys(RAW_FIELDS, "")
    values.update(source="linkedin", title=title, company=company, location="Pune",
                  description=description, search_query="Data Analyst",
                  scraped_at=scraped_at)
    return values


# Made-up run files in arrival order: (name, body, arrival).  The last file
# arrives late: its name sorts first and it repeats an early job.
A = job("Data Analyst", "Acme", "Python and SQL", "2024-03-04T10:00:00")
B = job("Data Engineer", "Beta", "Airflow, dbt", "2024-03-05T10:00:00")
C = job("ML Engineer", "Gamma", "PyTorch", "2024-03-12T10:00:00")
D = job("BI Analyst", "Delta", "Power BI and Excel", "2024-01-02T10:00:00")
FILES = [
    ("linkedin_20240304.json", {"run_id": "1", "jobs": [A, B]}, dt.datetime(2024, 3, 4, 11)),
    ("linkedin_20240306.json", None, dt.datetime(2024, 3, 6, 11)),
    ("linkedin_20240312.json", {"run_id": "3", "jobs": [B, C]}, dt.datetime(2024, 3, 12, 11)),
    ("linkedin_20240101.json", {"run_id": "0", "jobs": [D, A]}, dt.datetime(2024, 3, 20, 11)),
    ("linkedin_20240320.json", {"run_id": "5", "jobs": []}, dt.datetime(2024, 3, 21, 11)),
]


def body(content):
    if content is None:
        return '{"run_id": "2", "jobs": [{"title": '  # cut off mid-write
    return json.dumps(content, ensure_ascii=False, indent=2)


def land(folder, files):
    for name, content, arrived in files:
        target = os.path.join(folder, f"file_name={name}")
        os.makedirs(target, exist_ok=True)
        path = os.path.join(target, "part-0.json")
        with open(path, "w", encoding="utf-8") as out:
            out.write(body(content))
        stamp = arrived.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_equals_loads_in_arrival_order(spark, work_dir):
    local = work_dir.removeprefix("file:")
    landing = os.path.join(local, "landing")
    wh = Warehouse.create(spark, work_dir + "/wh")
    state = work_dir + "/state"

    # Two installments with a restart between them, one file per micro-batch.
    land(landing, FILES[:2])
    S.start_ingest(spark, landing, wh, state, files_per_trigger=1).awaitTermination()
    land(landing, FILES[2:])
    S.start_ingest(spark, landing, wh, state, files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    S.start_ingest(spark, landing, wh, state, files_per_trigger=1).awaitTermination()

    got = {r["file_name"]: tuple(r)[1:] for r in S.ingest_results(spark, state).collect()}
    assert got == {
        "linkedin_20240304.json": (2, 0, 4),
        "linkedin_20240306.json": (None, None, None),
        "linkedin_20240312.json": (1, 1, 1),
        "linkedin_20240101.json": (1, 1, 2),
        "linkedin_20240320.json": (0, 0, 0),
    }
    assert [r["file_name"] for r in S.quarantined(spark, state).collect()] == [
        "linkedin_20240306.json"]

    # The same files loaded in one call, in arrival order.
    table = spark.createDataFrame([(n, body(c), t) for n, c, t in FILES], RUN_FILE)
    once = Warehouse.create(spark, work_dir + "/once")
    valid = table.filter(F.col("file_name") != "linkedin_20240306.json")
    load_files(once, scan_run_files(table).join(table.select("file_name", "arrived_at"),
                                                "file_name"),
               ["arrived_at"], files=valid.select("file_name", "arrived_at")).collect()
    job_cols = ["job_id", "title", "company", "scraped_at"]
    assert rows(wh.jobs(), job_cols) == rows(once.jobs(), job_cols)
    assert rows(wh.job_skills(), ["job_id", "skill_name"]) == \
        rows(once.job_skills(), ["job_id", "skill_name"])
    assert rows(wh.runs(), ["run_id", "total_scraped", "inserted", "skipped"]) == \
        rows(once.runs(), ["run_id", "total_scraped", "inserted", "skipped"])

    # The maintained reports equal the reports over the final warehouse.
    assert rows(S.current_jobs_over_time(spark, state),
                ["week", "source", "role", "jobs_posted"]) == \
        rows(O.jobs_over_time(wh.jobs()), ["week", "source", "role", "jobs_posted"])
    assert rows(S.current_skill_demand(spark, state),
                ["skill_name", "job_count", "pct_of_jobs"]) == \
        rows(SK.skill_demand(wh.jobs(), wh.job_skills()),
             ["skill_name", "job_count", "pct_of_jobs"])
    assert rows(S.current_location_heatmap(spark, state), ["city", "job_count", "avg_salary"]) \
        == rows(O.location_heatmap(wh.jobs()), ["city", "job_count", "avg_salary"])


def test_files_of_one_moment_load_by_name(spark, work_dir):
    local = work_dir.removeprefix("file:")
    landing, state = os.path.join(local, "landing"), work_dir + "/state"
    wh = Warehouse.create(spark, work_dir + "/wh")
    moment = dt.datetime(2024, 3, 4, 11)
    land(landing, [(f"{name}_1.json", {"jobs": [A]}, moment) for name in ("c", "a", "b%3Ax")])
    S.start_ingest(spark, landing, wh, state).awaitTermination()
    land(landing, [("0_1.json", {"jobs": [A, B]}, moment)])  # the same moment, but after the restart
    S.start_ingest(spark, landing, wh, state).awaitTermination()
    got = {r["file_name"]: (r["inserted"], r["skipped"]) for r in S.ingest_results(spark, state).collect()}
    assert got == {"a_1.json": (1, 0), "b:x_1.json": (0, 1), "c_1.json": (0, 1), "0_1.json": (1, 1)}


def test_rows_of_a_table_stream_like_files(spark, work_dir):
    landing, state = work_dir + "/landing", work_dir + "/state"
    wh = Warehouse.create(spark, work_dir + "/wh")
    for part in (FILES[:2], FILES[2:], []):
        if part:
            (spark.createDataFrame([(n, body(c), t) for n, c, t in part], RUN_FILE)
             .write.mode("append").parquet(landing))
        S.start_ingest(spark, landing, wh, state, table=True).awaitTermination()
    assert {r["file_name"]: tuple(r)[1:] for r in S.ingest_results(spark, state).collect()} == {
        "linkedin_20240304.json": (2, 0, 4),
        "linkedin_20240306.json": (None, None, None),
        "linkedin_20240312.json": (1, 1, 1),
        "linkedin_20240101.json": (1, 1, 2),
        "linkedin_20240320.json": (0, 0, 0),
    }
    assert [r["file_name"] for r in S.quarantined(spark, state).collect()] == ["linkedin_20240306.json"]


def test_looking_for_many_landed_files_takes_few_tasks(spark, work_dir):
    local = work_dir.removeprefix("file:")
    for i in range(150):
        os.makedirs(f"{local}/file_name=run_{i}.json")
        with open(f"{local}/file_name=run_{i}.json/part-0.json", "w") as out:
            out.write("{}")
    spark.sparkContext.setJobGroup(work_dir, "landed files")
    files = read_run_folder(spark, work_dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(work_dir) for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks <= 100 for s in stages)
    assert files.count() == 150


def test_repeated_micro_batch_changes_nothing(spark, work_dir):
    table = spark.createDataFrame([(n, body(c), t) for n, c, t in FILES[:3]], RUN_FILE)
    wh = Warehouse.create(spark, work_dir + "/wh")
    folders = S.StreamFolders(work_dir + "/state")
    S.seed_reports(wh, folders)
    S.process_batch(wh, folders, table, 0)
    first = (rows(wh.jobs(), ["job_id"]), rows(S.ingest_results(spark, folders.root),
                                               ["file_name", "inserted"]),
             rows(S.current_skill_demand(spark, folders.root), ["skill_name", "job_count"]))
    # Replaying batch 0, as after a failure before its commit, gives the same state.
    S.process_batch(wh, folders, table, 0)
    again = (rows(wh.jobs(), ["job_id"]), rows(S.ingest_results(spark, folders.root),
                                               ["file_name", "inserted"]),
             rows(S.current_skill_demand(spark, folders.root), ["skill_name", "job_count"]))
    assert again == first
    assert len(first[0]) == 3
