import datetime as dt
import json

from pyspark.sql import functions as F

from hirelens.operators import clean as C
from hirelens.operators.coerce import coerce_job_rows
from hirelens.operators.replay import load_files, replay_files
from hirelens.operators.warehouse import Warehouse, constraint_audit, load_batch, skills_of_load
from hirelens.plans import sql, stages
from hirelens.plans.skills import links_of_postings
from hirelens.schemas import RAW_POSTING, RUN_FILE
from hirelens.sources import csv_snapshot as csv
from tests.samples import sample, sample_rows

LOAD_TIME = dt.datetime(2025, 1, 1, 12, 0, 0)


def batch_of(df):
    return coerce_job_rows(C.clean_postings(df), LOAD_TIME)


def table_rows(wh, table, cols):
    return sorted(tuple(r) for r in wh.read(table).select(*cols).collect())


def snapshot(wh):
    return (table_rows(wh, "jobs", ["job_id", "title", "salary_min", "created_at"]),
            table_rows(wh, "job_skills", ["job_id", "skill_name"]),
            table_rows(wh, "skills", ["skill_name"]),
            table_rows(wh, "scrape_runs", ["run_id", "total_scraped", "inserted", "skipped"]))


def test_load_counts_and_repeat(spark, work_dir):
    wh = Warehouse.create(spark, work_dir)
    first = load_batch(wh, batch_of(sample(spark)), "r1", LOAD_TIME)
    assert (first.inserted, first.skipped) == (2, 0)
    assert first.skills_inserted == 14
    after_first = snapshot(wh)
    # The same batch under a new run id inserts nothing and links nothing.
    second = load_batch(wh, batch_of(sample(spark)), "r2", LOAD_TIME)
    assert (second.inserted, second.skipped, second.skills_inserted) == (0, 2, 0)
    jobs, links, skills, runs = snapshot(wh)
    assert (jobs, links, skills) == after_first[:3]
    assert [r[0] for r in runs] == ["r1", "r2"]
    # A completed load repeated under its own run id changes nothing.
    again = load_batch(wh, batch_of(sample(spark)), "r1", LOAD_TIME)
    assert (again.inserted, again.skipped, again.skills_inserted) == (2, 0, 14)
    assert snapshot(wh)[:3] == after_first[:3]


def test_stored_job_is_never_updated(spark, work_dir):
    wh = Warehouse.create(spark, work_dir)
    load_batch(wh, batch_of(sample(spark)), "r1", LOAD_TIME)
    changed = [("b.json", 0, "linkedin", "Data Analyst", "Acme Corp",
                "Bangalore, Karnataka, India", "2024-04-01", "", "Spark and Scala only",
                "30 LPA", "Data Analyst", "", "")]
    out = load_batch(wh, batch_of(spark.createDataFrame(changed, RAW_POSTING)), "r2", LOAD_TIME)
    assert (out.inserted, out.skipped, out.skills_inserted) == (0, 1, 0)
    kept = wh.jobs().filter(F.col("job_id") == "b75739bbe189").collect()[0]
    assert float(kept["salary_min"]) == 800000.0
    assert "Scala" not in {r["skill_name"] for r in wh.job_skills().collect()}


def test_rerun_after_stop_matches_one_load(spark, work_dir):
    whole = Warehouse.create(spark, work_dir + "/whole")
    expected = load_batch(whole, batch_of(sample(spark)), "r1", LOAD_TIME)

    wh = Warehouse.create(spark, work_dir + "/stopped")
    # A load that stopped after writing its jobs but before its links,
    # skills and audit row: only the jobs partition exists.
    (batch_of(sample(spark)).withColumn("created_at", F.lit(LOAD_TIME).cast("timestamp"))
     .select(*[f for f in wh.jobs().columns])
     .write.parquet(wh.partition_path("jobs", "r1")))
    rerun = load_batch(wh, batch_of(sample(spark)), "r1", LOAD_TIME)
    assert (rerun.inserted, rerun.skipped, rerun.skills_inserted) == (
        expected.inserted, expected.skipped, expected.skills_inserted)
    assert snapshot(wh) == snapshot(whole)


def test_empty_batch_gives_zeros(spark, work_dir):
    wh = Warehouse.create(spark, work_dir)
    out = load_batch(wh, batch_of(spark.createDataFrame([], RAW_POSTING)), "r0", LOAD_TIME)
    assert (out.inserted, out.skipped, out.skills_inserted) == (0, 0, 0)
    audit = wh.runs().collect()[0]
    assert (audit["source"], audit["query"], audit["location"], audit["total_scraped"]) == (
        "", "", "", 0)


def test_skills_dimension_flags_new_names(spark, work_dir):
    seed_skills = spark.createDataFrame([("Python", None, LOAD_TIME)],
                                        "skill_name string, category string, created_at timestamp")
    wh = Warehouse.create(spark, work_dir, skills=seed_skills)
    load_batch(wh, batch_of(sample(spark)), "r1", LOAD_TIME)
    flags = {r["skill_name"]: r["is_new"] for r in skills_of_load(wh, "r1").collect()}
    assert flags["Python"] is False and flags["SQL"] is True
    assert wh.skills().filter(F.col("skill_name") == "Python").count() == 1


def files_sample(spark):
    # Three made-up run files; b.json repeats a job of a.json with other
    # spacing, c.json has only an untitled row.
    rows = sample_rows() + [
        ("b.json", 0, "linkedin", "DATA  analyst", "Acme  Corp", "Bangalore, Karnataka, India",
         "", "", "SQL", "", "Data Analyst", "", "2024-03-20T10:00:00"),
        ("b.json", 1, "indeed", "Data Engineer", "Beta", "Pune", "", "", "Airflow and dbt", "",
         "Data Engineer", "", "2024-03-20T10:00:00"),
        ("b.json", 1, "indeed", "Data Engineer", "Beta", "Pune", "", "", "Airflow and dbt", "",
         "Data Engineer", "", "2024-03-20T10:00:00"),
        ("c.json", 0, "indeed", "  ", "Gamma", "Delhi", "", "", "", "", "x", "", ""),
    ]
    return spark.createDataFrame(rows, RAW_POSTING)


def test_file_replay_equals_sequential_loads(spark, work_dir):
    raw = files_sample(spark)
    seq = Warehouse.create(spark, work_dir + "/seq")
    counts = []
    for name in ["a.json", "b.json", "c.json"]:
        out = load_batch(seq, batch_of(raw.filter(F.col("file_name") == name)),
                         name[:-5], LOAD_TIME)
        counts.append((name[:-5], out.inserted, out.skipped, out.skills_inserted))

    for group in (None, "g1"):
        wh = Warehouse.create(spark, f"{work_dir}/set-{group}")
        got = load_files(wh, raw, (), LOAD_TIME, group=group).collect()
        assert [(r["run_id"], r["inserted"], r["skipped"], r["skills_inserted"]) for r in got] \
            == counts
        assert [r["jobs_total"] for r in got] == [2, 3, 3]
        assert snapshot(wh) == snapshot(seq)
        # Repeating the same call (as after a stop) changes nothing.
        load_files(wh, raw, (), LOAD_TIME, group=group).collect()
        assert snapshot(wh) == snapshot(seq)
    assert sum(c[1] for c in counts) == C.clean_postings(raw).count()


def test_replays_of_other_files_keep_each_other(spark, work_dir):
    wh = Warehouse.create(spark, work_dir)
    later = [("b.json", 0, *sample_rows()[0][2:]),
             ("b.json", 1, "indeed", "Data Architect", "Nordlys", "Pune", "", "", "SQL", "", "", "", "")]
    first = replay_files(wh, sample(spark), LOAD_TIME).collect()
    second = replay_files(wh, spark.createDataFrame(later, RAW_POSTING), LOAD_TIME).collect()
    assert [(r["run_id"], r["inserted"], r["skipped"], r["jobs_total"]) for r in first + second] == [
        ("a", 2, 0, 2), ("b", 1, 1, 3)]
    before = snapshot(wh)
    assert replay_files(wh, sample(spark), LOAD_TIME).count() == 1
    assert snapshot(wh) == before


def test_file_order_decides_the_inserting_file(spark, work_dir):
    raw = files_sample(spark)
    arrival = spark.createDataFrame([("a.json", 2), ("b.json", 1), ("c.json", 3)],
                                    "file_name string, arrived int")
    wh = Warehouse.create(spark, work_dir)
    got = load_files(wh, raw.join(arrival, "file_name"), ["arrived"], LOAD_TIME).collect()
    assert [(r["run_id"], r["inserted"], r["skipped"]) for r in got] == [
        ("b", 2, 0), ("a", 1, 1), ("c", 0, 0)]
    kept = wh.jobs().filter(F.col("job_id") == "b75739bbe189").collect()[0]
    assert kept["salary_min"] is None


def test_constraint_audit_reports_each_broken_rule(spark):
    jobs = coerce_job_rows(C.clean_postings(sample(spark)), LOAD_TIME)
    one = jobs.filter(F.col("job_id") == "b75739bbe189")
    long_title = one.withColumn("title", F.lit("x" * 301)).withColumn(
        "job_id", F.lit("aaaaaaaaaaaa"))
    stored = jobs.unionByName(one).unionByName(long_title).withColumn(
        "created_at", F.lit(LOAD_TIME).cast("timestamp"))
    links = spark.createDataFrame([("b75739bbe189", "Python"), ("zzzz", "Python"),
                                   ("b75739bbe189", "Cobol")], "job_id string, skill_name string")
    skills = spark.createDataFrame([("Python", None, LOAD_TIME), (None, None, LOAD_TIME)],
                                   "skill_name string, category string, created_at timestamp")
    runs = spark.createDataFrame([("r1",), ("r1",)], "run_id string")
    out = {tuple(r) for r in constraint_audit(jobs, links_of_postings(jobs), stored, links,
                                              skills, runs).collect()}
    assert out == {
        ("jobs", "aaaaaaaaaaaa", "max_length", "title"),
        ("jobs", "b75739bbe189", "unique", "job_id"),
        ("job_skills", "zzzz|Python", "foreign_key", "job_id"),
        ("job_skills", "b75739bbe189|Cobol", "foreign_key", "skill_name"),
        ("skills", None, "not_null", "skill_name"),
        ("scrape_runs", "r1", "unique", "run_id"),
    }


def test_clean_and_load_without_valid_postings(spark, work_dir):
    when = dt.datetime(2024, 5, 1)
    # Made-up run files: one cut off mid-write, one without jobs.
    bad = spark.createDataFrame([("a.json", '{"jobs": [', when), ("b.json", '{"run_id": "x"}', when)],
                                RUN_FILE)
    for name, files in (("bad", bad), ("none", spark.createDataFrame([], RUN_FILE))):
        wh = Warehouse.create(spark, f"{work_dir}/{name}")
        row = stages.clean_and_load_runs(files, wh, f"{work_dir}/{name}-snap", "r1",
                                         dt.date(2024, 5, 2)).collect()[0]
        assert (row["total_scraped"], row["inserted"], row["skipped"]) == (0, 0, 0)
        assert row["files_quarantined"] == (1 if name == "bad" else 0)
        assert row["files_read"] == (1 if name == "bad" else 0)
        audit = wh.runs().collect()
        assert [(r["run_id"], r["total_scraped"], r["source"]) for r in audit] == [("r1", 0, "")]
        assert wh.jobs().count() == 0


def test_one_file_its_snapshot_and_sql_over_the_result(spark, work_dir):
    jobs = [{"source": "indeed", "title": t, "company": "Acme", "location": "Pune", "description": "SQL",
             "search_query": None} for t in ("Data Analyst", "Data Engineer")]
    files = spark.createDataFrame([("a.json", json.dumps({"jobs": jobs}), LOAD_TIME),
                                   ("b.json", json.dumps({"jobs": jobs[:1] * 3}), LOAD_TIME)], RUN_FILE)
    day = dt.date(2024, 5, 2)
    wh = Warehouse.create(spark, work_dir + "/wh")
    row = stages.clean_and_load_file(files, "a.json", wh, work_dir + "/snap", "r1", day).first()
    assert tuple(row) == ("r1", "a.json", 2, 2, 0, 2)
    audit = wh.runs().first()
    assert (audit["source"], audit["query"], audit["total_scraped"]) == ("indeed", None, 2)
    # The snapshot alone restores the same jobs.
    other = Warehouse.create(spark, work_dir + "/other")
    row = stages.reload_snapshot(spark, csv.snapshot_path(work_dir + "/snap", day), other, "r1", LOAD_TIME).first()
    assert tuple(row) == ("r1", 2, 0, 2)
    assert table_rows(other, "jobs", ["job_id", "title", "city"]) == table_rows(wh, "jobs", ["job_id", "title", "city"])
    sql.register_views(wh.jobs(), wh.job_skills(), wh.skills(), wh.runs())
    asked = "SELECT j.title, d.job_count FROM jobs j, v_skill_demand d WHERE j.title = :title"
    assert [tuple(r) for r in sql.warehouse_sql(spark, asked, {"title": "Data Engineer"}).collect()] == [
        ("Data Engineer", 2)]
