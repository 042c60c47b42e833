"""Loads that overlap, and rewrites of all stored jobs."""

import datetime as dt
import threading

import pytest

from hirelens.functions import rules as R
from hirelens.operators import clean as C
from hirelens.operators import commits
from hirelens.operators.coerce import coerce_job_rows
from hirelens.operators.rewrite import reapply_rules
from hirelens.operators.warehouse import Warehouse, holding, load_batch
from hirelens.plans.stages import load_searches
from hirelens.schemas import JOB_SKILLS, JOBS, RAW_POSTING
from tests.samples import sample

LOAD_TIME = dt.datetime(2025, 1, 1, 12, 0, 0)


def batch_of(df):
    return coerce_job_rows(C.clean_postings(df), LOAD_TIME)


def contents(wh):
    return [sorted(map(str, wh.read(t).collect())) for t in ("jobs", "job_skills", "skills", "scrape_runs")]


def posting(number, query, skill):
    return (f"{query}.json", number, "linkedin", f"Analyst {number}", "Acme Corp", "Pune", "", "",
            f"{skill} needed", "", query, "India", "2024-03-15T10:00:00")


def test_a_load_that_another_overtakes_keeps_only_what_is_new(spark, work_dir, monkeypatch):
    wh = Warehouse.create(spark, work_dir)
    mine = spark.createDataFrame([posting(1, "a", "Python"), posting(2, "a", "SQL")], RAW_POSTING)
    other = spark.createDataFrame([posting(2, "b", "Tableau"), posting(3, "b", "SQL")], RAW_POSTING)
    add, waiting = commits.CommitLog.add, [True]

    def overtaken(log, state):
        if waiting:
            waiting.clear()
            load_batch(wh, batch_of(other), "other", LOAD_TIME)
        return add(log, state)

    monkeypatch.setattr(commits.CommitLog, "add", overtaken)
    out = load_batch(wh, batch_of(mine), "mine", LOAD_TIME)
    assert (out.inserted, out.skipped, out.skills_inserted) == (1, 1, 1)
    links = {(r["title"], r["skill_name"]) for r in wh.jobs().join(wh.job_skills(), "job_id").collect()}
    assert links == {("Analyst 1", "Python"), ("Analyst 2", "Tableau"), ("Analyst 3", "SQL")}
    assert sorted(r["skill_name"] for r in wh.skills().collect()) == ["Python", "SQL", "Tableau"]


def test_loads_at_once_end_like_loads_in_turn(spark, work_dir):
    rows = [posting(n, q, "SQL") for q in ("a", "b", "c", None) for n in range(4 if q else 6)]
    wh = Warehouse.create(spark, work_dir)
    seen, stop = set(), threading.Event()

    def watch():
        while not stop.is_set():
            state = wh.state()
            jobs, links = (wh.read(t, state=state).count() for t in ("jobs", "job_skills"))
            seen.add((jobs, links))

    reader = threading.Thread(target=watch)
    reader.start()
    raw = spark.createDataFrame(rows, RAW_POSTING)
    out = load_searches(wh, raw, "r", at_once=4).collect()
    stop.set()
    reader.join()
    assert [r["search_query"] for r in out] == [None, "a", "b", "c"]
    assert all(r["inserted"] + r["skipped"] == r["batch_rows"] for r in out)
    assert sum(r["inserted"] for r in out) == 6 == wh.jobs().count() == wh.job_skills().count()
    assert wh.runs().count() == 4 and wh.skills().count() == 1
    assert all(jobs == links for jobs, links in seen)  # nobody saw half a load
    before = contents(wh)
    assert sorted(map(tuple, load_searches(wh, raw, "r").collect()), key=str) == sorted(map(tuple, out), key=str)
    assert contents(wh) == before


def test_an_unfinished_load_is_not_seen(spark, work_dir, monkeypatch):
    wh = Warehouse.create(spark, work_dir)
    load_batch(wh, batch_of(sample(spark)), "r1", LOAD_TIME)
    before = contents(wh)

    def stopped(log, state):
        raise KeyboardInterrupt

    more = batch_of(spark.createDataFrame([posting(1, "a", "Python")], RAW_POSTING))
    with monkeypatch.context() as patch:
        patch.setattr(commits.CommitLog, "add", stopped)
        with pytest.raises(KeyboardInterrupt):
            load_batch(wh, more, "r2", LOAD_TIME)
        with pytest.raises(KeyboardInterrupt):
            reapply_rules(wh, skill_rules=[(r"\bpython\b", "Snake")])
    assert contents(wh) == before
    assert load_batch(wh, more, "r2", LOAD_TIME).inserted == 1


def test_new_rules_reach_stored_jobs(spark, work_dir):
    wh = Warehouse.create(spark, work_dir)
    load_batch(wh, batch_of(sample(spark)), "r1", LOAD_TIME)
    assert not any(r["changed"] for r in reapply_rules(wh).collect())
    stored = {r["job_id"]: r for r in wh.jobs().collect()}
    rules = [(r"\bpython\b", "Snake"), *[r for r in R.SKILL_RULES if r[1] != "Python"]]
    cities = [("bangalore", "Garden City"), *R.CITY_RULES]
    out = {r["job_id"]: r for r in reapply_rules(wh, skill_rules=rules, city_rules=cities).collect()}
    assert len(out) == 2 and all(r["changed"] and "Snake" in r["skills"] for r in out.values())
    assert {r["city"] for r in wh.jobs().collect()} == {"Garden City", "Hyderabad"}
    for job in wh.jobs().collect():
        assert job.asDict() == {**stored[job["job_id"]].asDict(), "city": out[job["job_id"]]["city"]}
    links = {(r["job_id"], r["skill_name"]) for r in wh.job_skills().collect()}
    assert links == {(job, skill) for job, r in out.items() for skill in r["skills"]}
    assert {"Snake", "Python"} <= {r["skill_name"] for r in wh.skills().collect()}
    assert not any(r["changed"] for r in reapply_rules(wh, skill_rules=rules, city_rules=cities).collect())
    # A load after the switch still knows what is stored.
    assert load_batch(wh, batch_of(sample(spark)), "r2", LOAD_TIME).inserted == 0


def test_a_rewrite_takes_in_loads_that_come_meanwhile(spark, work_dir, monkeypatch):
    wh = Warehouse.create(spark, work_dir)
    load_batch(wh, batch_of(sample(spark)), "r1", LOAD_TIME)
    add, waiting = commits.CommitLog.add, [True]

    def overtaken(log, state):
        if waiting:
            waiting.clear()
            load_batch(wh, batch_of(spark.createDataFrame([posting(1, "a", "Python")], RAW_POSTING)), "r2", LOAD_TIME)
        return add(log, state)

    monkeypatch.setattr(commits.CommitLog, "add", overtaken)
    out = reapply_rules(wh, skill_rules=[(r"\bpython\b", "Snake")]).collect()
    assert len(out) == 3 == wh.jobs().count() and wh.runs().count() == 2
    assert [r["skill_name"] for r in wh.job_skills().collect()] == ["Snake"] * 3


def test_cut_descriptions_keep_their_links_and_level(spark, work_dir):
    def job(job_id, text):
        row = dict.fromkeys(JOBS.names)
        row |= dict(job_id=job_id, source="indeed", title="Data  Analyst", title_normalized="data analyst",
                    city="Pune", location="Pune", salary_raw=None, salary_currency="", salary_period="",
                    experience_level="Management", description=text)
        return tuple(row[n] for n in JOBS.names)

    jobs = spark.createDataFrame([job("a", "SQL " + "x" * 9996), job("b", "SQL"), job("c", None)], JOBS)
    links = spark.createDataFrame([("a", "Java"), ("b", "Java")], JOB_SKILLS)
    out = {r["job_id"]: r for r in reapply_rules(Warehouse.create(spark, work_dir, jobs, links)).collect()}
    assert (out["a"]["skills"], out["a"]["experience_level"]) == (["Java", "SQL"], "Management")
    assert (out["b"]["skills"], out["b"]["experience_level"]) == (["SQL"], "Not specified")
    assert out["c"]["skills"] == [] and all(r["changed"] for r in out.values())


def test_a_small_batch_reads_only_the_loads_that_hold_its_jobs(spark, work_dir):
    wh = Warehouse.create(spark, work_dir)
    for load, numbers in enumerate((range(40), range(40, 70), range(70, 75))):
        rows = [posting(n, "a", "SQL") for n in numbers]
        load_batch(wh, batch_of(spark.createDataFrame(rows, RAW_POSTING)), f"r{load}", LOAD_TIME)
    batch = batch_of(spark.createDataFrame([posting(71, "b", "SQL"), posting(99, "b", "SQL")], RAW_POSTING))
    found = holding(wh.read("jobs"), batch, 2)
    assert found.count() == 1
    scanned = holding(wh.read("jobs"), batch, 2)
    plan = scanned._jdf.queryExecution().executedPlan()
    scanned._jdf.queryExecution().toRdd().count()
    assert plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value() == 5
