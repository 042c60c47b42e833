"""Edge rules of parsing, tagging and loading, with hand-written expectations; all data is made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hirelens.functions.tagging import extract_skills
from hirelens.operators.coerce import coerce_job_rows
from hirelens.operators.clean import clean_postings
from hirelens.operators.warehouse import Warehouse, load_batch
from hirelens.schemas import RAW_POSTING
from hirelens.sources import csv_snapshot
from hirelens.sources.board_pages import parse, text
from hirelens.sources.raw_json import parse_envelopes, read_run_folder, scan_run_files


@pytest.mark.parametrize("body, valid, titles", [
    ('{"jobs": [{"title": "a"}], "total_jobs": "12"}', True, ["a"]),
    ('{"jobs": [{"title": "a"}], "total_jobs": 12.5}', True, ["a"]),
    ('{"jobs": [{"title": "a"}, 7, null]}', True, ["a", None, None]),
    ('{"jobs": {}}', True, []), ('{"jobs": []}', True, []), ('{"run_id": "x"}', True, []),
    (' \n{"jobs": [{"title": "a"}]}\n', True, ["a"]),
    ('{"jobs": [{"title": "a"}]} tail', False, []),
    ('{"jobs": [{"title": "a"}]}, "x": 1', False, []),
    ('{"jobs": [{"title": "a"}]}{"jobs": []}', False, []),
    ("{'jobs': [{'title': 'a'}]}", False, []), ('{"jobs": [{"title": "a"', False, []),
])
def test_run_file_bodies(spark, body, valid, titles):
    files = spark.createDataFrame([("f.json", body)], "file_name string, body string")
    assert parse_envelopes(files).first()["valid"] is valid
    assert [r.title for r in scan_run_files(files).orderBy("pos").collect()] == titles


@pytest.mark.parametrize("text_, skills", [
    ("✔️SQL and 1️⃣Python", ["Python", "SQL"]), ("Python‍ tools", ["Python"]),
    ("MySQLé éSQL", []), ("sql_x", []), ("SQL", ["SQL"]),
])
def test_skills_beside_signs(spark, text_, skills):
    row = spark.createDataFrame([(text_,)], "t string").select(extract_skills(F.col("t")).alias("s")).first()
    assert row.s == skills


def test_scrape_time_needs_a_date(spark):
    clean = clean_postings(spark.createDataFrame(
        [("f", i, "linkedin", f"Job {i}", "c", "x", "", "", " text ", "", "q", "l", t) for i, t in enumerate(
            ["T10:00", "2024-05-06T07:08:09.5", "later"])],
        "file_name string, pos int, source string, title string, company string, location string, "
        "date_posted string, job_url string, description string, salary_raw string, search_query string, "
        "search_location string, scraped_at string"))
    times = [r.scraped_at for r in coerce_job_rows(clean).orderBy("pos").collect()]
    assert times[0] is None and times[2] is None and times[1].minute == 8


def test_snapshot_keeps_spaces_at_the_ends(spark, data_dir, work_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/raw_postings.parquet")
    clean = clean_postings(raw).select(*[f.name for f in csv_snapshot.CLEAN_POSTING.fields])
    day = dt.date(2024, 1, 2)
    csv_snapshot.cleaned_csv_sink(clean, work_dir, day)
    read = csv_snapshot.cleaned_csv_scan(spark, csv_snapshot.snapshot_path(work_dir, day))
    same = ["job_id", "description", "title"]
    assert read.select(*same).exceptAll(clean.select(*same)).count() == 0
    assert read.count() == clean.count()


def test_file_names_with_spaces(spark, tmp_path):
    (tmp_path / "linked in_1+2.json").write_text(json.dumps({"jobs": []}))
    assert read_run_folder(spark, str(tmp_path)).first().file_name == "linked in_1+2.json"


def test_deeply_nested_page():
    assert text(parse("<b>" * 5000 + "deep")) == "deep"


def test_run_ids_with_signs(spark, work_dir):
    wh = Warehouse.create(spark, work_dir)
    raw = spark.createDataFrame([("f", 0, "linkedin", "Data Analyst", "c", "x", "", "", "SQL", "", "q", "l",
                                  "2024-05-06T07:08:09")], RAW_POSTING)
    load_batch(wh, coerce_job_rows(clean_postings(raw)), "a/b:c%20d")
    assert wh.own("jobs", "a/b:c%20d").count() == 1
