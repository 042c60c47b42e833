import datetime as dt
import glob
import json
import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirelens.operators import clean as C
from hirelens.schemas import BOARD_PAGE, RAW_FIELDS, RAW_POSTING, RUN_FILE
from hirelens.sources import board_pages as bp
from hirelens.sources import csv_snapshot as csv
from hirelens.sources import raw_json as rj
from tests.samples import sample_rows


def brute_force_postings(bodies):
    """Raw postings of (file_name, body) pairs with Python's json module."""
    rows, bad = set(), set()
    for name, body in bodies:
        try:
            env = json.loads(body)
        except ValueError:
            bad.add(name)
            continue
        jobs = env.get("jobs") if isinstance(env, dict) else None
        for pos, job in enumerate(jobs or []):
            rows.add((name, pos) + tuple(job.get(f) for f in RAW_FIELDS))
    return rows, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_dir_scan_matches_json_module(spark, data_dir, scale):
    files = spark.read.parquet(os.path.join(data_dir, scale, "run_files.parquet"))
    expected, bad = brute_force_postings(
        [(r["file_name"], r["body"]) for r in files.select("file_name", "body").collect()])
    postings, quarantine = rj.raw_dir_scan(files)
    got = postings.collect()
    assert {tuple(r)[:-1] for r in got} == expected
    assert len(got) == len(expected)
    ranks = sorted((r["file_name"], r["pos"], r["arrival"]) for r in got)
    assert [r[2] for r in ranks] == list(range(1, len(ranks) + 1))
    assert {r["file_name"] for r in quarantine.collect()} == bad


def made_up_run_files(spark):
    # Made-up run files: a valid one, one cut off mid-write, one without the
    # jobs key, an empty one, and one with null values and an extra key.
    a = {"run_id": "1", "source": "linkedin", "jobs": [
        {"title": " Data  Analyst ", "company": "Acme Corp", "description": "₹ \"q\"\nx"},
        {"title": None, "source": "linkedin", "applicants": 5}]}
    rows = [("a.json", json.dumps(a, ensure_ascii=False, indent=2)),
            ("b.json", '{"run_id": "2", "jobs": [{"title": "x"'),
            ("c.json", '{"run_id": "3"}'),
            ("d.json", '{"run_id": "4", "jobs": []}')]
    when = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([(n, b, when) for n, b in rows], RUN_FILE)


def test_raw_json_scan_one_file(spark):
    files = made_up_run_files(spark)
    got = rj.raw_json_scan(files, "a.json").orderBy("pos").collect()
    assert [r["title"] for r in got] == [" Data  Analyst ", None]
    assert got[0]["company"] == "Acme Corp" and got[0]["description"] == "₹ \"q\"\nx"
    assert got[1]["source"] == "linkedin" and got[1]["salary_raw"] is None
    for name in ("b.json", "c.json", "d.json"):
        assert rj.raw_json_scan(files, name).count() == 0
    postings, quarantine = rj.raw_dir_scan(files)
    assert [r["file_name"] for r in quarantine.collect()] == ["b.json"]
    assert postings.count() == 2


def test_raw_dir_scan_rejects_no_files(spark):
    with pytest.raises(ValueError):
        rj.raw_dir_scan(spark.createDataFrame([], RUN_FILE))


def test_raw_conform_keeps_rows_and_fills_missing(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "raw_postings.parquet"))
    assert sorted(map(tuple, rj.raw_conform(raw).collect())) == sorted(map(tuple, raw.collect()))
    slim = rj.raw_conform(raw.drop("description", "salary_raw").withColumn("extra", F.lit(1)))
    assert slim.columns == RAW_POSTING.names
    assert slim.filter(F.col("description").isNotNull() | F.col("salary_raw").isNotNull()) \
        .count() == 0
    assert slim.count() == raw.count()


def test_raw_json_sink_round_trip(spark, data_dir, work_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "raw_postings.parquet"))
    rj.raw_json_sink(raw, work_dir)
    summary = rj.raw_json_sink(raw, work_dir)
    names = {r.file_name for r in raw.select("file_name").distinct().collect()}
    assert {n for n in os.listdir(work_dir.removeprefix("file:")) if n[0] != "."} == names
    back, quarantine = rj.raw_dir_scan(rj.read_run_folder(spark, work_dir))
    assert quarantine.count() == 0
    assert sorted(map(tuple, back.drop("arrival").collect())) == \
        sorted(map(tuple, raw.distinct().collect()))
    one = summary.filter(F.col("file_name") == raw.first()["file_name"]).collect()[0]
    assert one["total_jobs"] == raw.filter(F.col("file_name") == one["file_name"]) \
        .select("pos").distinct().count()
    assert one["run_id"] == one["file_name"].split("_", 1)[1][:-5]


def test_cleaned_csv_round_trip(spark, work_dir):
    tricky = [("z.json", 0, "indeed", "Analyst, \"Risk\"", "", "Pune", "", "",
               "Line one\nline \"two\", ₹ and ,commas", "", "", "", "")]
    clean = C.clean_postings(spark.createDataFrame(sample_rows() + tricky, RAW_POSTING))
    day = dt.date(2024, 6, 1)
    csv.cleaned_csv_sink(clean, work_dir, day)
    csv.cleaned_csv_sink(clean, work_dir, day)
    back = csv.cleaned_csv_scan(spark, csv.snapshot_path(work_dir, day))
    assert back.columns == clean.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, clean.collect()))
    local = csv.snapshot_path(work_dir, day).removeprefix("file:")
    first_line = open(sorted(glob.glob(local + "/part-*.csv"))[0], encoding="utf-8").readline()
    assert first_line.startswith("\ufefffile_name,")


def test_skills_list_text_decoding(spark):
    df = spark.createDataFrame([("['Python', 'SQL']",), ("[]",), ("nan",), (None,)], "s string")
    assert [r[0] for r in df.select(csv.decode_skills(F.col("s"))).collect()] == [
        ["Python", "SQL"], [], [], []]


# Made-up board pages.
LINKEDIN_SEARCH = """<html><body><script>var x = "<li>not a card</li>";</script>
<ul class="jobs-search__results-list">
 <li><div><h3 class="base-search-card__title">  Data &amp; AI
   Analyst </h3><h4 class="base-search-card__subtitle">Acme&#39;s Co</h4>
   <span class="job-search-card__location">Pune,\tIndia</span>
   <time class="job-search-card__listdate" datetime="2024-05-02">1 day ago</time>
   <a class="base-card__full-link" href="https://jobs.test/view/1?a=1&amp;b=2">x</a></div>
   <ul><li>nested, not a card</li></ul></li>
 <li><h3 class="base-search-card__title">   </h3></li>
 <li><h3 class="base-search-card__title">Engineer II</h3></li>
</ul></body></html>"""

INDEED_SEARCH = """<div id="mosaic-provider-jobcards">
<div class="job_seen_beacon"><h2 class="jobTitle"><a id="job_abc123"><span title="Data Engineer">
Data Engineer</span></a></h2><span class="companyName">Beta</span>
<div class="companyLocation">Remote</div>
<div class="metadata salary-snippet">₹5,00,000 - ₹8,00,000 a year</div>
<span class="date"><span>Posted</span>3 days ago</span></div>
<div class="job_seen_beacon"><h2 class="jobTitle"><span>Fallback Title</span></h2></div>
</div>"""

DETAIL = """<div class="show-more-less-html__markup"><p>Use Python<br>and SQL<p>daily
<style>.x{}</style></div><span class="compensation__salary">12 LPA</span>"""


def pages_frame(spark):
    t = dt.datetime(2024, 5, 3, 10, 0, 0, 123456)
    rows = [
        (1, "linkedin", "search", "https://jobs.test/s", LINKEDIN_SEARCH, "r1", 0, "Data", "Pune", t),
        (2, "linkedin", "detail", "https://jobs.test/view/1?a=1&b=2", DETAIL, "r1", None, "Data",
         "Pune", t),
        (3, "indeed", "search", "https://i.test/s", INDEED_SEARCH, "r2", 0, "DE", "Remote", t),
        (4, "indeed", "search", "https://i.test/s2", "<html>blocked</html>", "r2", 1, "DE",
         "Remote", t),
    ]
    return spark.createDataFrame(rows, BOARD_PAGE)


def test_linkedin_extraction(spark):
    cards = bp.extract_linkedin_cards(pages_frame(spark)).orderBy("card_no").collect()
    assert [(c["card_no"], c["title"]) for c in cards] == [
        (0, "Data & AI Analyst"), (2, "Engineer II")]
    first = cards[0]
    assert (first["company"], first["location"], first["date_posted"], first["job_url"]) == (
        "Acme's Co", "Pune, India", "2024-05-02", "https://jobs.test/view/1?a=1&b=2")
    assert (cards[1]["company"], cards[1]["job_url"]) == ("", "")
    detail = bp.extract_linkedin_details(pages_frame(spark)).collect()[0]
    assert " ".join(detail["description"].split()) == "Use Python and SQL daily"
    assert detail["salary_raw"] == "12 LPA"
    assert bp.linkedin_detail("<span class='compensation__salary'>9 LPA</span>") == {
        "description": "", "salary_raw": ""}


def test_indeed_extraction(spark):
    cards = bp.extract_indeed_cards(pages_frame(spark), "https://view.test/?jk=") \
        .orderBy("card_no").collect()
    assert [(c["card_no"], c["title"]) for c in cards] == [(0, "Data Engineer"),
                                                          (1, "Fallback Title")]
    a = cards[0]
    assert (a["company"], a["location"], a["salary_raw"], a["date_posted"], a["job_url"]) == (
        "Beta", "Remote", "₹5,00,000 - ₹8,00,000 a year", "Posted3 days ago",
        "https://view.test/?jk=abc123")
    assert cards[1]["job_url"] == ""
    assert bp.indeed_detail('<div id="jobDescriptionText">Build <b>ETL</b></div>') == {
        "description": "Build ETL"}


def test_only_descriptions_are_parted_at_line_breaks():
    card = ('<ul class="jobs-search__results-list"><li><h3 class="base-search-card__title">Data<br>Analyst</h3>'
            '<h4 class="base-search-card__subtitle"><p>Ac</p><p>me</p></h4></li></ul>')
    row, = bp.linkedin_cards(card)
    assert (row["title"], row["company"]) == ("DataAnalyst", "Acme")
    row, = bp.indeed_cards('<div id="mosaic-provider-jobcards"><div class="job_seen_beacon"><span title="x">Data'
                           '<br>Engineer</span></div></div>')
    assert row["title"] == "DataEngineer"
    assert bp.indeed_detail('<div id="jobDescriptionText">SQL<br>daily</div>') == {"description": "SQL daily"}


def test_scrape_health_counts_what_was_lost(spark):
    t = dt.datetime(2024, 5, 3)
    more = spark.createDataFrame([
        (5, "indeed", "detail", "https://view.test/?jk=abc123", "<p>no description</p>", "r2", None, "", "", t),
        (6, "linkedin", "search", "u", "", "r3", 0, None, None, t), (7, "other", "detail", "u", "", "r1", None, "", "", t)],
        BOARD_PAGE)
    pages = pages_frame(spark).union(more)
    got = {(r["source"], r["run_id"]): tuple(r)[2:] for r in bp.scrape_health(pages, "https://view.test/?jk=").collect()}
    # search and detail pages, blocked; cards, untitled; no company, location, date, link; no detail, description
    assert got == {("linkedin", "r1"): (1, 1, 0, 3, 1, 1, 1, 1, 1, 0, 0),
                   ("indeed", "r2"): (2, 1, 1, 2, 0, 1, 1, 1, 1, 0, 1),
                   ("linkedin", "r3"): (1, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0), ("other", "r1"): (0, 1, *[0] * 9)}


def test_assemble_attaches_details(spark):
    rows = bp.assemble_postings(pages_frame(spark), "https://view.test/?jk=").collect()
    by_title = {r["title"]: r for r in rows}
    a = by_title["Data & AI Analyst"]
    assert " ".join(a["description"].split()) == "Use Python and SQL daily"
    assert a["salary_raw"] == "12 LPA" and a["scraped_at"] == "2024-05-03T10:00:00.123456"
    assert (a["source"], a["search_query"], a["search_location"], a["page_no"]) == (
        "linkedin", "Data", "Pune", 0)
    assert by_title["Engineer II"]["description"] == ""
    assert by_title["Data Engineer"]["salary_raw"] == "₹5,00,000 - ₹8,00,000 a year"
    assert [r["run_id"] for r in rows] == sorted(r["run_id"] for r in rows)


def test_scraped_runs_read_back_as_assembled(spark, data_dir, work_dir):
    from hirelens.plans import stages
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "board_pages.parquet"))
    summary = stages.scrape_pages_to_runs(pages, work_dir, "https://in.jobs-i.example/viewjob?jk=")
    back = rj.scan_run_files(rj.read_run_folder(spark, work_dir))
    assembled = bp.assemble_postings(pages, "https://in.jobs-i.example/viewjob?jk=")
    want = sorted(tuple(r) for r in assembled.select(*RAW_FIELDS).collect())
    assert sorted(tuple(r) for r in back.select(*RAW_FIELDS).collect()) == want
    runs = pages.filter(F.col("kind") == "search").select("run_id").distinct().count()
    assert summary.count() == runs
    assert summary.agg(F.sum("total_jobs")).collect()[0][0] == len(want)


def test_jdbc_read_predicates_select_each_row_once(spark):
    from hirelens.sources.jdbc import job_id_predicates
    ids = spark.createDataFrame([("0a1b2c3d4e5f",), ("ffffffffffff",), ("9",), ("",), (None,),
                                 ("Xyz",), ("a",)], "job_id string")
    hits = [ids.filter(p).collect() for p in job_id_predicates()]
    matched = sorted((r["job_id"] or "<null>") for part in hits for r in part)
    assert matched == sorted((r["job_id"] or "<null>") for r in ids.collect())


def test_naming_many_run_files_takes_little_longer_than_writing_them(spark, work_dir):
    runs = spark.range(400).select(F.format_string("linkedin_%04d.json", "id").alias("file_name"),
                                   F.col("id").cast("string").alias("run_id"))

    def seconds(write):
        start = time.perf_counter()
        write()
        return time.perf_counter() - start

    plain = seconds(lambda: runs.repartition("file_name").write.partitionBy("file_name").json(f"{work_dir}/plain"))
    named = seconds(lambda: rj.write_envelopes(runs, f"{work_dir}/named"))
    assert rj.read_run_folder(spark, f"{work_dir}/named").count() == 400
    assert named < 3 * plain + 2


def test_pages_of_a_large_batch_are_read_a_few_at_a_time():
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(1000)), "html": ["<p>text"] * 1000})
    read = list(bp._details_job(bp.indeed_detail, ["description"])(iter([pages])))
    assert [i for batch in read for i in batch["page_id"].to_pylist()] == list(range(1000))
    assert max(batch.num_rows for batch in read) <= bp.PAGES_AT_ONCE


def built_by_html_parser(html):
    builder = bp._TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def outline(node):
    return node if isinstance(node, str) else (node.tag, node.attrs, [outline(c) for c in node.children])


# Made-up markup, some of it broken on purpose.
@pytest.mark.parametrize("html, ordinary", [
    ('<!DOCTYPE html>\n<ul class="a &amp; b"><li>one<li id="x" hidden>two &lt; 3<br/></ul> end &amp', True),
    ('<SCRIPT>a</SCRIPT><P Class="C">x<p>y</P><!-- note --><img src="a>b" />z', False),
    ('<script type="x">if (a < b) "<li>&amp;"</script><style></style><h1\n id="t">T</h1>', True),
    ('<script>"<!-- <b>"</script>t', False),
    ("<a href='x'>single</a><b c=d>bare</b>", False),
    ("1 < 2 <p>text</p x>more<", False),
    ("<!-- a -- b --><p>c</p><![CDATA[d]]>", False),
    ("", True), ("only text &copy; ", True),
])
def test_ordinary_pages_are_read_as_html_parser_reads_them(html, ordinary):
    assert (bp._parse_ordinary(html) is not None) == ordinary
    assert outline(bp.parse(html)) == outline(built_by_html_parser(html))


def test_ordinary_pages_take_less_time_than_html_parser_needs():
    page = "<!DOCTYPE html><main>" + '<div class="job"><p>Build <b>reports</b><br></p></div>\n' * 100 + "</main>"

    def seconds(read):
        start = time.process_time()
        for _ in range(50):
            read(page)
        return time.process_time() - start

    assert min(seconds(bp.parse) for _ in range(3)) < 0.75 * min(seconds(built_by_html_parser) for _ in range(3))
