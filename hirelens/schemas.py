"""Declared schemas at every boundary: raw postings, run files, clean postings, warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# The eleven text fields every board's scraper produces for one posting.
RAW_FIELDS = [
    "source", "title", "company", "location", "date_posted", "job_url",
    "description", "salary_raw", "search_query", "search_location", "scraped_at",
]

RAW_JOB = T.StructType([T.StructField(name, S) for name in RAW_FIELDS])

# A raw posting row: its file and 0-based position in that file, then the fields.
RAW_POSTING = T.StructType(
    [T.StructField("file_name", S), T.StructField("pos", T.IntegerType())]
    + [T.StructField(name, S) for name in RAW_FIELDS])

# One JSON run file: the run header and the jobs array.  The corrupt-record
# column flags bodies that are not valid JSON (for example cut off mid-write).
CORRUPT_COLUMN = "_corrupt_record"
RUN_ENVELOPE = T.StructType([
    T.StructField("run_id", S),
    T.StructField("source", S),
    T.StructField("query", S),
    T.StructField("location", S),
    T.StructField("scraped_at", S),
    T.StructField("total_jobs", T.LongType()),
    T.StructField("jobs", T.ArrayType(RAW_JOB)),
    T.StructField(CORRUPT_COLUMN, S),
])

# Columns the cleaner derives, in output order.
DERIVED_FIELDS = [
    ("title_normalized", S),
    ("salary_min", T.DoubleType()),
    ("salary_max", T.DoubleType()),
    ("salary_currency", S),
    ("salary_period", S),
    ("skills", T.ArrayType(S)),
    ("skills_count", T.IntegerType()),
    ("experience_level", S),
    ("city", S),
    ("job_id", S),
]

CLEAN_POSTING = T.StructType(
    list(RAW_POSTING.fields) + [T.StructField(n, t) for n, t in DERIVED_FIELDS])

MONEY = T.DecimalType(15, 2)

# The stored jobs table, in column order.
JOBS_COLUMNS = [
    ("job_id", S), ("source", S), ("title", S), ("title_normalized", S),
    ("company", S), ("location", S), ("city", S), ("date_posted", T.DateType()),
    ("job_url", S), ("salary_raw", S), ("salary_min", MONEY), ("salary_max", MONEY),
    ("salary_currency", S), ("salary_period", S), ("experience_level", S),
    ("description", S), ("search_query", S), ("search_location", S),
    ("scraped_at", T.TimestampType()), ("created_at", T.TimestampType()),
]
JOBS = T.StructType([T.StructField(n, t) for n, t in JOBS_COLUMNS])
JOB_COLUMN_NAMES = [n for n, _ in JOBS_COLUMNS]

JOB_SKILLS = T.StructType([T.StructField("job_id", S), T.StructField("skill_name", S)])

SKILLS = T.StructType([
    T.StructField("skill_name", S), T.StructField("category", S),
    T.StructField("created_at", T.TimestampType()),
])

SCRAPE_RUNS = T.StructType([
    T.StructField("run_id", S), T.StructField("source", S), T.StructField("query", S),
    T.StructField("location", S), T.StructField("total_scraped", T.IntegerType()),
    T.StructField("inserted", T.IntegerType()), T.StructField("skipped", T.IntegerType()),
    T.StructField("ran_at", T.TimestampType()),
])

# A stored page of a job board: a result list ('search') or one posting ('detail').
BOARD_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("source", S),
    T.StructField("kind", S), T.StructField("url", S), T.StructField("html", S),
    T.StructField("run_id", S), T.StructField("page_no", T.IntegerType()),
    T.StructField("search_query", S), T.StructField("search_location", S),
    T.StructField("fetched_at", T.TimestampType()),
])

# One raw run file as a row: its name, full text and landing time.
RUN_FILE = T.StructType([
    T.StructField("file_name", S), T.StructField("body", S),
    T.StructField("arrived_at", T.TimestampType()),
])
