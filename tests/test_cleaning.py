import pytest
from pyspark.sql import functions as F

from hirelens.operators import clean as C
from hirelens.functions import text as T
from tests.samples import one_column, sample


def by_pos(df):
    return {r["pos"]: r for r in df.collect()}


def test_sample_cleans_to_two_jobs(spark):
    out = by_pos(C.clean_postings(sample(spark)))
    assert sorted(out) == [0, 1]
    a, b = out[0], out[1]
    assert a["title"] == "Data Analyst" and a["title_normalized"] == "data analyst"
    assert (a["salary_min"], a["salary_max"], a["salary_currency"], a["salary_period"]) == (
        800000.0, 1400000.0, "INR", "annual")
    assert (b["salary_min"], b["salary_max"]) == (2500000.0, 4000000.0)
    assert a["skills"] == ["Excel", "PostgreSQL", "Power BI", "Python", "SQL", "Tableau", "pandas"]
    assert b["skills"] == ["AWS", "Docker", "Kubernetes", "Machine Learning", "PyTorch",
                           "Python", "TensorFlow"]
    assert a["skills_count"] == 7
    assert a["experience_level"] == "Junior (1–3 yrs)"
    assert b["experience_level"] == "Senior (6+ yrs)"
    assert a["city"] == "Bengaluru" and b["city"] == "Hyderabad"
    assert a["job_id"] == "b75739bbe189" and b["job_id"] == "aea45f0ea6a7"


def test_repeated_row_adds_nothing(spark):
    extra = [("b.json", 0, "linkedin", "Data  Analyst", "Acme Corp",
              "Bangalore, Karnataka, India", "2024-03-16", "", "", "", "Data Analyst", "", "")]
    out = C.clean_postings(sample(spark, extra)).collect()
    assert len(out) == 2
    kept = [r for r in out if r["job_id"] == "b75739bbe189"][0]
    assert (kept["file_name"], kept["pos"]) == ("a.json", 0)


SALARY_CASES = [
    ("8 - 14 LPA", 800000, 1400000, "INR", "annual"),
    ("12 LPA", 1200000, 1200000, "INR", "annual"),
    ("$80,000 – $120,000", 80000, 120000, "USD", "annual"),
    ("₹60,000 per month", 720000, 720000, "INR", "monthly"),
    ("", None, None, "", ""),
    (None, None, None, "", ""),
    ("Competitive salary", None, None, "", "annual"),
    ("5 to 8 LPA", 500000, 800000, "INR", "annual"),
    ("$50 - $70 per hour", 104000, 145600, "USD", "hourly"),
    ("£30,000 to £40,000", 30000, 40000, "GBP", "annual"),
    ("£30,000 TO £40,000", 30000, 30000, "GBP", "annual"),
    ("$80K - $120K", 80, 80, "USD", "annual"),
    ("₹8 LPA - ₹14 LPA", 800000, 800000, "INR", "annual"),
    ("₹25,000 - ₹35,000 a month", 25000, 35000, "INR", "annual"),
    ("12 LPA paid monthly", 1200000, 1200000, "INR", "annual"),
    ("Rs.12 LPA", 12000, 12000, "INR", "annual"),
    ("€50,000", 50000, 50000, "", "annual"),
    ("Competitive, negotiable", None, None, "", "annual"),
    ("1.12.3 LPA", None, None, "INR", "annual"),
    ("₹40,000/mo", 480000, 480000, "INR", "monthly"),
    ("₹40,000/month", 40000, 40000, "INR", "annual"),
]


def test_salary_rules(spark):
    raws = [c[0] for c in SALARY_CASES]
    out = by_pos(C.parse_salary(one_column(spark, "salary_raw", raws)))
    for i, (raw, lo, hi, cur, period) in enumerate(SALARY_CASES):
        r = out[i]
        assert (r["salary_min"], r["salary_max"], r["salary_currency"], r["salary_period"]) == (
            lo, hi, cur, period), raw


def test_salary_without_column(spark):
    df = one_column(spark, "salary_raw", ["8 LPA"]).drop("salary_raw")
    r = C.parse_salary(df).collect()[0]
    assert (r["salary_min"], r["salary_currency"], r["salary_period"]) == (None, "", "")


TITLE_CASES = [
    ("AI/ML engineer", "Ai/Ml Engineer", "ai/ml engineer"),
    ("C++ developer", "C++ Developer", "c developer"),
    ("Analyst - II", "Analyst - Ii", "analyst  ii"),
    ("3d vision", "3D Vision", "3d vision"),
    ("DATA  ANALYST", "Data Analyst", "data analyst"),
    ("Café analyst", "Café Analyst", "caf analyst"),
    ("o'neil data\tlead", "O'Neil Data Lead", "oneil data lead"),
]


def test_title_case_and_key(spark):
    df = one_column(spark, "title", [c[0] for c in TITLE_CASES])
    out = by_pos(C.add_title_normalized(C.title_case(C.normalize_whitespace(df))))
    for i, (raw, titled, key) in enumerate(TITLE_CASES):
        assert out[i]["title"] == titled, raw
        assert out[i]["title_normalized"] == key, raw


def test_title_case_matches_python(spark):
    samples = ["hello world", "x-ray TECH", "ǆemal straße", "l'été 2nd", "ÉCOLE café", "a1b2 c3"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(T.title_case(F.col("t"))).collect()]
    assert got == [s.title() for s in samples]


def test_whitespace_and_empty_titles(spark):
    titles = ["  a   b\n", " ", "\t", None, "x"]
    df = one_column(spark, "title", titles)
    kept = [r["pos"] for r in C.drop_empty_titles(df).collect()]
    assert sorted(kept) == [0, 4]
    norm = by_pos(C.normalize_whitespace(df))
    assert norm[0]["title"] == "a b" and norm[3]["title"] == "" and norm[1]["title"] == ""


SKILL_CASES = [
    ("R&D lab", ["R"]),
    ("node.js services", ["JavaScript"]),
    ("Spark jobs", []),
    ("Spark ML pipelines", ["Machine Learning", "Spark ML"]),
    ("MySQL only", ["MySQL"]),
    ("REST APIs", []),
    ("restful services", ["REST API"]),
    ("javascript not java", ["Java", "JavaScript"]),
    ("statistical models", ["Statistics"]),
    ("amazonweb", []),
    ("Amazon Web Services and google cloud", ["AWS", "GCP"]),
    ("CI/CD and cicd", ["CI/CD"]),
    ("PowerBI", ["Power BI"]),
    ("ér", []),
    ("", []),
    (None, []),
]


def test_skill_rules(spark):
    df = one_column(spark, "description", [c[0] for c in SKILL_CASES])
    out = by_pos(C.add_skills(df))
    for i, (text, want) in enumerate(SKILL_CASES):
        assert out[i]["skills"] == want, text
        assert out[i]["skills_count"] == len(want)


def test_skills_use_title_without_description(spark):
    df = one_column(spark, "title", ["Python developer"]).drop("description")
    assert C.add_skills(df).collect()[0]["skills"] == ["Python"]


LEVEL_CASES = [
    ("0-1 years", "Entry Level"), ("3-5 years", "Mid Level (3–6 yrs)"),
    ("2-6 years", "Senior (6+ yrs)"), ("5+ years", "Not specified"),
    ("10+ years", "Not specified"), ("Senior Manager", "Senior (6+ yrs)"),
    ("build an MVP", "Management"), ("leading teams", "Senior (6+ yrs)"),
    ("fresher", "Entry Level"), ("1–3 years", "Junior (1–3 yrs)"),
]


def test_experience_rules(spark):
    df = one_column(spark, "description", [c[0] for c in LEVEL_CASES]).withColumn(
        "title", F.lit("Analyst"))
    out = by_pos(C.add_experience_level(df))
    for i, (text, want) in enumerate(LEVEL_CASES):
        assert out[i]["experience_level"] == want, text


CITY_CASES = [
    ("Navi Mumbai", "Mumbai"), ("Remote, Pune", "Pune"), ("Gurugram, Haryana", "Gurugram"),
    ("St Pancras, London", "Delhi NCR"), ("", ""), (None, ""), ("Hyd", "Hyderabad"),
    ("BANGALORE", "Bengaluru"), ("Work From Home", "Remote"), ("Noida , UP", "Noida"),
]


def test_city_rules(spark):
    df = C.normalize_whitespace(one_column(spark, "location", [c[0] for c in CITY_CASES]))
    out = by_pos(C.add_city(df))
    for i, (loc, want) in enumerate(CITY_CASES):
        assert out[i]["city"] == want, loc


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_clean_ignores_partitioning(spark, data_dir, partitions):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_postings.parquet")
    base = {r["job_id"]: r for r in C.clean_postings(raw).collect()}
    other = {r["job_id"]: r for r in C.clean_postings(raw.repartition(partitions)).collect()}
    assert base == other
