import os

import pytest
from pyspark.sql import functions as F

from hirelens.functions import rules, tagging

# Made-up texts around word boundaries: accents, combining marks, digits,
# underscores, symbols and look-alike names.
TRICKY = [
    "R&D and r programming", "ér is not R", "Rust, not r", "java-script vs JavaScript",
    "Java8 and java", "JAVA/SCALA", "python_3 python3 python", "C++ and c#", "k8s, K8S",
    "Spark ML, sparkml, spark  ml, PySpark, Apache\tSpark", "Power BI powerbi power-bi",
    "RESTful REST APIs rest api", "Microsoft Excelsheets, excel", "amazon web services",
    "google cloud googlecloud gcp", "ML, ml-ops, MLOps, mlops", "CI/CD cicd ci-cd",
    "statistics statistical", "naïve ai", "café sql", "sql server", "ｐｙｔｈｏｎ",
    "node.js js, JS", "dbt-core dbt", "", None, "git-hub git github",
]


def both(df, col="description"):
    fast = tagging.extract_skills(F.col(col), use_words=True)
    plain = tagging.extract_skills(F.col(col), use_words=False)
    return df.select(col, fast.alias("fast"), plain.alias("plain"))


def test_word_runs_match_regex_on_made_up_text(spark):
    df = spark.createDataFrame([(t,) for t in TRICKY], "description string")
    for row in both(df).collect():
        assert row["fast"] == row["plain"], row["description"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_word_runs_match_regex_on_tables(spark, data_dir, scale):
    raw = spark.read.parquet(os.path.join(data_dir, scale, "raw_postings.parquet"))
    for text in ("description", "title"):
        diff = both(raw.select(text), text).filter(~F.col("fast").eqNullSafe(F.col("plain")))
        assert diff.count() == 0


def test_boundaries_sought_after_the_word_find_the_same(spark):
    """Also beside letters outside the basic plane, such as mathematical ones."""
    patterns = [r"\bmachine\s+learning\b", r"\bscikit.?learn\b", r"\bci/?cd\b", r"\bc\+\+", r"\bstatistic",
                r"\bpower\s*bi\b", r"spark\s+ml\b", r"\br?sql\b"]
    words = ["machine learning", "scikit-learn", "ci/cd", "c++", "statistics", "power bi", "spark ml", "rsql"]
    beside = ["", " ", "x", "é", "_", "7", "-", "𝐀", "́", "👍", "machine "]
    df = spark.createDataFrame([(a + w + b,) for w in words for a in beside for b in beside], "text string")
    for pattern in patterns:
        quick = tagging.word_boundaries(pattern)
        assert not quick.startswith(tagging._BOUNDARY) or pattern == r"\br?sql\b"
        plain = pattern.replace(r"\b", tagging._BOUNDARY)
        assert df.where(F.col("text").rlike(quick) != F.col("text").rlike(plain)).count() == 0, pattern


def test_a_text_is_lowered_once_for_all_rules(spark):
    df = spark.createDataFrame([("a", "b")], "title string, description string")
    for tags in (tagging.extract_skills(F.col("description")),
                 tagging.experience_level(F.col("title"), F.col("description"))):
        plan = df.select(tags.alias("tags"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("lower(") == 1


def test_levels_equal_the_first_matching_pattern(spark):
    """Also for patterns whose alternatives can't be looked for one by one."""
    parts = ["0-1 year", "1 – 3 years", "3-5\u00a0years", "6+ year", "7years", "year", "Entry/Level", "mid level",
             "head  of", "headof", "VP", "vps", "Manager", "leads", "junior", "aa", "a{2}", "A|b", "", "10 1 year"]
    df = spark.createDataFrame([(a, b) for a in parts for b in parts], "title string, description string")
    own = [(r"(a)\1", "twice"), (r"a{0,2}\|b", "bar"), (r"\Qa{2}|b\E", "quoted"), (r"[y|z]ear|\x76p", "class")]
    low = F.lower(F.concat_ws(" ", "title", "description"))
    for levels in (rules.EXPERIENCE_RULES, *[[rule] for rule in rules.EXPERIENCE_RULES + own]):
        plain = tagging.first_match(low, levels, F.lit(rules.NO_EXPERIENCE_LABEL))
        quick = tagging.experience_level(F.col("title"), F.col("description"), levels)
        assert df.where(quick != plain).count() == 0, levels
