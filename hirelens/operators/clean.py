"""Cleaning operators over raw postings.

Each function takes and returns a DataFrame.  ``clean_postings`` chains them:
drop untitled rows, normalise text, compute the job id, keep the first arrival
per id, then derive salary, skills, level and city on the surviving rows only
(the derived columns depend on the row alone, so deduplicating first gives the
same result and runs the 51 skill patterns once per job instead of once per
scrape).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import rules as R
from hirelens.functions import salary as sal
from hirelens.functions import tagging
from hirelens.functions import text

ARRIVAL = ("file_name", "pos")
TEXT_FIELDS = ("title", "company", "location")


def drop_empty_titles(df: DataFrame) -> DataFrame:
    """Keep rows whose title is present and not only whitespace."""
    return df.filter(text.has_text(F.col("title")))


def normalize_whitespace(df: DataFrame, columns: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Blank NULLs and collapse whitespace in title, company and location."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: text.normalize_whitespace(F.col(c)) for c in present})


def title_case(df: DataFrame) -> DataFrame:
    """Title-case the title column (letter runs capitalised after any non-letter)."""
    return df.withColumn("title", text.title_case(F.col("title")))


def add_title_normalized(df: DataFrame) -> DataFrame:
    """Lower-case role key derived from the title."""
    return df.withColumn("title_normalized", text.title_normalized(F.col("title")))


def parse_salary(df: DataFrame) -> DataFrame:
    """Currency, period and annualised min/max amounts from ``salary_raw``.

    A frame without ``salary_raw`` gets NULL amounts and '' currency and period.
    """
    if "salary_raw" not in df.columns:
        return df.withColumns({
            "salary_min": F.lit(None).cast("double"),
            "salary_max": F.lit(None).cast("double"),
            "salary_currency": F.lit(""),
            "salary_period": F.lit(""),
        })
    raw = F.col("salary_raw")
    lo, hi = sal.salary_amounts(raw)
    period = sal.salary_period(raw)
    factor = sal.annual_factor(period)
    return df.withColumns({
        "salary_min": lo * factor,
        "salary_max": hi * factor,
        "salary_currency": sal.salary_currency(raw),
        "salary_period": period,
    })


def add_skills(df: DataFrame, skill_rules: Sequence[tuple[str, str]] = R.SKILL_RULES) -> DataFrame:
    """Skills named in the description (the title only when the frame has no
    description column) and their count."""
    source = "description" if "description" in df.columns else "title"
    skills = tagging.extract_skills(F.col(source), skill_rules)
    return df.withColumn("skills", skills).withColumn("skills_count", F.size("skills"))


def add_experience_level(df: DataFrame,
                         rules: Sequence[tuple[str, str]] = R.EXPERIENCE_RULES) -> DataFrame:
    """Seniority label from title and description."""
    description = F.col("description") if "description" in df.columns else F.lit("")
    return df.withColumn("experience_level",
                         tagging.experience_level(F.col("title"), description, rules))


def add_city(df: DataFrame, rules: Sequence[tuple[str, str]] = R.CITY_RULES) -> DataFrame:
    """Canonical city from the location."""
    return df.withColumn("city", tagging.normalize_city(F.col("location"), rules))


def add_job_id(df: DataFrame, hex_digits: int = R.JOB_ID_HEX_DIGITS) -> DataFrame:
    """Stable id from board, title, company and location."""
    return df.withColumn("job_id", text.job_id(
        F.col("source"), F.col("title"), F.col("company"), F.col("location"), hex_digits))


def keep_first(df: DataFrame, key: str | Sequence[str],
               order_by: Sequence[str] = ARRIVAL) -> DataFrame:
    """One row per key: the smallest by ``order_by``.

    ``row_number() == 1`` is planned with a partial group limit before the
    shuffle, so a key repeated across many partitions (a posting scraped in
    every run) reaches the exchange at most once per input partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return (df.withColumn("_first", F.row_number().over(window))
            .filter(F.col("_first") == 1).drop("_first"))


def deduplicate(df: DataFrame, order_by: Sequence[str] = ARRIVAL) -> DataFrame:
    """Keep the first-arriving row per ``job_id``."""
    return keep_first(df, "job_id", order_by)


def prepare_keys(df: DataFrame, hex_digits: int = R.JOB_ID_HEX_DIGITS) -> DataFrame:
    """Steps that decide identity: drop untitled rows, normalise, title-case, id."""
    return add_job_id(title_case(normalize_whitespace(drop_empty_titles(df))), hex_digits)


def derive_fields(df: DataFrame,
                  skill_rules: Sequence[tuple[str, str]] = R.SKILL_RULES,
                  experience_rules: Sequence[tuple[str, str]] = R.EXPERIENCE_RULES,
                  city_rules: Sequence[tuple[str, str]] = R.CITY_RULES) -> DataFrame:
    """Per-row derived columns: role key, salary, skills, level, city."""
    out = add_title_normalized(df)
    out = parse_salary(out)
    out = add_skills(out, skill_rules)
    out = add_experience_level(out, experience_rules)
    return add_city(out, city_rules)


CLEAN_TAIL = ["title_normalized", "salary_min", "salary_max", "salary_currency",
              "salary_period", "skills", "skills_count", "experience_level", "city", "job_id"]


def clean_postings(df: DataFrame, order_by: Sequence[str] = ARRIVAL,
                   skill_rules: Sequence[tuple[str, str]] = R.SKILL_RULES,
                   experience_rules: Sequence[tuple[str, str]] = R.EXPERIENCE_RULES,
                   city_rules: Sequence[tuple[str, str]] = R.CITY_RULES,
                   hex_digits: int = R.JOB_ID_HEX_DIGITS) -> DataFrame:
    """Full cleaning: one row per distinct job id, from its first arrival.

    Input columns keep their order and pass through; the derived columns follow.
    """
    keyed = deduplicate(prepare_keys(df, hex_digits), order_by)
    derived = derive_fields(keyed, skill_rules, experience_rules, city_rules)
    head = [c for c in df.columns if c not in CLEAN_TAIL]
    return derived.select(*head, *CLEAN_TAIL)
