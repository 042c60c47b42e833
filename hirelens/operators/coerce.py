"""Project cleaned postings to the warehouse's column types."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.rules import DESCRIPTION_MAX_CHARS
from hirelens.schemas import MONEY

COERCED_COLUMNS = [
    "job_id", "source", "title", "title_normalized", "company", "location", "city",
    "date_posted", "job_url", "salary_raw", "salary_min", "salary_max",
    "salary_currency", "salary_period", "experience_level", "description",
    "search_query", "search_location", "scraped_at", "skills",
]


def money(col: Column) -> Column:
    """An amount as the warehouse keeps it; NULL for NaN or more than 13 integer digits."""
    return F.when(F.isnan(col), None).otherwise(col.try_cast(MONEY))


def _time(load_time: dt.datetime | None) -> Column:
    return F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")


def scrape_time(text: Column) -> Column:
    """A scrape's ISO text as a UTC timestamp; NULL where it isn't one."""
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), text.try_cast("timestamp"))


def coerce_job_rows(clean: DataFrame, load_time: dt.datetime | None = None,
                    keep: tuple[str, ...] = ("file_name", "pos")) -> DataFrame:
    """Decimal salaries (NULL for NaN or over 13 integer digits), strict
    ``yyyy-MM-dd`` dates from the first 10 characters, descriptions cut to
    10,000 characters, and ``scraped_at`` read as a UTC timestamp (NULL or ''
    becomes the load time).  ``keep`` columns, when present, follow."""
    scraped = F.col("scraped_at")
    out = clean.select(
        "job_id", "source", "title", "title_normalized", "company", "location", "city",
        F.try_to_date(F.substring("date_posted", 1, 10), "yyyy-MM-dd").alias("date_posted"),
        "job_url", "salary_raw",
        money(F.col("salary_min")).alias("salary_min"),
        money(F.col("salary_max")).alias("salary_max"),
        "salary_currency", "salary_period", "experience_level",
        F.substring("description", 1, DESCRIPTION_MAX_CHARS).alias("description"),
        "search_query", "search_location",
        F.when(scraped.isNull() | (scraped == ""), _time(load_time))
        .otherwise(scrape_time(scraped)).alias("scraped_at"),
        "skills",
        *[c for c in keep if c in clean.columns])
    return out
